"""Token ids of whole texts from an encoder that works on single pieces.

Byte-level BPE splits a text into pre-tokens and merges inside each of them.
Where a pre-token begins in any text, it can be cut, and every cut piece
encoded, or looked up, alone: at a space that a visible character follows, and
between ASCII letters or digits and other visible ASCII characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces that a worker process remembers with their ids, in about 20 MB.
KNOWN_PIECES = 500_000

_ASCII = [chr(code) for code in range(128)]
BLANK, ALNUM, OTHER = np.zeros((3, 256), bool)
BLANK[:128] = [c.isspace() for c in _ASCII]
ALNUM[:128] = [c.isalnum() for c in _ASCII]
OTHER[:128] = ~(BLANK | ALNUM)[:128]
# Other white space takes two or three bytes of UTF-8.
_WIDE = [c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace()]
WIDE_BLANKS = {size: [int.from_bytes(c, "big") for c in _WIDE if len(c) == size] for size in (2, 3)}
WIDE_LEADS = np.isin(np.arange(256), [c[0] for c in _WIDE])


def _before_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the places ``at`` have white space right after them."""
    found = BLANK[data[at + 1]]
    wide = np.flatnonzero(WIDE_LEADS[data[at + 1]])
    first, second, third = (data[np.minimum(at[wide] + n, len(data) - 1)].astype(np.int64) for n in (1, 2, 3))
    two = first << 8 | second
    found[wide] = np.isin(two, WIDE_BLANKS[2]) | np.isin(two << 8 | third, WIDE_BLANKS[3])
    return found


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in a row, and which of them each text begins with; the last end follows."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    borders = np.zeros(len(data) + 1, bool)
    if len(data):
        left, right = data[:-1], data[1:]
        # a contraction such as 's begins with its apostrophe
        borders[1:-1] = ALNUM[left] & OTHER[right] | OTHER[left] & (left != ord("'")) & ALNUM[right]
        spaces = np.flatnonzero(left == ord(" "))
        borders[spaces[~_before_blank(data, spaces)]] = True
        ends = starts[1:][np.diff(starts) > 0] - 1
        borders[ends[data[ends] == ord(" ")]] = False  # what follows is another text
    borders[starts] = True
    cuts = np.flatnonzero(borders).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return pieces, np.searchsorted(cuts, starts)


def id_bytes(lists: list[Iterable[int]]) -> pa.Array:
    """Each list of ids as bytes, four per id, little-endian."""
    ends = np.cumsum([0, *map(len, lists)]) * 4
    data = np.fromiter(chain.from_iterable(lists), "<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])


class TextEncoder:
    """Ids of texts as bytes, four per id, little-endian.

    ``encode`` gives the ids of each of many pieces. Every piece is encoded once
    and remembered while in use: when there are too many, those go that have not
    come up for the longest time.
    """

    def __init__(self, encode: Callable[[list[str]], list[Iterable[int]]]):
        self.encode = encode
        self.pieces, self.found = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.used = np.zeros(0, np.int64)  # the turn in which a piece last came up
        self.turn = 0

    def _forget(self) -> None:
        if len(self.used) > KNOWN_PIECES:
            kept = np.argpartition(self.used, -(KNOWN_PIECES // 2))[-(KNOWN_PIECES // 2) :]
            self.pieces, self.found, self.used = self.pieces.take(kept), self.found.take(kept), self.used[kept]

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of these different pieces stands among the known ones."""
        self._forget()
        self.turn += 1
        places = pc.fill_null(pc.index_in(pieces, value_set=self.pieces), -1).to_numpy(zero_copy_only=False).copy()
        missing = np.flatnonzero(places < 0)
        places[missing] = np.arange(len(self.pieces), len(self.pieces) + len(missing))
        new = pieces.take(missing)
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.found = pa.concat_arrays([self.found, id_bytes(self.encode(new.to_pylist()))])
        self.used = np.append(self.used, np.zeros(len(missing), np.int64))
        self.used[places] = self.turn
        return places

    def ids(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; together they should have some megabytes at most."""
        pieces, starts = cut_texts(texts)
        coded = pieces.dictionary_encode()
        places = self._places(coded.dictionary)
        found = self.found.take(pa.array(places[coded.indices.to_numpy()]))
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1][starts]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), found.buffers()[2]])
