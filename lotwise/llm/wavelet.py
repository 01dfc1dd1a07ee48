"""A wavelet matrix: token ids as bit planes that answer queries directly.

Level by level, from the highest bit, the sequence is stably parted into the
ids with a 0 and those with a 1. Only the bits and the number of zeros of each
level are kept. Counts of ones up to every block's start (the rank directory)
make it cheap to follow one position down, or up again.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 4096


class BitPlane:
    """Bits with rank (ones before a position) and select (place of a one or zero)."""

    def __init__(self, packed: bytes, size: int):
        self.bytes = np.frombuffer(packed, np.uint8)
        self.size = size
        whole = np.zeros(-(-size // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
        whole[: len(self.bytes)] = self.bytes
        blocks = np.bitwise_count(whole).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(blocks)])

    def bit(self, at: int) -> int:
        return int(self.bytes[at >> 3]) >> (7 - (at & 7)) & 1

    def ones(self, end: int) -> int:
        block = end // BLOCK_BITS
        inside = np.unpackbits(self.bytes[block * BLOCK_BITS // 8 : (end + 7) // 8], count=end - block * BLOCK_BITS)
        return int(self.before[block]) + int(inside.sum())

    def select(self, bit: int, number: int) -> int:
        """Position of the ``number``-th (from 0) one or zero."""
        starts = self.before if bit else np.arange(len(self.before)) * BLOCK_BITS - self.before
        block = int(np.searchsorted(starts, number, side="right")) - 1
        first = block * BLOCK_BITS
        bits = np.unpackbits(self.bytes[first // 8 : (first + BLOCK_BITS) // 8])
        return first + int(np.flatnonzero(bits == bit)[number - int(starts[block])])


class WaveletMatrix:
    """Access, counting and occurrence lookup over the planes."""

    def __init__(self, planes: list[bytes], size: int):
        self.planes = [BitPlane(plane, size) for plane in planes]
        self.zeros = [size - int(plane.before[-1]) for plane in self.planes]
        self.size = size

    def token(self, at: int) -> int:
        value = 0
        for plane, zeros in zip(self.planes, self.zeros):
            bit, ones = plane.bit(at), plane.ones(at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences before ``end`` lie below the last level."""
        first = 0
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            if token >> (len(self.planes) - 1 - level) & 1:
                first, end = zeros + plane.ones(first), zeros + plane.ones(end)
            else:
                first, end = first - plane.ones(first), end - plane.ones(end)
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def position(self, token: int, number: int) -> int:
        """Position of the ``number``-th (from 0) occurrence."""
        at = self._range(token, self.size)[0] + number
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self.planes[level].select(bit, at - self.zeros[level] if bit else at)
        return at


def build_planes(ids: np.ndarray, levels: int) -> list[bytes]:
    planes = []
    ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)  # half the memory to move
    for level in reversed(range(levels)):
        bits = (ids >> level & 1).astype(bool)
        planes.append(np.packbits(bits).tobytes())
        ids = np.concatenate([ids[~bits], ids[bits]])
    return planes


def all_tokens(planes: list[bytes], size: int) -> np.ndarray:
    """The whole sequence, by undoing the partings from the last level up."""
    kind = np.uint16 if len(planes) <= 16 else np.uint32
    ids = np.zeros(size, kind)
    for level, plane in enumerate(reversed(planes)):
        bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=size).astype(bool)
        zeros = size - int(np.count_nonzero(bits))
        above = np.empty_like(ids)
        above[~bits] = ids[:zeros]
        above[bits] = ids[zeros:] | kind(1 << level)
        ids = above
    return ids.astype("<u4")
