"""Documents packed into as few training sequences as possible.

Only the number of pieces of each length matters for the packing, so it is
planned on counts: at most as many as a sequence has tokens, however many
documents there are. A plan is a list of patterns, each a set of lengths that
share a sequence and how many sequences are filled that way.

Every pattern begins with the greatest length left. An index of the lengths and
of the sums of two shows whether one, two or three pieces fill the gap exactly;
if none do, the longest piece that fits goes in, and the search is repeated for
the rest. A pattern is used until one of its lengths runs out.

Pieces of a length are numbered across all files, and their number tells which
place in the plan they take.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.pretokens import TextEncoder
from lotwise.llm.texts import id_and_text, saved, small_batches
from lotwise.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
LINE_WORDS = 50  # new words that are encoded together
PIECE_COLUMNS = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, part int, nth long"

_ENCODERS: dict[str, TextEncoder] = {}


# ------------------------------------------------------------------ the plan


class Lengths:
    """Pieces left of each length, with an index of what they can add up to."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.index()

    def index(self) -> None:
        """Which sums two of the lengths left have; a length may stand twice."""
        size = 2 * len(self.left)
        spectrum = np.fft.rfft((self.left > 0).astype(float), size)
        self.pairs = np.fft.irfft(spectrum * spectrum, size)[: len(self.left)] > 0.5

    def longest(self, gap: int) -> int:
        """The greatest length that fits, or 0."""
        fitting = np.flatnonzero(self.left[: gap + 1])
        return int(fitting[-1]) if len(fitting) else 0

    def two(self, total: int) -> list[int]:
        """Two lengths left with this sum, the greater one as great as possible."""
        there = self.left[: total + 1] > 0
        both = np.flatnonzero(there & there[::-1])
        for length in both[::-1][:2].tolist():
            if 2 * length != total or self.left[length] > 1:
                return [length, total - length]
        return []

    def filling(self, gap: int) -> list[int]:
        """One, two or three lengths left that fill the gap exactly, if there are."""
        if self.left[gap]:
            return [gap]
        if self.pairs[gap] and (found := self.two(gap)):
            return found
        for length in np.flatnonzero((self.left[:gap] > 0) & self.pairs[gap:0:-1])[::-1].tolist():
            self.left[length] -= 1
            found = self.two(gap - length)
            self.left[length] += 1
            if found:
                return [length, *found]
        return []


def plan_patterns(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """How many sequences hold which lengths, and how often each."""
    lengths = Lengths(counts, capacity)
    while first := lengths.longest(capacity):
        pattern, gap = Counter(), capacity
        added = [first]
        while added:
            pattern.update(added)
            gap -= sum(added)
            for length in added:
                lengths.left[length] -= 1
            longest = lengths.longest(gap) if gap else 0
            added = longest and (lengths.filling(gap) or [longest])
        more = min(int(lengths.left[length]) // often for length, often in pattern.items())
        for length, often in pattern.items():
            lengths.left[length] -= more * often
        lengths.index()
        yield 1 + more, dict(sorted(pattern.items(), reverse=True))


def places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of the plan: length, its first piece, sequences, first sequence, offset."""
    found, used, sequence = [], Counter(), 0
    for times, pattern in plan_patterns(counts, capacity):
        offset = 0
        for length, often in pattern.items():
            found.append((length, used[length], times, sequence, offset))
            used[length] += times * often
            offset += length * often
        sequence += times
    return np.array(sorted(found), np.int64).reshape(-1, 5)


# ----------------------------------------------------------------- the pieces


def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    if definition not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

        vocabulary, suffix = tokenizer.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        last[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

        def ids_of(texts: list[str]) -> Iterator[list[int]]:
            lots = (texts[at : at + 1000] for at in range(0, len(texts), 1000))
            return (text.ids for lot in lots for text in tokenizer.encode_batch_fast(lot, add_special_tokens=False))

        def encode(pieces: list[str]) -> list[list[int]]:
            """Ids of each piece. Words share a line, as a call for each would take longer than its merges."""
            found: dict[str, list[int]] = {}
            words = [piece for piece in pieces if piece.lstrip(" ").isalpha()]
            lines = [words[at : at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
            for line, ids in zip(lines, ids_of([" ".join(line) for line in lines])):
                ends = (np.flatnonzero(last[ids]) + 1).tolist()
                if len(ends) == len(line):  # else some letter is no part of a word here
                    found.update((word, ids[start:end]) for word, start, end in zip(line, [0, *ends], ends))
            rest = [piece for piece in pieces if piece not in found]
            found.update(zip(rest, ids_of(rest)))
            return [found[piece] for piece in pieces]

        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(encode)
    return _ENCODERS[definition]


def text_ids(texts: pa.Array, encoder: TextEncoder) -> list[bytes]:
    """Ids of each text under a vocabulary without case and white space.

    Words that differ in case, or in the line they stand on, are then one piece.
    A capital with a combining mark has to be composed first, so texts that have
    one keep their case.
    """
    composed = pc.match_substring_regex(texts, r"[A-Z]\p{M}")
    texts = pc.if_else(composed, texts, pc.ascii_lower(texts))
    return encoder.ids(pc.replace_substring(texts, "\n", " ")).to_pylist()


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids, those of one length numbered in each part."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_ids(batch.column("text"), encoder)):
                text += end
                for piece, start in enumerate(range(0, len(text) // 4, capacity)):
                    length = min(capacity, len(text) // 4 - start)
                    ids = text[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids), ids, part, seen[length]))
                    seen[length] += 1
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECE_COLUMNS.split(", ")])

    return id_and_text(docs).mapInArrow(run, PIECE_COLUMNS)


def pack_documents(
    docs: DataFrame,
    definition: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents, each with its place in one of the sequences.

    ``definition`` is the JSON text of a tokenizer that drops case and white
    space. Returns ``doc_id``, ``piece``, ``start`` in the document, ``length``,
    ``ids_crc32``, ``ids`` (little-endian, four bytes each), ``sequence_id`` and
    ``offset``. Every text gets
    ``end_id`` at its end; only texts longer than a sequence are cut. Sequences
    have no gaps and are numbered from 0. ``with_ids=False`` leaves out ``ids``,
    so that only a few numbers for each piece are shuffled.

    A missing or empty text is the end id alone. Rows that repeat or have no id
    are packed like any other.
    """
    pieces = saved(cut_pieces(docs, definition, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # at most one row for each length that a sequence can hold
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = places(totals, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            lengths, number = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "number"))
            length, first, times, sequence, offset = plan[np.searchsorted(keys, lengths << 44 | number, "right") - 1].T
            turn, which = np.divmod(number - first, np.maximum(times, 1))
            placed = [pa.array(sequence + which), pa.array(offset + turn * length, pa.int32())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *placed], [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    numbered = pieces.join(firsts, ["length", "part"]).withColumn("number", F.col("first") + F.col("nth"))
    columns = ", ".join(f"{name} {kind}" for name, kind in pieces.select(kept).dtypes)
    return numbered.select(*kept, "number").mapInArrow(run, f"{columns}, sequence_id long, offset int")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and all its ``ids``, from the pieces that it holds."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))


def packed_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of the documents in ``folder``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return pack_documents(read_table(spark, folder, "documents"), definition, with_ids=False).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long"),
        "ids_crc32",
        "sequence_id",
        F.col("offset").cast("long"),
    )
