"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Merging always takes the pair with the lowest rank, the leftmost one among
equals. Candidates wait in one bucket per rank; bitmaps over the ranks, with
two summary levels, give the lowest filled bucket by find-first-set. Positions
form a linked list, so a merge touches its neighbours only, and entries whose
pair has changed meanwhile are skipped when they come up. The time for a piece
therefore grows with its length, not with its square, which matters for very
long runs without white space.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.pretokens import TextEncoder
from lotwise.llm.texts import id_and_text, small_batches
from lotwise.sources.tables import read_table

# How the rank files' vocabularies split a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Merging takes about 100 bytes of memory for each byte.
MERGED_BYTES = 300_000
DECODED_COLUMNS = "doc_id long, ids array<int>, decoded binary"


class RankQueue:
    """Positions by rank, the lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((ranks >> 6) + 1)
        self.groups = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Give a rank that has no bucket one with these positions."""
        self.buckets[rank] = positions
        self.words[rank >> 6] |= 1 << (rank & 63)
        self.groups[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
        else:
            self.open(rank, [position])

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank with its positions in order; there must be one."""
        group = (self.top & -self.top).bit_length() - 1
        word = group << 6 | (self.groups[group] & -self.groups[group]).bit_length() - 1
        rank = word << 6 | (self.words[word] & -self.words[word]).bit_length() - 1
        self.words[word] ^= 1 << (rank & 63)
        if not self.words[word]:
            self.groups[group] ^= 1 << (word & 63)
            if not self.groups[group]:
                self.top ^= 1 << group
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encodes pre-tokens by a table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.split = regex.compile(SPLIT)
        self.byte_pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank

    def _first_pairs(self, text: bytes, borders: np.ndarray) -> list[int]:
        """Rank of the byte pair at each position, or -1; the queue gets them all."""
        codes = np.frombuffer(text, np.uint8).astype(np.int64)
        ranks = np.append(self.byte_pairs[codes[:-1] << 8 | codes[1:]], -1)
        ranks[borders[1:]] = -1
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        for positions in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1):
            if len(positions):
                self.queue.open(int(ranks[positions[0]]), positions.tolist())
        return ranks.tolist()

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each pre-token.

        All are merged in one list, in which no pair reaches over a border, so
        the queue is asked once for many merges of the same rank.
        """
        if not pieces:
            return []
        text, queue, rank_of, longest = b"".join(pieces), self.queue, self.ranks.get, self.longest
        size = len(text)
        starts = np.zeros(size + 1, bool)
        starts[np.cumsum([0, *map(len, pieces)])] = True
        pair, borders = self._first_pairs(text, starts), starts.tobytes()
        # after[i] is where the part at i ends; before[i] where its left neighbour starts
        after, before = list(range(1, size + 1)), list(range(-1, size))
        while queue.top:
            rank, positions = queue.take()
            for number, at in enumerate(positions, 1):
                if pair[at] != rank:
                    continue
                lower = False
                middle = after[at]
                end = after[at] = after[middle]
                before[end], pair[middle], pair[at] = at, -1, -1
                if not borders[end] and after[end] - at <= longest:
                    new = pair[at] = rank_of(text[at : after[end]], -1)
                    if new >= 0:
                        queue.push(new, at)
                        lower = new < rank
                if not borders[at]:
                    left = before[at]
                    new = pair[left] = rank_of(text[left:end], -1) if end - left <= longest else -1
                    if new >= 0:
                        queue.push(new, left)
                        lower = lower or new < rank
                if lower and number < len(positions):
                    queue.open(rank, positions[number:])
                    break
        found, at = [], 0
        for piece in pieces:
            ids, end = [], at + len(piece)
            while at < end:
                ids.append(self.ranks[text[at : after[at]]])
                at = after[at]
            found.append(ids)
        return found

    def merge_lots(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """``merge`` for so many pieces at a time that its lists stay small."""
        lot, size = [], 0
        for piece in pieces:
            lot.append(piece)
            size += len(piece)
            if size >= MERGED_BYTES:
                yield from self.merge(lot)
                lot, size = [], 0
        yield from self.merge(lot)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Pre-tokens that are tokens need no merging."""
        cut = [[piece.encode() for piece in self.split.findall(text)] for text in texts]
        ids = {piece: [self.ranks[piece]] if piece in self.ranks else None for pieces in cut for piece in pieces}
        new = [piece for piece, known in ids.items() if known is None]
        ids.update(zip(new, self.merge_lots(new)))
        return [ids[pieces[0]] if len(pieces) == 1 else [*chain.from_iterable(map(ids.__getitem__, pieces))] for pieces in cut]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def text_encoder(data: bytes) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(ByteBpe(parse_ranks(data)).encode)


@lru_cache(maxsize=1)
def token_table(data: bytes) -> pa.Array:
    """The bytes of every token, at the place of its rank."""
    ranks = {rank: token for token, rank in parse_ranks(data).items()}
    return pa.array([ranks.get(rank, b"") for rank in range(max(ranks) + 1)], pa.binary())


def encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(ranks)
    for batch in small_batches(batches):
        _, ends, ids = encoder.ids(batch.column("text")).buffers()
        ends = np.frombuffer(ends, np.int64)[: batch.num_rows + 1]
        ids = np.frombuffer(ids or b"", "<i4")[: ends[-1] // 4]
        lists = pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(ids))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])


def decoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Looks all tokens of a batch up at once; their bytes then stand in a row."""
    table = token_table(ranks)
    for batch in batches:
        ids = batch.column("ids")
        tokens = table.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        sizes = pc.binary_length(tokens).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(sizes))[ends].astype(np.int32)
        data = [None, pa.py_buffer(offsets.tobytes()), tokens.buffers()[2] or pa.py_buffer(b"")]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), data)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text.

    One row per input row; a missing or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file
    return id_and_text(docs).mapInArrow(lambda batches: encoded(batches, shared.value), "doc_id long, ids array<int>")


def decode_ids(found: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for."""
    shared = found.sparkSession.sparkContext.broadcast(ranks)
    return found.select("doc_id", "ids").mapInArrow(lambda batches: decoded(batches, shared.value), DECODED_COLUMNS)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one step, with one Python worker for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return id_and_text(docs).mapInArrow(
        lambda batches: decoded(encoded(batches, shared.value), shared.value), DECODED_COLUMNS
    )


def token_digests_at(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_and_decode(read_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
