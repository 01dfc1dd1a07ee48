"""Benchmark items found in documents, exact or edited.

A window as long as an item may differ from it by inserted, lost and changed
words. The CGK embedding walks along a word sequence and stays on a word or
moves on as a random function of step and word says; two sequences that are a
few edits apart soon fall into step again, so their walks agree in most
places. Sampling a few places of the walk thus hashes near windows alike, and
repeating that with other walks and places reaches the recall wanted. Windows
that meet an item are then confirmed by their edit distance.

Only windows that share a run of words with some item are hashed. With the
edits allowed, such a run must remain in any match, so none is lost.

Items of a few words allow no edit and are looked up as they are. Scripts that
set no spaces between words count every character as a word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.texts import id_and_text, small_batches
from lotwise.sources.tables import read_table

# Thai to Khmer, kana, and Chinese characters
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
EDIT_SHARE = 0.2
WALKS, SAMPLES, PLACES = 8, 4, 3
# Items are compared in blocks of about so many characters.
BLOCK_CHARACTERS = 20_000_000
PAST_END = 1  # after the words of a window; 0 is a word that no item has


def allowed_edits(words: int) -> int:
    return int(EDIT_SHARE * words)


def edit_distance(item: list[int], words: list[int]) -> int:
    """Least edits that turn the item into some stretch of ``words``."""
    above = [0] * (len(words) + 1)
    for row, own in enumerate(item, 1):
        current = [row]
        for at, word in enumerate(words, 1):
            current.append(min(above[at - 1] + (own != word), above[at] + 1, current[-1] + 1))
        above = current
    return min(above)


class ItemIndex:
    """Benchmark items under the keys of their sampled walks."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, WORD.findall((text or "").lower())) for item_id, text in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in split for w in ws), PAST_END + 1)}
        coded = [(item_id, [self.vocabulary[w] for w in words]) for item_id, words in split if words]
        self.exact: dict[int, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, words in coded:
            if not allowed_edits(len(words)):
                self.exact[len(words)][tuple(words)].append(item_id)
        self.exact_codes = {
            size: np.unique([self.run_codes(np.array(words), size)[0] for words in items]) for size, items in self.exact.items()
        }
        coded = [(item_id, words) for item_id, words in coded if allowed_edits(len(words))]
        self.ids = [item_id for item_id, _ in coded]
        self.words = [words for _, words in coded]
        random = np.random.default_rng(7)
        size = len(self.vocabulary) + PAST_END + 1
        self.codes = random.integers(0, 2**63, (WALKS, size), np.uint64) * np.uint64(2) + np.uint64(1)
        self.longest = max(map(len, self.words), default=0)
        self.steps = random.integers(0, 2**63, 2 * self.longest, np.uint64) * np.uint64(2) + np.uint64(1)
        self.places = random.random((WALKS, SAMPLES, PLACES)) * 1.7
        self.run = min(((n - (k := allowed_edits(n))) // (k + 1) for n in map(len, self.words)), default=1)
        runs = defaultdict(set)
        for words in self.words:
            for at, code in enumerate(self.run_codes(np.array(words), self.run).tolist()):
                runs[code].add((at, len(words)))
        self.runs = dict(runs)
        self.run_list = np.array(sorted(runs), np.uint64)
        keys = [self.keys(np.array(w), np.array([0]), np.array([len(w)]))[:, 0] for w in self.words]
        self.items: dict[int, set[int]] = defaultdict(set)
        for number, own in enumerate(keys):
            for key in own.tolist():
                self.items[key].add(number)
        self.key_list = np.array(sorted(self.items), np.uint64)

    @staticmethod
    def run_codes(words: np.ndarray, size: int) -> np.ndarray:
        """Hash of every run of ``size`` words."""
        count = max(len(words) - size + 1, 0)
        codes = np.zeros(count, np.uint64)
        for at in range(size):
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count].astype(np.uint64)
        return codes

    def keys(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row of window keys per repetition."""
        rows = []
        end = len(words)
        padded = np.append(words, PAST_END)
        for walk in range(WALKS):
            at = np.zeros(len(starts), np.int64)
            seen = np.empty((int(1.7 * sizes.max()) + 1, len(starts)), np.int64)
            for step in range(len(seen)):
                seen[step] = padded[np.where(at < sizes, np.minimum(starts + at, end), end)]
                at += (self.codes[walk][seen[step]] * self.steps[step] >> np.uint64(63)).astype(np.int64)
            for sample in range(SAMPLES):
                key = np.full(len(starts), walk * SAMPLES + sample, np.uint64)
                for place in self.places[walk, sample]:
                    picked = seen[(place * sizes).astype(np.int64), np.arange(len(starts))]
                    key = (key ^ self.codes[0][picked]) * np.uint64(0xFF51AFD7ED558CCD)
                    key ^= key >> np.uint64(32)
                rows.append(key)
        return np.stack(rows)

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the windows that share a run of words with an item."""
        codes = self.run_codes(words, self.run)
        known = np.flatnonzero(words[: len(codes)])  # a run of an item begins with a known word
        near = np.searchsorted(self.run_list, codes[known]).clip(max=len(self.run_list) - 1)
        hits = known[self.run_list[near] == codes[known]]
        found = {(max(at - before, 0), n) for at in hits.tolist() for before, n in self.runs[int(codes[at])]}
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    def unedited(self, words: np.ndarray) -> set[int]:
        """Ids of the items too short for an edit that occur in ``words``."""
        found = set()
        for size, items in self.exact.items():
            hits = np.flatnonzero(np.isin(self.run_codes(words, size), self.exact_codes[size]))
            for run in {tuple(words[at : at + size].tolist()) for at in hits.tolist()}:
                found.update(items.get(run, ()))
        return found

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Number of the text, item id and edits for every item found."""
        held, starts, sizes, owners, offset = [], [], [], [], 0
        get = self.vocabulary.get
        for number, text in enumerate(texts):
            words = np.array([get(word, 0) for word in WORD.findall(text.lower())], np.int64)
            for item_id in self.unedited(words):
                yield number, item_id, 0
            if not self.ids or len(words) < self.run:
                continue
            first, size = self.windows(words)
            if len(first):
                starts.append(first + offset)
                sizes.append(size)
                owners += [(number, offset, offset + len(words))] * len(first)
                held.append(words)
                offset += len(words)
        if not held:
            return
        words, starts, sizes = np.concatenate(held), np.concatenate(starts), np.concatenate(sizes)
        candidates = set()
        for part in range(0, len(starts), 20_000):
            keys = self.keys(words, starts[part : part + 20_000], sizes[part : part + 20_000])
            near = np.searchsorted(self.key_list, keys).clip(max=len(self.key_list) - 1)
            for row, column in zip(*np.nonzero(self.key_list[near] == keys)):
                window = part + int(column)
                candidates |= {(window, item) for item in self.items[int(keys[row, column])]}
        best: dict[tuple[int, int], int] = {}
        for window, item in candidates:
            number, first, last = owners[window]
            own, edits = self.words[item], allowed_edits(len(self.words[item]))
            if best.get((number, item)) == 0:
                continue
            start = int(starts[window])
            stretch = words[max(start - edits, first) : min(start + len(own) + edits, last)].tolist()
            if (Counter(own) & Counter(stretch)).total() < len(own) - edits:
                continue
            distance = edit_distance(own, stretch)
            if distance <= edits:
                best[number, item] = min(distance, best.get((number, item), distance))
        for (number, item), distance in best.items():
            yield number, self.ids[item], distance


def search_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # of a bounded block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in small_batches(batches):
            if not index.vocabulary:
                return
            doc_ids = batch.column("doc_id").to_pylist()
            rows = [(doc_ids[n], item, edits) for n, item, edits in index.search(batch.column("text").to_pylist())]
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

    return docs.mapInArrow(run, "doc_id long, item_id long, edits long")


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``edits``.

    Case and punctuation do not count. At most a fifth of an item's words may
    be changed, so items under five words must occur as they are. Repeated rows
    give repeated results; a row without an id is reported without one. Empty
    texts hold, and items without a word match, nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = id_and_text(docs)
    found = [search_block(rows, [tuple(r) for r in items.where(block == n).collect()]) for n in range(blocks)]
    return reduce(DataFrame.union, found)


def find_items_at(spark: SparkSession, folder: str) -> DataFrame:
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
