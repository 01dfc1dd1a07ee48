"""Periodic runs of words: stretches that repeat with a fixed period.

Periods are searched octave by octave: from 1, from 2 to 3, from 4 to 7 and so
on. A text is exploded into overlapping tiles for each octave, longer ones for
longer periods, so that a very long text becomes many independent pieces of
work; octaves whose tiles would be alike share them.

Within a tile, boundaries stand so close that in every run the block of words at
some boundary recurs one period on; 64-bit hashes of all blocks show where. At the
first and last such boundary of a run, Z-functions tell for each period how many
words to the left, and to the right, still belong to it.

A tile sees a fragment of a run that is longer than itself. Fragments are
shuffled by document and period, and those that overlap by a period are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.texts import id_and_text, small_batches

LEAST_WORDS = 12
TILE_WORDS = 16_384
# The tiles of longer texts are dealt out to all tasks.
LONG_TEXT = 1_000_000
SLICE_WORDS = 500_000
ROW = ["doc_id", "version"]
TILE_COLUMNS = "doc_id long, version long, first long, low int, high int, words binary"
FRAGMENT_COLUMNS = "doc_id long, version long, period long, start long, end long"

NO_WORD = -1 << 62
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def reach(octave: int) -> int:
    """Words that a tile has before its own part; twice as many follow it."""
    return max(LEAST_WORDS, 2 << octave)


def grid(octave: int) -> tuple[int, int]:
    """Distance of the boundaries, and words that recur at one of a run's.

    A run of period p goes on repeating for max(p, 12 - p) words or more, that
    is for 11, 9, 6, 8, 16, ... words in the octaves. Distance and block together
    are at most one more, so a boundary stands where a whole block recurs.
    """
    return ((4, 8), (2, 8), (2, 4))[octave] if octave < 3 else (1 << octave - 1, 1 << octave - 1)


def word_numbers(text: str) -> np.ndarray:
    """The words of a text, parted by ASCII white space, equal ones as one number."""
    words = text.encode().split()
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def tile_places(size: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """First and last octave, start and end of each tile of a text."""
    octaves = range((size // 2).bit_length())
    for length, same in groupby(octaves, lambda octave: min(size, max(tile_words, 16 << octave))):
        same = list(same)
        margin = reach(same[-1])
        for start in range(0, size, length):
            yield same[0], same[-1], max(start - margin, 0), min(start + length + 2 * margin, size)


def cut_tiles(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """The tiles of all texts with enough words."""
    for batch in small_batches(batches):
        found = []
        for doc_id, version, text in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text"))):
            numbers = word_numbers(text)
            if len(numbers) >= LEAST_WORDS:
                for low, high, start, end in tile_places(len(numbers), tile_words):
                    found.append((doc_id, version, start, low, high, numbers[start:end].tobytes()))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TILE_COLUMNS.split(", ")])


def z_function(items: list[int]) -> list[int]:
    """For each place, how many items from there on equal those from the start."""
    size = len(items)
    found = [0] * size
    found[0] = size
    left = right = 0
    for at in range(1, size):
        same = min(found[at - left], right - at) if at < right else 0
        while at + same < size and items[same] == items[at + same]:
            same += 1
        found[at] = same
        if at + same > right:
            left, right = at, at + same
    return found


@lru_cache(maxsize=1 << 16)
def shorter_periods(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def repeats_sooner(blocks: np.ndarray, block: int, start: int, period: int) -> bool:
    """Whether the words from ``start`` on already repeat with a part of the period."""
    places = [*range(start, start + period - block, block), start + max(period - block, 0)]
    return any(all(blocks[at] == blocks[at + short] for at in places) for short in shorter_periods(period))


def words_before(words: np.ndarray, boundary: int, octave: int) -> list[int]:
    """For each period, how many words before a boundary equal those one period on."""
    before = words[max(boundary - grid(octave)[0], 0) : boundary].tolist()
    ahead = words[boundary : boundary + (2 << octave) - 1].tolist()
    if not before:
        return [0] * (len(ahead) + 1)
    # backwards: the words before the boundary, then those before each later place
    found = z_function([*reversed(before), NO_WORD, *reversed(before + ahead)])
    return found[len(before) + len(ahead) + 1 : len(before) : -1]


def words_after(words: np.ndarray, boundary: int, octave: int) -> list[int]:
    """For each period, how many words from a boundary on equal those one period on."""
    return z_function(words[boundary : boundary + (2 << octave) + sum(grid(octave))].tolist())


def solve(tiles: list[np.ndarray], low: int, highs: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Tile, period, start and end of the runs in tiles that begin with one octave.

    The tiles come with their last octaves in descending order. A number stands
    for different words in different tiles, so each tile gets numbers of its own.
    """
    parts = [x for at, tile in enumerate(tiles) for x in (tile.astype(np.int64) + (at << 32), [-1 - at])]
    words = np.concatenate(parts)
    starts = np.cumsum([0, *(len(tile) + 1 for tile in tiles)])
    hashes = {1: words.view(np.uint64) * _FACTORS[0]}
    hashes[1] ^= hashes[1] >> np.uint64(31)
    for octave in range(low, highs[0] + 1):
        step, block = grid(octave)
        size = int(starts[sum(high >= octave for high in highs)])
        while max(hashes) < block:
            half = max(hashes)
            whole = hashes[half] * _FACTORS[half.bit_length()]
            whole[:-half] += hashes[half][half:]
            hashes[2 * half] = whole
        hashes = {n: h for n, h in hashes.items() if n in (4, 8) or n == max(hashes)}
        blocks = hashes[block]
        before, after = cache(partial(words_before, words, octave=octave)), cache(partial(words_after, words, octave=octave))
        for period in range(1 << octave, min(2 << octave, size)):
            at = np.flatnonzero(blocks[: size - period : step] == blocks[period:size:step])
            if not len(at):
                continue
            # blocks recur at all boundaries within a run, so only its first and last one matter
            gaps = np.flatnonzero(np.diff(at) > 1)
            firsts, lasts = at[np.append(0, gaps + 1)] * step, at[np.append(gaps, -1)] * step
            for first, last in zip(firsts.tolist(), lasts.tolist()):
                if repeats_sooner(blocks, block, first, period):
                    continue
                start, end = first - before(first)[period], last + period + after(last)[period]
                if end - start >= max(LEAST_WORDS, 2 * period):
                    tile = int(np.searchsorted(starts, start, "right")) - 1
                    yield tile, period, start - int(starts[tile]), end - int(starts[tile])


def tile_slices(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    """Tiles to solve together: of one first octave, and not too many words."""
    rows = sorted(batch.to_pylist(), key=lambda row: (row["low"], -row["high"]))
    for _, same in groupby(rows, lambda row: row["low"]):
        part, size = [], 0
        for row in same:
            part.append(row)
            size += len(row["words"]) // 4
            if size >= SLICE_WORDS:
                yield part
                part, size = [], 0
        if part:
            yield part


def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs in each tile, as far as the tile shows them."""
    for batch in batches:
        found = []
        for part in tile_slices(batch):
            words = [np.frombuffer(row["words"], np.int32) for row in part]
            for tile, period, start, end in solve(words, part[0]["low"], [row["high"] for row in part]):
                row = part[tile]
                found.append((row["doc_id"], row["version"], period, row["first"] + start, row["first"] + end))
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(5)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FRAGMENT_COLUMNS.split(", ")])


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs from fragments that overlap by a period or more."""
    in_order = Window.partitionBy(*ROW, "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    numbered = fragments.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(in_order))
    runs = numbered.groupBy(*ROW, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select(*ROW, "start", "period", (F.col("end") - F.col("start")).alias("length"))


def text_version(text: str) -> Column:
    """Digest that tells texts under the same id apart."""
    return F.xxhash64(text)


def runs_of(rows: DataFrame, tile_words: int) -> DataFrame:
    """``runs`` of every text that has some, by start, then period."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_tiles(batches, tile_words)

    def cut_and_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_fragments(cut(batches))

    rows, long = rows.select(*ROW, "text"), F.length("text") >= LONG_TEXT
    spread = rows.where(long).mapInArrow(cut, TILE_COLUMNS).repartition(*ROW, "first", "low")
    fragments = spread.mapInArrow(find_fragments, FRAGMENT_COLUMNS)
    found = stitched(rows.where(~long).mapInArrow(cut_and_find, FRAGMENT_COLUMNS).union(fragments))
    return found.groupBy(*ROW).agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def without_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``n_words`` and ``collapsed``: each run cut down to its first period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, texts = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if runs:
                    kept = np.ones(len(words), bool)
                    for found in runs:
                        kept[found["start"] + found["period"] : found["start"] + found["length"]] = False
                    words = [words[at] for at in np.flatnonzero(kept)]
                texts.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), batch.column("runs"), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "n_words", "collapsed"])

    kind = rows.schema["runs"].dataType.simpleString()
    return rows.select("doc_id", "text", "runs").mapInArrow(
        run, f"doc_id long, runs {kind}, n_words long, collapsed string"
    )


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``doc_id``, its periodic ``runs``, ``n_words`` and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch
    of at least 12 words and two periods in which words one period apart are
    equal, that can't be made longer; the period is its smallest. In the collapsed
    text, words joined by one space, only the first period of each run is left.

    One row per input row. A missing or empty text has no words and no runs;
    ``runs`` is then an empty list. Rows may repeat or lack an id.
    """
    rows = id_and_text(docs).withColumn("version", text_version("text"))
    runs = runs_of(rows, tile_words).select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    none = F.array().cast(runs.schema["runs"].dataType)
    return without_repeats(rows.join(runs, same, "left").withColumn("runs", F.coalesce("runs", none)))
