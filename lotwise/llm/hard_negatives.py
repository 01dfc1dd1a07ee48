"""Hard negatives: rows of another label that score almost as high as a positive.

All vectors are laid out along a Hilbert curve, label by label, and written as
Parquet rows of some hundred vectors each, the blocks. A block's zone map holds
the least and greatest value of every component. With interval arithmetic it
bounds the scores that an anchor can reach in the block, so that only blocks in
which one of the anchor's score windows can be met are joined to it and read.
The bounds leave nothing out: results are those of comparing all rows.

Anchors travel in chunks. Pairs of a chunk and a block are the unit of work;
each gives at most ``k`` rows for a window, however many rows tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.hilbert import hilbert_places
from lotwise.llm.texts import saved

BLOCK_ROWS = 512
CHUNK_ANCHORS = 256
# Zone maps that are held against a chunk of anchors at once.
SHELF_BLOCKS = 4096
CURVE_AXES, CURVE_BITS = 20, 3
LEAST, MOST = -(2**63), 2**63 - 1

BLOCK_COLUMNS = (
    "block long, least array<double>, most array<double>, low_label long, high_label long, "
    "ids binary, labels binary, anchors binary, vectors binary"
)
ANCHOR_COLUMNS = "anchor_id long, label long, vector binary, lows array<long>, highs array<long>"
CHUNK_COLUMNS = "chunk long, anchor_ids binary, anchor_labels binary, anchor_vectors binary, lows binary, highs binary"


def usable_rows(vectors: DataFrame, anchor: str | Column) -> DataFrame:
    """One row for each id that has a label and a vector of finite numbers."""
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    anchor = F.expr(anchor) if isinstance(anchor, str) else anchor
    row = F.struct(F.col("label").cast("long").alias("label"), "embedding", anchor.alias("anchor"))
    whole = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~unfit)
    rows = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(row).alias("row"))
    return rows.select("vec_id", "row.label", "row.embedding", F.coalesce("row.anchor", F.lit(False)).alias("anchor"))


def _places(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component number and value of every component."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(starts, sizes), values


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; what a short one lacks is 0."""
    rows, axes, values = _places(column)
    found = np.zeros((len(column), width))
    found[rows, axes] = values
    return found


def component_spread(rows: DataFrame) -> np.ndarray:
    """Mean and deviation of each component, from sums over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, axes, values = _places(batch.column("embedding"))
            sums = [np.bincount(axes, weights) for weights in (np.ones(len(axes)), values, values * values)]
            columns = [pa.array(np.arange(len(sums[0])), pa.int64()), *(pa.array(s, pa.float64()) for s in sums)]
            yield pa.RecordBatch.from_arrays(columns, ["axis", "n", "total", "squares"])

    sums = rows.select("embedding").mapInArrow(run, "axis long, n double, total double, squares double")
    # as many rows as a vector has components
    found = sums.groupBy("axis").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("axis").collect()
    n, total, squares = np.array([tuple(r)[1:] for r in found] or [(1.0, 0.0, 0.0)]).T
    return np.array([total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))])


def along_curve(rows: DataFrame, spread: np.ndarray) -> DataFrame:
    """Adds ``place`` on a Hilbert curve through the components that vary most."""
    mean, deviation = spread
    axes = np.argsort(-deviation, kind="stable")[:CURVE_AXES]
    half = 1 << CURVE_BITS - 1
    cell = np.where(deviation > 0, deviation, 1) * 2 / half

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor((matrix(batch.column("embedding"), len(mean)) - mean) / cell) + half
            places = hilbert_places(np.clip(cells[:, axes], 0, 2 * half - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, label long, embedding {kind}, anchor boolean, place long")


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows; the last may have fewer."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        while held.num_rows >= size:
            yield held.slice(0, size).combine_chunks()
            held = held.slice(size)
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _row(schema: str, values: list) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names)


def pack_blocks(placed: DataFrame, width: int, steps: int) -> DataFrame:
    """Blocks of neighbours with their zone maps, components floored to steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(regrouped(batches, BLOCK_ROWS), first):
            vectors = np.floor(matrix(rows.column("embedding").chunk(0), width) * steps)
            ids, labels = (rows.column(name).to_numpy().astype("<i8") for name in ("vec_id", "label"))
            anchors = rows.column("anchor").to_numpy()
            zone = [vectors.min(axis=0), vectors.max(axis=0), labels.min(), labels.max()]
            yield _row(BLOCK_COLUMNS, [number, *zone, *(x.tobytes() for x in (ids, labels, anchors, vectors))])

    # a vector that many rows share is parted by the ids
    order = ["label", "place", "vec_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCK_COLUMNS)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as 64-bit integers, at their ends if beyond."""
    if max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in side], object) for side in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LEAST, MOST).astype(np.int64)


def leaders(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` greatest allowed scores and of their ties."""
    if scores.shape[1] > k:
        ranked = np.partition(np.where(allowed, scores, LEAST), -k, axis=1)
        allowed = allowed & (scores >= ranked[:, -k, None])
    return np.nonzero(allowed)


def list_anchors(blocks: DataFrame, k: int) -> DataFrame:
    """The anchors, each with a window for its positives.

    The window begins at the ``k``-th best score in the anchor's own block, where
    the curve has put its neighbours; the best rows of all can't score less.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, anchors, vectors in zip(*(batch.column(c).to_pylist() for c in ("ids", "labels", "anchors", "vectors"))):
                ids, labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
                vectors = np.frombuffer(vectors).reshape(len(ids), -1)
                at = np.flatnonzero(np.frombuffer(anchors, bool))
                others = (labels[at, None] == labels) & (ids[at, None] != ids)
                scores = np.where(others, exact_scores(vectors[at], vectors), LEAST)
                floors = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(at), LEAST)
                columns = [
                    pa.array(ids[at]),
                    pa.array(labels[at]),
                    pa.array([v.tobytes() for v in vectors[at]], pa.binary()),
                    pa.array([[floor] for floor in floors.tolist()], pa.list_(pa.int64())),
                    pa.array([[MOST]] * len(at), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ANCHOR_COLUMNS.split(", ")])

    return blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(run, ANCHOR_COLUMNS)


def pack_anchors(anchors: DataFrame) -> DataFrame:
    """Chunks of anchors, in the order in which the curve has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(regrouped(batches, CHUNK_ANCHORS), first):
            ids, labels = (rows.column(name).to_numpy().astype("<i8") for name in ("anchor_id", "label"))
            windows = max(map(len, rows.column("lows").to_pylist()))
            ends = []
            for name, none in (("lows", MOST), ("highs", LEAST)):  # a window that is missing is an empty one
                ends.append(np.array([x + [none] * (windows - len(x)) for x in rows.column(name).to_pylist()], "<i8"))
            vectors = b"".join(rows.column("vector").to_pylist())
            yield _row(CHUNK_COLUMNS, [number, ids.tobytes(), labels.tobytes(), vectors, *(e.tobytes() for e in ends)])

    return anchors.mapInArrow(run, CHUNK_COLUMNS)


def _chunk(row: dict) -> tuple[np.ndarray, ...]:
    ids, labels = (np.frombuffer(row[name], "<i8") for name in ("anchor_ids", "anchor_labels"))
    vectors = np.frombuffer(row["anchor_vectors"]).reshape(len(ids), -1)
    lows, highs = (np.frombuffer(row[name], "<i8").reshape(len(ids), -1) for name in ("lows", "highs"))
    return ids, labels, vectors, lows, highs


def blocks_to_read(chunks: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """``chunk``, ``block`` and the anchors with a window that the block may meet."""
    shelves = math.ceil(blocks.count() / SHELF_BLOCKS) or 1
    zone = F.struct("block", "least", "most", "low_label", "high_label")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(shelves)).alias("shelf")).agg(F.collect_list(zone).alias("zones"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, labels, vectors, lows, highs = _chunk(row)
                zones = row["zones"]
                least, most = (np.array([z[name] for z in zones]) for name in ("least", "most"))
                low_label, high_label = (np.array([z[name] for z in zones]) for name in ("low_label", "high_label"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                rounding = 1e-9 * (np.abs(vectors) @ np.maximum(np.abs(least), np.abs(most)).T)
                upper = up @ most.T + down @ least.T + rounding
                lower = up @ least.T + down @ most.T - rounding
                has = (low_label <= labels[:, None]) & (labels[:, None] <= high_label)
                if not same_label:
                    has = ~(has & (low_label == high_label))
                met = np.zeros_like(has)
                for low, high in zip(lows.T, highs.T):
                    met |= (upper >= low[:, None]) & (lower <= high[:, None]) & (low <= high)[:, None]
                wanted = [np.flatnonzero(w).astype("<i4") for w in (met & has).T]
                found = [(row["chunk"], z["block"], w.tobytes()) for z, w in zip(zones, wanted) if len(w)]
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "block", "wanted"])

    sent = chunks.withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))))
    return sent.join(zones, "shelf").mapInArrow(run, "chunk long, block long, wanted binary")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Up to ``k`` rows for each anchor and window, with their ``rank`` from 1.

    Rows of the anchor's label, or else of any other, whose score lies in the
    window, both ends included: higher scores first, then lower ids.
    """
    chunks = saved(pack_anchors(anchors), "anchor-chunks")
    chosen = saved(blocks_to_read(chunks, blocks, same_label), "blocks-to-read")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                at = np.frombuffer(row["wanted"], "<i4")
                anchor_ids, anchor_labels, anchor_vectors, lows, highs = (x[at] for x in _chunk(row))
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                scores = exact_scores(anchor_vectors, np.frombuffer(row["vectors"]).reshape(len(ids), -1))
                fit = ((anchor_labels[:, None] == labels) == same_label) & (anchor_ids[:, None] != ids)
                for window, (low, high) in enumerate(zip(lows.T, highs.T)):
                    a, b = leaders(scores, fit & (scores >= low[:, None]) & (scores <= high[:, None]), k)
                    found.append(np.array([anchor_ids[a], np.full(len(a), window), -scores[a, b], ids[b]]))
            rows = np.concatenate([np.empty((4, 0), np.int64), *found], axis=1)
            rows = rows[:, np.lexsort(rows[::-1])]
            group = np.flatnonzero((np.diff(rows[:2], axis=1, prepend=rows[:2, :1] - 1) != 0).any(axis=0))
            rank = np.arange(rows.shape[1]) - np.repeat(group, np.diff(np.append(group, rows.shape[1])))
            anchor, window, score, vec_id = rows[:, rank < k]
            columns = [pa.array(c) for c in (anchor, window, -score, vec_id)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "window", "score", "vec_id"])

    pairs = chosen.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(chunks, "chunk")
    found = pairs.mapInArrow(run, "anchor_id long, window long, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: str | Column = "vec_id % 100 = 0",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    steps: int = 256,
) -> DataFrame:
    """``negatives`` for each of an anchor's ``positives``, hardest first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are
    floored to whole steps, ``steps`` to 1, and a score is the inner product of
    two such vectors. An anchor's positives are the best other rows of its label;
    a positive's negatives are the best rows of other labels that reach
    ``percent`` of its score without passing it. Equal scores come by id.

    A row without id, label or vector, or with a component that is missing or not
    finite, takes no part. An id that repeats counts once, with its greatest label
    and vector. What a shorter vector lacks counts as 0. Pairs without negatives
    give no rows.
    """
    rows = saved(usable_rows(vectors, anchor), "vectors")
    spread = component_spread(rows)
    blocks = saved(pack_blocks(along_curve(rows, spread), spread.shape[1], steps), "vector-blocks")
    anchors = saved(list_anchors(blocks, positives), "anchors")
    best = best_in_windows(anchors, blocks, True, positives).withColumnRenamed("vec_id", "positive_id")
    best = saved(best.withColumnRenamed("score", "positive_score").drop("window"), "positives")
    low = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    # the first windows are those of the first positives, so they keep their numbers
    ends = F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), "positive_score")))
    windows = best.where("positive_score >= 0").groupBy("anchor_id").agg(ends.alias("ends"))
    windows = windows.select("anchor_id", F.col("ends.low").alias("lows"), F.col("ends.positive_score").alias("highs"))
    hard = best_in_windows(anchors.drop("lows", "highs").join(windows, "anchor_id"), blocks, False, negatives)
    hard = hard.select("anchor_id", (F.col("window") + 1).alias("of"), "rank", "vec_id", "score")
    return hard.join(best.withColumnRenamed("rank", "of"), ["anchor_id", "of"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
