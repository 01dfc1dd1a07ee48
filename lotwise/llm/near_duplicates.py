"""Near-duplicate documents by an inverted join over MinHash coordinates.

Documents with one set of word shingles become one node. A node is posted
under each of its signature's (coordinate, value) pairs, and two nodes can only
match if they meet under at least ``LEAST_MATCHES`` of them. Counting those
collisions uses prefix and skip merging: only a node's rarest values are
merged, just enough of them that a match must show up there, and the long
postings are skipped, their collisions being counted from the two signatures.

A posting may still hold thousands of copies of one text. So its nodes are
first linked to one leader each, which joins such groups with few links; pairs
are then formed only between nodes that are still apart. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.components import components
from lotwise.llm.texts import growing, id_and_text, saved, small_batches
from lotwise.sources.tables import read_table

COORDINATES = 32
# Of 32 coordinates, sets with a similarity of 0.8 agree in 26 on average, and
# in fewer than 15 once in 100,000 pairs.
LEAST_MATCHES = 15
SHINGLE_WORDS = 4
PERCENT = 80

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, COORDINATES, np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Words are parted by ASCII white space, A-Z in lower case. Fewer words than
    a shingle has are one shingle; no word gives an empty set.
    """
    words = text.encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for at in range(width):
        mixed += hashes[at : at + count] * _WORD_FACTORS[at]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least hash of the set under each of the coordinates' hash functions."""
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * _FACTORS + _OFFSETS
        low = np.minimum(low, part.min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a digest of the set (null if it is empty) and the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, contents, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles))
            lists = pa.ListArray.from_arrays(
                pa.array(range(0, COORDINATES * len(sizes) + 1, COORDINATES), pa.int32()),
                pa.array(np.concatenate(signatures) if signatures else [], pa.int32()),
            )
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "signature"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, content binary, signature array<int>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def post_coordinates(nodes: DataFrame) -> DataFrame:
    """Postings of each node's rarest coordinate values.

    Values that no other node has cannot collide; they fill the prefix first.
    A node that shares fewer than ``LEAST_MATCHES`` values is not posted.
    ``weight`` is how often the node's values occur: most in the middle of a
    group of copies.
    """
    values = nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    common = values.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    held = values.join(growing(common), ["coordinate", "value"]).groupBy("node")
    ranked = held.agg(
        F.sum("n").alias("weight"), F.array_sort(F.collect_list(F.struct("n", "coordinate", "value"))).alias("held")
    )
    prefix = F.slice("held", 1, F.size("held") - (LEAST_MATCHES - 1))
    return (
        ranked.where(F.size("held") >= LEAST_MATCHES)
        .select("node", "weight", F.explode(prefix).alias("at"))
        .select("node", "weight", F.struct("at.coordinate", "at.value").alias("at"))
    )


def leader_pairs(postings: DataFrame) -> DataFrame:
    """Every node with the most central node of each of its postings."""
    leaders = postings.groupBy("at").agg(F.max(F.struct("weight", "node")).alias("leader"))
    pairs = postings.join(growing(leaders), "at").select(F.col("leader.node").alias("a"), F.col("node").alias("b"))
    return pairs.where("a <> b").distinct()


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes and signatures allow the similarity."""
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    same = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda hit: hit))
    sides = [
        nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("signature").alias(f"sig_{s}"))
        for s in "ab"
    ]
    joined = pairs.join(growing(sides[0]), "a").join(growing(sides[1]), "b")
    return joined.where((100 * small >= PERCENT * large) & (same >= LEAST_MATCHES)).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets have the similarity."""
    sides = [sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"]
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    joined = pairs.join(growing(sides[0]), "a").join(growing(sides[1]), "b")
    return joined.where(100 * both >= PERCENT * either).select("a", "b")


def _apart(postings: DataFrame) -> DataFrame:
    """Postings under keys where nodes of different components still meet."""
    mixed = postings.groupBy("at").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return postings.join(growing(mixed.where("low < high").select("at")), "at")


def remaining_pairs(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that could still join two components, by a prefix join on the sets.

    Sorted from rare to frequent, two sets with the similarity first meet at a
    shingle after which both have enough left for the overlap it takes. A copy
    with many edits has many shingles of its own before that, so large groups
    of loosely alike texts form few pairs, and no link is lost.
    """
    open_nodes = _apart(postings).select("node", "component").distinct()
    entries = sets.join(growing(open_nodes), "node").select(
        "node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("at")
    )
    common = entries.groupBy("at").agg(F.count("*").alias("often")).where("often > 1")
    held = F.array_sort(F.collect_list(F.struct("often", "at")))
    ranked = entries.join(growing(common), "at").groupBy("node", "component", "n").agg(held.alias("held"))
    prefix = (
        ranked.select("node", "component", "n", F.size("held").alias("size"), F.posexplode("held").alias("before", "at"))
        .withColumn("left", F.col("size") - F.col("before"))
        .where(100 * F.col("left") >= PERCENT * F.col("n"))
        .select("node", "component", "n", "left", "at.at")
    )
    prefix = saved(_apart(prefix), "prefix")
    a, b = prefix.alias("a"), prefix.alias("b")
    enough = (100 + PERCENT) * F.least("a.left", "b.left") >= PERCENT * (F.col("a.n") + F.col("b.n"))
    met = (F.col("a.at") == F.col("b.at")) & (F.col("a.component") < F.col("b.component")) & enough
    return a.join(growing(b), met).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def link_groups(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Size of every document's shingle set and the group it belongs to.

    One row per input row. ``component_id`` is the least id reachable over
    links, and ``kept`` marks the row that has it. Texts without words are
    linked with nothing. A row without an id is left alone too: it is kept and
    has no component. Rows that share an id share its links.
    """
    docs = id_and_text(docs)
    sketches = saved(sketch(docs, width), "sketches")
    nodes = saved(
        sketches.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("content", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.signature"),
        "nodes",
    )
    postings = saved(post_coordinates(nodes), "postings")
    posted = postings.select(F.col("node").alias("doc_id")).distinct()
    copied = docs.join(growing(posted), "doc_id", "left_semi")
    sets = saved(full_sets(copied, width), "sets")
    links = saved(confirmed(likely(leader_pairs(postings), nodes), sets), "leader-links")
    joined = components(links)
    apart = postings.join(growing(joined), "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = confirmed(remaining_pairs(saved(apart, "apart"), sets), sets)
    groups = components(links.union(more))
    classes = nodes.join(growing(groups), "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(growing(classes), "content", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def link_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    return link_groups(read_table(spark, folder, "documents"))
