"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import growing, saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours, larger or not larger, to its least one."""
    both = links if not large else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(growing(least), "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    to_least = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return to_least.union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it.

    ``links`` has columns ``a`` and ``b``; nodes without links are left out.
    Large and small stars in turn shorten every path to one link. Each round
    replaces the links, one row per node in the end, and none is collected.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = saved(links.where("a <> b").select(*ends).distinct(), "links")
    sums = None
    while True:
        links = saved(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sums:
            break
        sums = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
