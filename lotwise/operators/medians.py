"""Exact medians of groups of any size.

Values are first counted by ranges, which are the same for all groups. Only the
range that holds a group's middle is then looked at value by value. So no group is
collected or sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About this many ranges for every doubling of a value.
RANGES = 64


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``n`` values and their ``median``, the mean of the two middle ones.

    ``value`` is a double; null and NaN don't count, and a null key is a key.
    """
    known = rows.where(F.col(value).isNotNull() & ~F.isnan(value)).withColumnRenamed(value, "_value")
    # the keys are replaced by one that is never null, so that ranges join to values
    known = known.select(
        *keys,
        F.struct(*keys).alias("_group"),
        F.when(F.col("_value") < 0, -F.floor(F.log2(1 - F.col("_value")) * RANGES))
        .otherwise(F.floor(F.log2(1 + F.col("_value")) * RANGES))
        .alias("_range"),
        "_value",
    )
    group = Window.partitionBy("_group")
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    ranges = known.groupBy("_group", "_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_group",
        "_range",
        "_size",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias("n"),
    )
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low)).drop("_size")
    upto = Window.partitionBy("_group", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    # One or two ranges a group are looked up, so the other values are never sorted or held.
    near = known.join(middle.hint("shuffle_hash"), ["_group", "_range"])
    counts = near.groupBy(*keys, "_group", "_range", "_before", "n", "_value").agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.withColumn("_last", F.col("_before") + F.sum("_n").over(upto))
    held = placed.where((F.col("_last") >= low) & (F.col("_last") - F.col("_n") < high))
    # one or two values are left in each group
    median = (F.min("_value") + F.max("_value")) / 2
    return held.groupBy(*keys).agg(F.max("n").alias("n"), median.alias("median"))
