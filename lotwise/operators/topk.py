"""Top-k items per group from pre-aggregated counts.

The counts arrive one row per (group, item), already reduced map-side. A
``row_number`` filter is planned as a window group limit: each partition
keeps only its best k rows per group before the shuffle on the group keys,
so a group with a huge vocabulary still ships at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    counts: DataFrame,
    keys: list[str],
    item: str,
    score: str,
    k: int = 3,
    tie_break: list[Column] | None = None,
    out: str = "top",
    keep_score: bool = True,
) -> DataFrame:
    """Per group of ``keys``: up to ``k`` items by ``score`` descending.

    Ties are broken by ``tie_break`` (default: the item ascending, in code
    point order). Returns one row per group that has items, with ``out`` an
    array of structs ``(item, score)`` or of items, best first.
    """
    order = [F.col(score).desc(), *(tie_break or [F.col(item).asc()])]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if keep_score:
        elem = F.struct(F.col(item), F.col(score))
    else:
        elem = F.col(item)
    collected = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), elem.alias("v")))).alias("_ranked")
    )
    return collected.select(*keys, F.transform("_ranked", lambda x: x["v"]).alias(out))
