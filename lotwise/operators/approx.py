"""Approximate aggregates for very large inputs.

Both are mergeable sketches, so each task summarises its own rows and only
the small sketches are shuffled, however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.numbers import clean_double
from lotwise.functions.text import strip_ws
from lotwise.operators.segments import SEGMENT_KEYS, segment_rows

# HyperLogLog with 2^12 buckets: about 1.6% relative standard error. Small
# groups stay in the sketch's exact list and set modes.
HLL_LG_K = 12
# Rank error of the quantile summaries, as a fraction of the group size.
QUANTILE_ACCURACY = 10_000


def approx_models_per_segment(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per segment: exact listing count and estimated distinct models."""
    seg = segment_rows(rows, extra=("model_name",))
    return seg.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("num_auto"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("model_name", lg_k)), F.lit(0))
        .cast("long")
        .alias("approx_num_modelli"),
    )


def approx_price_quantiles(
    prices: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per (make, model): count of real prices and approximate quantiles."""
    rows = prices.select(
        strip_ws("make_name").alias("make_name"),
        strip_ws("model_name").alias("model_name"),
        clean_double("price").alias("price"),
    ).where(F.col("price").isNotNull())
    q = rows.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(
        "make_name", "model_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
