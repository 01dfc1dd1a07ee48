"""Price statistics per make and model (job 1), flat and nested by make.

Every statistic is a mergeable aggregate (count, min, max, exact decimal
sum, set of years), so Spark combines map-side before the shuffle and one
very common model costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import clean_double, price_mean, price_sum
from lotwise.functions.text import strip_ws
from lotwise.session import shared_root

STAT_FIELDS = ["model_name", "car_count", "min_price", "max_price", "avg_price", "years_present"]


def prepare_prices(df: DataFrame, strip: bool = True) -> DataFrame:
    """Names stripped (optionally); NaN prices turned into null."""
    make = strip_ws("make_name") if strip else F.col("make_name")
    model = strip_ws("model_name") if strip else F.col("model_name")
    return df.select(
        make.alias("make_name"),
        model.alias("model_name"),
        clean_double("price").alias("price"),
        F.col("year"),
    )


def price_aggregates(price: str = "price", year: str | None = "year") -> list[Column]:
    """Partial-friendly aggregates behind the price statistics."""
    aggs = [
        F.count(F.lit(1)).alias("car_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        price_sum(price).alias("price_total"),
        F.count(price).alias("price_count"),
    ]
    if year is not None:
        aggs.append(F.array_sort(F.collect_set(year)).alias("years_present"))
    return aggs


def finish_price_stats(df: DataFrame, keys: list[str], with_years: bool = True) -> DataFrame:
    """Turn the aggregate columns into the published statistics."""
    cols = [
        *keys,
        "car_count",
        "min_price",
        "max_price",
        price_mean(F.col("price_total"), F.col("price_count")).alias("avg_price"),
    ]
    if with_years:
        cols.append("years_present")
    return df.select(*cols)


def model_price_stats(prices: DataFrame) -> DataFrame:
    """One row per (make, model): count, min, max, mean price and years.

    ``prices`` has ``make_name, model_name, price, year``. Names are stripped
    and stay case-sensitive; null is a group value. Rows with a null or NaN
    price still count but do not enter min, max or mean.
    """
    prepared = prepare_prices(prices)
    agg = prepared.groupBy("make_name", "model_name").agg(*price_aggregates())
    return finish_price_stats(agg, ["make_name", "model_name"])


def model_year_price_stats(prices: DataFrame) -> DataFrame:
    """One row per (make, model, year): count, min, max and mean price."""
    prepared = prepare_prices(prices)
    agg = prepared.groupBy("make_name", "model_name", "year").agg(*price_aggregates(year=None))
    return finish_price_stats(agg, ["make_name", "model_name", "year"], with_years=False)


def nest_by_make(stats: DataFrame) -> DataFrame:
    """One row per make with its models as an array of structs.

    Models are ordered by name in code-point order with a null name first.
    A make has few models, so each array is small however many listings
    the make has.
    """
    models = F.collect_list(F.struct(*STAT_FIELDS))
    return stats.groupBy("make_name").agg(
        F.array_sort(
            models,
            lambda a, b: F.when(a["model_name"].isNull() & b["model_name"].isNull(), 0)
            .when(a["model_name"].isNull(), -1)
            .when(b["model_name"].isNull(), 1)
            .when(a["model_name"] < b["model_name"], -1)
            .when(a["model_name"] > b["model_name"], 1)
            .otherwise(0),
        ).alias("models")
    )


def make_catalog(prices: DataFrame) -> DataFrame:
    """The nested catalog: model statistics grouped under each make."""
    return nest_by_make(model_price_stats(prices))


def unnest_catalog(catalog: DataFrame) -> DataFrame:
    """Back from the nested catalog to the flat statistics."""
    return catalog.select("make_name", F.inline("models"))


def global_rank(df: DataFrame, order: list[str], name: str = "sort_rank") -> DataFrame:
    """Add a 1-based rank over a total order without a single-task sort.

    Rows are range-partitioned and sorted within each partition; the local
    position comes from ``monotonically_increasing_id`` and each partition's
    offset from a per-partition count (one row per partition, broadcast).
    The numbered rows are checkpointed first so that both uses see the same
    partitioning. Nulls sort first, strings in code-point order.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    numbered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
        .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    shared_root(df.sparkSession)  # the checkpoint goes to the cluster's shared folder
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.select(
        *df.columns, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name)
    )


def model_stats_sorted(prices: DataFrame) -> DataFrame:
    """Model statistics with their rank in make, then model, order."""
    return global_rank(model_price_stats(prices), ["make_name", "model_name"])
