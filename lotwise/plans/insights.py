"""Further market views built from the same tables.

* ``listing_price_changes``: adverts scraped more than once, with their first
  and latest asking price and the change between them.
* ``segment_price_stats``: asking-price spread per market segment.
* ``model_days_on_market``: how long each make and model stays listed, from
  the current state of every advert.

Each uses only mergeable aggregates, so hot keys are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.numbers import exact, parse_decimal, parse_int, price_mean, price_sum, rounded_mean
from lotwise.functions.text import strip_ws
from lotwise.operators.cleaning import latest_snapshot
from lotwise.operators.segments import SEGMENT_KEYS, segment_rows
from lotwise.plans.sqltext import exact_units, half_up_mean, strip
from lotwise.sources.tables import read_table


def listing_price_changes(raw: DataFrame) -> DataFrame:
    """Per advert scraped at two or more times: first and latest price.

    Rows equal in id and scrape time are copies, so the price at the first
    and at the latest scrape is well defined. The change is exact.
    """
    rows = raw.select("listing_id", "scraped_at", parse_decimal("price").alias("price"))
    agg = rows.groupBy("listing_id").agg(
        F.count_distinct("scraped_at").alias("n_scrapes"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("latest_scraped_at"),
        F.min_by("price", "scraped_at").alias("first_price"),
        F.max_by("price", "scraped_at").alias("latest_price"),
    )
    return agg.where(F.col("n_scrapes") >= 2).select(
        "listing_id",
        "n_scrapes",
        "first_scraped_at",
        "latest_scraped_at",
        "first_price",
        "latest_price",
        F.coalesce(
            (exact("latest_price") - exact("first_price")).cast("double"), F.col("latest_price") - F.col("first_price")
        ).alias("price_change"),
    )


def segment_price_stats(rows: DataFrame) -> DataFrame:
    """Per (city, year, band): listings, lowest, highest and mean price."""
    seg = segment_rows(rows, extra=("price",))  # null and NaN prices are dropped here
    agg = seg.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("num_auto"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        price_sum("price").alias("_total"),
    )
    return agg.select(
        *SEGMENT_KEYS,
        "num_auto",
        "min_price",
        "max_price",
        price_mean(F.col("_total"), F.col("num_auto")).alias("avg_price"),
    )


def segment_price_median(rows: DataFrame) -> DataFrame:
    """Per (city, year, band): listings and the exact median price.

    A segment's state is its distinct prices with their counts, merged map-side.
    """
    return segment_rows(rows, extra=("price",)).groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("num_auto"), F.percentile("price", 0.5).alias("median_price")
    )


def model_days_on_market(raw: DataFrame) -> DataFrame:
    """Per (make, model) of the current adverts: listings and mean days listed.

    Rows equal in id and scrape time are copies, so the latest scrape can be
    taken over just the columns needed here; the scan then skips the text.
    """
    narrow = raw.select("listing_id", "scraped_at", "make_name", "model_name", "daysonmarket")
    current = latest_snapshot(narrow).select(
        strip_ws("make_name").alias("make_name"),
        strip_ws("model_name").alias("model_name"),
        parse_int("daysonmarket").alias("days"),
    )
    agg = current.groupBy("make_name", "model_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.col("days").cast("long")).alias("_days"),
        F.count("days").alias("_n"),
    )
    return agg.select(
        "make_name", "model_name", "listings", rounded_mean(F.col("_days"), F.col("_n")).alias("avg_days")
    )


def listing_price_changes_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_price_changes(read_table(spark, folder, "car_listings"))


def segment_price_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return segment_price_stats(read_table(spark, folder, "market_rows"))


def model_days_on_market_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_days_on_market(read_table(spark, folder, "car_listings"))


# ---------------------------------------------------------------- DuckDB SQL

_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
_INT = "'^[+-]?[0-9]+$'"


def _dec(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_matches({s}, {_DEC}) THEN TRY_CAST({s} AS DOUBLE) END"


def _int(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_matches({s}, {_INT}) THEN TRY_CAST({s} AS INTEGER) END"


LISTING_PRICE_CHANGES_SQL = f"""
WITH r AS (SELECT listing_id, scraped_at, {_dec('price')} AS price FROM car_listings),
a AS (SELECT listing_id, count(DISTINCT scraped_at)::BIGINT AS n_scrapes,
             min(scraped_at) AS first_scraped_at, max(scraped_at) AS latest_scraped_at,
             arg_min_null(price, scraped_at) AS first_price, arg_max_null(price, scraped_at) AS latest_price
      FROM r GROUP BY listing_id)
SELECT *, (latest_price::DECIMAL(38,6) - first_price::DECIMAL(38,6))::DOUBLE AS price_change
FROM a WHERE n_scrapes >= 2
"""

SEGMENT_PRICE_STATS_SQL = f"""
WITH s AS (
  SELECT {strip('city')} AS city, year,
         CASE WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS fascia,
         price
  FROM market_rows WHERE price IS NOT NULL AND NOT isnan(price))
SELECT city, year, fascia, count(*)::BIGINT AS num_auto, min(price) AS min_price,
       max(price) AS max_price,
       {half_up_mean(exact_units('sum(price::DECIMAL(38,6))'), 'count(*)')} AS avg_price
FROM s GROUP BY city, year, fascia
"""

MODEL_DAYS_ON_MARKET_SQL = f"""
WITH cur AS (SELECT DISTINCT ON (listing_id) * FROM car_listings ORDER BY listing_id, scraped_at DESC),
m AS (SELECT {strip('make_name')} AS make_name, {strip('model_name')} AS model_name,
             {_int('daysonmarket')} AS days FROM cur)
SELECT make_name, model_name, count(*)::BIGINT AS listings,
       {half_up_mean('(sum(days)::HUGEINT * 1000000)', 'count(days)')} AS avg_days
FROM m GROUP BY make_name, model_name
"""


def segment_price_median_at(spark: SparkSession, folder: str) -> DataFrame:
    return segment_price_median(read_table(spark, folder, "market_rows"))
