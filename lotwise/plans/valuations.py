"""What current adverts are worth: comparisons with adverts of the same car.

* ``listing_price_position``: each advert's price against the median of its
  make, model and year.
* ``keyword_price_effect``: which description words go with prices above or
  below those of comparable adverts.
* ``best_deal_listings``: adverts that no other one of the make and model beats
  on price, year and mileage.
* ``model_price_trend``: mean asking price per month, and its change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import clean_double, parse_decimal, parse_int, price_mean, price_sum
from lotwise.functions.text import long_words, not_stopword, strip_ws
from lotwise.operators.cleaning import PRICE_INPUT_FIELDS, drop_incomplete, latest_snapshot
from lotwise.operators.medians import exact_medians
from lotwise.plans.extract import CLEAN_PRICE_EXTRACT_SQL, LATEST_LISTING_SNAPSHOT_SQL
from lotwise.plans.sqltext import exact_units, half_up_mean, strip
from lotwise.sources.tables import NA_TOKEN, STOP_SQL, read_table, word_list

CAR = ["make_name", "model_name", "year"]


def priced(raw: DataFrame, na_tokens: Iterable[str]) -> DataFrame:
    """Complete rows with numbers for price and year, and stripped names."""
    return (
        drop_incomplete(raw, PRICE_INPUT_FIELDS, na_tokens)
        .withColumns({"price": parse_decimal("price"), "year": parse_int("year")})
        .where("price is not null and year is not null")
        .withColumns({name: strip_ws(name) for name in ("make_name", "model_name")})
    )


def current_adverts(raw: DataFrame, na_tokens: Iterable[str], *more: str) -> DataFrame:
    """The latest scrape of every advert, if it has a make, model, year and price.

    ``more`` names further columns to keep; the scan reads no others.
    """
    narrow = raw.select("listing_id", "scraped_at", *PRICE_INPUT_FIELDS, *more)
    return priced(latest_snapshot(narrow), na_tokens).select("listing_id", *CAR, "price", *more)


def listing_price_position(adverts: DataFrame) -> DataFrame:
    """Each advert with the number of comparable ones, their median price and its ratio to it."""
    medians = exact_medians(adverts, CAR, "price").withColumnsRenamed({"n": "comparable_count", "median": "median_price"})
    ratio = F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price"))
    return adverts.join(medians, CAR).withColumn("price_ratio", ratio)


def keyword_price_effect(adverts: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """Per keyword: adverts that have it, and the median of their price ratios."""
    rated = listing_price_position(adverts).where("price_ratio is not null")
    terms = rated.select("price_ratio", F.explode(F.array_distinct(long_words("description"))).alias("term"))
    medians = exact_medians(terms.where(not_stopword("term", stopwords)), ["term"], "price_ratio")
    return medians.select("term", F.col("n").alias("listing_count"), F.col("median").alias("median_ratio"))


def best_deal_listings(adverts: DataFrame) -> DataFrame:
    """Adverts unbeaten within their make and model.

    One beats another if it is neither dearer, older nor further driven, and not
    equal in all three. Only the lowest mileage at each price matters, and first
    each year's adverts are compared; the few left are held against later years.
    """
    model = ["make_name", "model_name"]
    known = adverts.withColumn("mileage", clean_double("mileage")).where("mileage is not null")
    points = known.groupBy(*CAR, "price").agg(F.min("mileage").alias("mileage"))
    cheaper = Window.partitionBy(*CAR).orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    points = points.withColumn("least", F.min("mileage").over(cheaper)).where("least is null or mileage < least")
    # a point stands against its own year and every earlier one that the model has
    years = points.select(*model, F.col("year").alias("against")).distinct()
    rivals = points.join(years, model).where("against <= year")
    upto = Window.partitionBy(*model, "against").orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = F.min(F.when(F.col("year") > F.col("against"), F.col("mileage"))).over(upto)
    unbeaten = rivals.withColumn("later", later).where("against = year and (later is null or mileage < later)")
    return known.join(unbeaten.select(*CAR, "price", "mileage"), [*CAR, "price", "mileage"], "left_semi").select(
        "listing_id", *CAR, "price", "mileage"
    )


def model_price_trend(raw: DataFrame, na_tokens: Iterable[str]) -> DataFrame:
    """Per make, model and UTC month of scraping: adverts, mean price and its change.

    An advert counts once a month, with its last usable scrape. The change is
    null if the month before has no adverts.
    """
    rows = priced(raw.select("listing_id", "scraped_at", *PRICE_INPUT_FIELDS), na_tokens)
    day = F.date_from_unix_date(F.floor(F.unix_micros("scraped_at") / 86_400_000_000).cast("int"))
    last = rows.groupBy("listing_id", F.trunc(day, "month").alias("month")).agg(
        F.max(F.struct("scraped_at", "make_name", "model_name", "price")).alias("row")
    )
    months = last.groupBy("row.make_name", "row.model_name", "month").agg(
        F.count(F.lit(1)).alias("listing_count"), price_sum("row.price").alias("total")
    )
    months = months.withColumn("avg_price", price_mean(F.col("total"), F.col("listing_count")))
    in_order = Window.partitionBy("make_name", "model_name").orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    change = F.when(follows, F.round(F.col("avg_price") - F.lag("avg_price").over(in_order), 2))
    return months.select("make_name", "model_name", "month", "listing_count", "avg_price", change.alias("price_change"))


def _current(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return current_adverts(read_table(spark, folder, "car_listings"), word_list(spark, folder, NA_TOKEN), *more)


def listing_price_position_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_price_position(_current(spark, folder)).select(
        "listing_id", *CAR, "price", "comparable_count", "median_price", "price_ratio"
    )


def keyword_price_effect_at(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_price_effect(_current(spark, folder, "description"), word_list(spark, folder, STOP_SQL))


def best_deal_listings_at(spark: SparkSession, folder: str) -> DataFrame:
    return best_deal_listings(_current(spark, folder, "mileage"))


def model_price_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_price_trend(read_table(spark, folder, "car_listings"), word_list(spark, folder, NA_TOKEN))


# ---------------------------------------------------------------- DuckDB SQL


def _clean(table: str, *more: str) -> str:
    """The complete rows of a table, by the rules of the job 1 input."""
    rows = CLEAN_PRICE_EXTRACT_SQL.replace("FROM car_listings", f"FROM {table}")
    rows = rows.replace("SELECT make_name, model_name,", f"SELECT {', '.join(more)}, {strip('make_name')} AS make_name, {strip('model_name')} AS model_name,")
    return rows


LISTING_PRICE_POSITION_SQL = f"""
WITH latest AS ({LATEST_LISTING_SNAPSHOT_SQL}), a AS ({_clean('latest', 'listing_id')}),
m AS (SELECT *, count(*) OVER w AS comparable_count, median(price) OVER w AS median_price
      FROM a WINDOW w AS (PARTITION BY make_name, model_name, year))
SELECT listing_id, make_name, model_name, year, price, comparable_count, median_price,
       CASE WHEN median_price <> 0 THEN price / median_price END AS price_ratio FROM m
"""

KEYWORD_PRICE_EFFECT_SQL = f"""
WITH p AS ({LISTING_PRICE_POSITION_SQL}), latest AS ({LATEST_LISTING_SNAPSHOT_SQL}),
w AS (SELECT price_ratio, unnest(list_distinct(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]+'))) AS term
      FROM p JOIN latest USING (listing_id) WHERE price_ratio IS NOT NULL)
SELECT term, count(*) AS listing_count, median(price_ratio) AS median_ratio FROM w
WHERE length(term) >= 4 AND term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_sql')
GROUP BY term
"""

BEST_DEAL_LISTINGS_SQL = f"""
WITH latest AS ({LATEST_LISTING_SNAPSHOT_SQL}), c AS ({_clean('latest', 'listing_id', 'mileage')}),
a AS (SELECT * FROM c WHERE mileage IS NOT NULL AND NOT isnan(mileage))
SELECT listing_id, make_name, model_name, year, price, mileage FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM a b WHERE b.make_name = a.make_name AND b.model_name = a.model_name
    AND b.price <= a.price AND b.mileage <= a.mileage AND b.year >= a.year
    AND (b.price < a.price OR b.mileage < a.mileage OR b.year > a.year))
"""

MODEL_PRICE_TREND_SQL = f"""
WITH c AS ({_clean('car_listings', 'listing_id', 'scraped_at')}),
l AS (SELECT DISTINCT ON (listing_id, month) *, date_trunc('month', scraped_at)::DATE AS month
      FROM c ORDER BY listing_id, month, scraped_at DESC),
g AS (SELECT make_name, model_name, month, count(*) AS listing_count,
             {half_up_mean(exact_units('sum(price::DECIMAL(38,6))'), 'count(*)')} AS avg_price
      FROM l GROUP BY make_name, model_name, month)
SELECT g.*, round(g.avg_price - b.avg_price, 2) AS price_change
FROM g LEFT JOIN g b ON b.make_name = g.make_name AND b.model_name = g.model_name
  AND b.month = g.month - INTERVAL 1 MONTH
"""
