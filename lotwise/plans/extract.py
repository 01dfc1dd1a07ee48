"""Queries over the raw scraped extract (``car_listings``).

Each ``*_at(spark, folder)`` function reads the tables in ``folder`` and
returns the result DataFrame; the ``*_SQL`` constants state the same result
in DuckDB SQL over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import long_words, not_stopword, strip_ws
from lotwise.operators import cleaning, segments
from lotwise.operators.topk import top_k
from lotwise.plans.sqltext import strip
from lotwise.sources.tables import NA_TOKEN, STOP_SQL, read_table, word_list


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_listings")


def incomplete_listing_drop_at(spark: SparkSession, folder: str) -> DataFrame:
    na = word_list(spark, folder, NA_TOKEN)
    return cleaning.drop_incomplete(_raw(spark, folder), cleaning.REPORT_FIELDS, na)


def listing_defaults_fill_at(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_defaults(_raw(spark, folder))


def listing_field_casts_at(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_fields(_raw(spark, folder))


def listing_key_strip_at(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.strip_keys(_raw(spark, folder))


def latest_listing_snapshot_at(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_snapshot(_raw(spark, folder))


def model_top_words(raw: DataFrame, stopwords: list[str], k: int = 3) -> DataFrame:
    """Top ``k`` description keywords per (make, model) of the raw extract.

    Keyword counts are reduced per (make, model, term) map-side before the
    shuffle, then ranked with a window group limit.
    """
    rows = raw.where(F.col("make_name").isNotNull() & F.col("model_name").isNotNull()).select(
        strip_ws("make_name").alias("make_name"),
        strip_ws("model_name").alias("model_name"),
        "description",
    )
    keys = ["make_name", "model_name"]
    terms = rows.select(*keys, F.explode(long_words("description")).alias("term")).where(
        not_stopword("term", stopwords)
    )
    counts = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, keys, "term", "n", k=k, out="top_words", keep_score=False)
    models = rows.select(*keys).distinct()
    joined = segments.attach(models, top, keys)
    return joined.select(
        *keys, F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words")
    )


def model_top_words_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_top_words(_raw(spark, folder), word_list(spark, folder, STOP_SQL))


# ---------------------------------------------------------------- DuckDB SQL

_NA = "(SELECT word FROM word_lists WHERE list_name = 'na_token')"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {_NA})"


_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"


def _int(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_matches({s}, {_INT}) THEN TRY_CAST({s} AS INTEGER) END"


def _dec(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_matches({s}, {_DEC}) THEN TRY_CAST({s} AS DOUBLE) END"


_ALL = (
    "listing_id, vin, make_name, model_name, year, price, mileage, body_type, city, dealer_zip, "
    "daysonmarket, listed_date, is_new, description, scraped_at"
)

INCOMPLETE_LISTING_DROP_SQL = f"""
SELECT {_ALL} FROM car_listings
WHERE {' AND '.join(_present(c) for c in cleaning.REPORT_FIELDS)}
"""

LISTING_DEFAULTS_FILL_SQL = f"""
SELECT listing_id, scraped_at,
       CASE WHEN daysonmarket IS NULL OR {strip('daysonmarket')} = '' THEN 0
            ELSE {_int('daysonmarket')} END AS daysonmarket,
       coalesce(description, '') AS description
FROM car_listings
"""

LISTING_FIELD_CASTS_SQL = f"""
SELECT listing_id, scraped_at, {_int('year')} AS year, {_dec('price')} AS price,
       {_int('daysonmarket')} AS daysonmarket
FROM car_listings
"""

LISTING_KEY_STRIP_SQL = f"""
SELECT listing_id, scraped_at, {strip('make_name')} AS make_name,
       {strip('model_name')} AS model_name, {strip('city')} AS city,
       trim({strip('description')}, '"') AS description
FROM car_listings
"""

LATEST_LISTING_SNAPSHOT_SQL = f"""
SELECT DISTINCT ON (listing_id) {_ALL} FROM car_listings ORDER BY listing_id, scraped_at DESC
"""

CLEAN_PRICE_EXTRACT_SQL = f"""
SELECT make_name, model_name, {_dec('price')} AS price, {_int('year')} AS year
FROM car_listings
WHERE {' AND '.join(_present(c) for c in ['make_name', 'model_name', 'price', 'year'])}
  AND {_dec('price')} IS NOT NULL AND {_int('year')} IS NOT NULL
"""

CLEAN_MARKET_EXTRACT_SQL = f"""
SELECT city, {_int('year')} AS year, {_dec('price')} AS price, model_name,
       {_int('daysonmarket')} AS daysonmarket, description
FROM car_listings
WHERE {' AND '.join(_present(c) for c in cleaning.MARKET_INPUT_FIELDS)}
  AND {_dec('price')} IS NOT NULL AND {_int('year')} IS NOT NULL
  AND {_int('daysonmarket')} IS NOT NULL
"""

MODEL_TOP_WORDS_SQL = f"""
WITH r AS (SELECT {strip('make_name')} AS make_name, {strip('model_name')} AS model_name, description
           FROM car_listings WHERE make_name IS NOT NULL AND model_name IS NOT NULL),
w AS (SELECT make_name, model_name,
             unnest(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]+')) AS term FROM r),
c AS (SELECT make_name, model_name, term, count(*) AS n FROM w
      WHERE length(term) >= 4
        AND term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_sql')
      GROUP BY make_name, model_name, term),
k AS (SELECT *, row_number() OVER (PARTITION BY make_name, model_name ORDER BY n DESC, term) AS rk
      FROM c),
t AS (SELECT make_name, model_name, list(term ORDER BY rk) AS top_words FROM k WHERE rk <= 3
      GROUP BY make_name, model_name),
m AS (SELECT DISTINCT make_name, model_name FROM r)
SELECT m.make_name, m.model_name, coalesce(t.top_words, []) AS top_words
FROM m LEFT JOIN t ON m.make_name = t.make_name AND m.model_name = t.model_name
"""
