"""Cleaning of the raw scraped extract (``car_listings``).

Null-like text markers (``N/A``, ``NaN``, the empty string, ...) come from the
``na_token`` word list and count as missing. Every function is a narrow,
row-by-row projection or filter, so it runs in the scan stage with the
filters and projections pushed into the Parquet reader where possible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_int,
)
from lotwise.functions.text import strip_quotes, strip_ws

# Columns the two reports need from the raw extract.
REPORT_FIELDS = ["make_name", "model_name", "year", "price", "daysonmarket", "city", "description"]
PRICE_INPUT_FIELDS = ["make_name", "model_name", "price", "year"]
MARKET_INPUT_FIELDS = ["city", "year", "price", "model_name", "daysonmarket", "description"]


def present(c: str, na_tokens: Iterable[str]) -> Column:
    """True when the column is neither null nor a null-like marker."""
    tokens = sorted(set(na_tokens))
    return F.col(c).isNotNull() & ~F.col(c).isin(tokens)


def drop_incomplete(df: DataFrame, cols: Iterable[str], na_tokens: Iterable[str]) -> DataFrame:
    """Rows where none of ``cols`` is missing; all columns kept unchanged."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c, na_tokens)
    return df.where(cond)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Empty days become 0 and a missing description the empty string.

    Days text that is neither empty nor an integer stays null, so an empty
    value and an unparsable one remain distinguishable.
    """
    days = strip_ws("daysonmarket")
    return df.select(
        "listing_id",
        "scraped_at",
        F.when(F.col("daysonmarket").isNull() | (days == ""), F.lit(0))
        .otherwise(parse_int("daysonmarket"))
        .alias("daysonmarket"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )


def cast_fields(df: DataFrame) -> DataFrame:
    """Year, price and days text converted to numbers, null when not numbers."""
    return df.select(
        "listing_id",
        "scraped_at",
        parse_int("year").alias("year"),
        parse_decimal("price").alias("price"),
        parse_int("daysonmarket").alias("daysonmarket"),
    )


def strip_keys(df: DataFrame) -> DataFrame:
    """Names without surrounding white space; descriptions without quotes."""
    return df.select(
        "listing_id",
        "scraped_at",
        strip_ws("make_name").alias("make_name"),
        strip_ws("model_name").alias("model_name"),
        strip_ws("city").alias("city"),
        strip_quotes("description").alias("description"),
    )


def _parsable(c: str, pattern: str) -> Column:
    return strip_ws(c).rlike(pattern)


def clean_price_input(raw: DataFrame, na_tokens: Iterable[str]) -> DataFrame:
    """The job 1 input from the raw extract: complete, parsable rows only.

    Make and model are copied unchanged; price becomes DOUBLE, year INT.
    Repeated rows are kept.
    """
    kept = drop_incomplete(raw, PRICE_INPUT_FIELDS, na_tokens).where(
        _parsable("price", DECIMAL_PATTERN) & parse_int("year").isNotNull()
    )
    return kept.select(
        "make_name",
        "model_name",
        parse_decimal("price").alias("price"),
        parse_int("year").alias("year"),
    )


def clean_market_input(raw: DataFrame, na_tokens: Iterable[str]) -> DataFrame:
    """The job 2 input from the raw extract: complete, parsable rows only.

    Text columns are copied unchanged; price becomes DOUBLE, year and days
    INT. Repeated rows are kept.
    """
    kept = drop_incomplete(raw, MARKET_INPUT_FIELDS, na_tokens).where(
        _parsable("price", DECIMAL_PATTERN)
        & parse_int("year").isNotNull()
        & parse_int("daysonmarket").isNotNull()
    )
    return kept.select(
        "city",
        parse_int("year").alias("year"),
        parse_decimal("price").alias("price"),
        "model_name",
        parse_int("daysonmarket").alias("daysonmarket"),
        "description",
    )


def latest_snapshot(raw: DataFrame, key: str = "listing_id", ts: str = "scraped_at") -> DataFrame:
    """The most recent row of every ``key``, all columns unchanged.

    Rows equal in key and time are copies, so keeping the maximum of a struct
    led by the time is exact and deterministic. It is an aggregate with a
    map-side partial step, so a key scraped very often is reduced before the
    shuffle instead of landing whole in one task.
    """
    others = [c for c in raw.columns if c not in (key, ts)]
    latest = raw.groupBy(key).agg(F.max(F.struct(ts, *others)).alias("row"))
    return latest.select(key, *[F.col(f"row.{c}").alias(c) for c in raw.columns if c != key]).select(
        *raw.columns
    )
