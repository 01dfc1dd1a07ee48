"""Queries over the raw text lines of the two report inputs.

``price_lines`` and ``market_lines`` hold one physical line per row
(``line_id``, ``file_name``, ``value``). Each ``*_at(spark, folder)``
function reads the tables in ``folder`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.bands import price_band
from lotwise.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from lotwise.functions.text import strip_ws
from lotwise.operators.segments import SEGMENT_KEYS
from lotwise.plans import layouts
from lotwise.plans.reports import MR, RDD, market_segment_report
from lotwise.sources import csv_text, listing_lines
from lotwise.sources.tables import read_table, word_list


def _price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines")


def _market_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_lines")


# ------------------------------------------------------------ line operators


def model_stats_text_lines(lines: DataFrame) -> DataFrame:
    """Job 1 over price lines: ``make,model,count,min,max,mean,years``."""
    rows = listing_lines.ingest_price_lines(lines)
    return layouts.model_stats_csv_lines(layouts.line_stats(rows))


def model_stats_mr_lines(lines: DataFrame) -> DataFrame:
    """Job 1 over price lines in the tab layout, ordered by make, then model."""
    rows = listing_lines.ingest_price_lines(lines)
    stats = layouts.line_stats(rows).orderBy("make_name", "model_name")
    return layouts.model_stats_tab_lines(stats)


def market_report_text_lines(lines: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """Job 2 over market lines, each parsed alone, in the comma layout."""
    rows = listing_lines.ingest_market_lines(lines)
    return layouts.market_report_csv_lines(market_segment_report(rows, stopwords, RDD))


def mr_records(lines: DataFrame) -> DataFrame:
    """Market records that may span lines, classified by the map-reduce rules.

    A record needs five fields, an integer year, a plain decimal price and
    days that are empty (meaning 0) or an integer; a missing sixth field is
    an empty description. Header records fail the price test.
    """
    records = csv_text.records_from_lines(lines)
    fields = csv_text.csv_fields("value")
    f = [strip_ws(F.try_element_at(fields, F.lit(i))) for i in range(1, 6)]
    parsed = records.select(
        F.size(fields).alias("n"),
        f[0].alias("city"),
        f[1].alias("year_text"),
        f[2].alias("price_text"),
        f[3].alias("model_name"),
        f[4].alias("days_text"),
        F.coalesce(F.try_element_at(fields, F.lit(6)), F.lit("")).alias("description"),
    )
    ok = (
        (F.col("n") >= 5)
        & F.col("price_text").rlike(DECIMAL_PATTERN)
        & F.col("year_text").rlike(INTEGER_PATTERN)
        & F.col("year_text").try_cast("int").isNotNull()
        & (
            (F.col("days_text") == "")
            | (F.col("days_text").rlike(INTEGER_PATTERN) & F.col("days_text").try_cast("int").isNotNull())
        )
    )
    return parsed.where(ok).select(
        "city",
        F.col("year_text").try_cast("int").alias("year"),
        F.col("price_text").try_cast("double").alias("price"),
        "model_name",
        F.when(F.col("days_text") == "", F.lit(0)).otherwise(F.col("days_text").try_cast("int")).alias(
            "daysonmarket"
        ),
        "description",
    )


def market_report_mr_lines(lines: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """Job 2, map-reduce profile, padded layout, ordered by city, year, band."""
    report = market_segment_report(mr_records(lines), stopwords, MR)
    return layouts.market_report_padded_lines(report.orderBy(*SEGMENT_KEYS))


def report_row_counts(lines: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """One row: input lines, parsed rows, segments and output lines of a run.

    The first three come from one aggregate over the classified lines; the
    output line count from the report itself. The two one-row results are
    stacked and summed rather than cross joined.
    """
    classified = listing_lines.classify_market_lines(lines).select(
        "reason",
        F.col("f1").alias("city"),
        F.col("f2").try_cast("int").alias("year"),
        price_band(F.col("f3").try_cast("double")).alias("fascia"),
    )
    ok = F.col("reason").isNull()
    counts = classified.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(ok).alias("parsed_rows"),
        F.count_distinct(F.when(ok, F.struct(*SEGMENT_KEYS))).alias("group_count"),
        F.lit(0).cast("long").alias("output_rows"),
    )
    output = market_report_text_lines(lines, stopwords).agg(
        F.lit(0).cast("long").alias("input_lines"),
        F.lit(0).cast("long").alias("parsed_rows"),
        F.lit(0).cast("long").alias("group_count"),
        F.count(F.lit(1)).alias("output_rows"),
    )
    both = counts.unionByName(output)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in both.columns])


# ------------------------------------------------------------------ queries


def price_line_ingest_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_lines.ingest_price_lines(_price_lines(spark, folder))


def price_line_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_lines.price_line_rejects(_price_lines(spark, folder))


def market_line_ingest_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_lines.ingest_market_lines(_market_lines(spark, folder))


def market_line_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_lines.market_line_rejects(_market_lines(spark, folder))


def header_line_removal_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_lines.header_line_removal(
        _price_lines(spark, folder), _market_lines(spark, folder)
    )


def csv_scan_strings_at(spark: SparkSession, folder: str) -> DataFrame:
    return csv_text.scan_csv_strings(_market_lines(spark, folder))


def csv_scan_multiline_at(spark: SparkSession, folder: str) -> DataFrame:
    return csv_text.scan_csv_multiline(_market_lines(spark, folder))


def report_row_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return report_row_counts(_market_lines(spark, folder), word_list(spark, folder, RDD.stop_list))


# ---------------------------------------------------------------- DuckDB SQL

_PRICE_HEADER = csv_text.PRICE_HEADER
_MARKET_HEADER = csv_text.MARKET_HEADER

HEADER_LINE_REMOVAL_SQL = f"""
SELECT 'price_lines' AS source, line_id, file_name, value FROM price_lines
WHERE value <> '{_PRICE_HEADER}'
UNION ALL
SELECT 'market_lines' AS source, line_id, file_name, value FROM market_lines
WHERE value <> '{_MARKET_HEADER}'
"""


def _price_fields_sql() -> str:
    from lotwise.plans.sqltext import strip

    fields = ", ".join(f"{strip(f'f[{i}]')} AS f{i}" for i in range(1, 5))
    return f"""
    WITH l AS (SELECT line_id, value, string_split(value, ',') AS f FROM price_lines
               WHERE value <> '{_PRICE_HEADER}'),
    p AS (SELECT line_id, value, len(f) AS n, {fields} FROM l)
    SELECT *, CASE WHEN n < 4 THEN 'too_few_fields'
                   WHEN NOT regexp_matches(f3, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN 'bad_price'
                   WHEN NOT regexp_matches(f4, '^[+-]?[0-9]+$') OR TRY_CAST(f4 AS INTEGER) IS NULL
                   THEN 'bad_year' END AS reason
    FROM p
    """


PRICE_LINE_INGEST_SQL = f"""
SELECT line_id, f1 AS make_name, f2 AS model_name, f3::DOUBLE AS price, f4::INTEGER AS year
FROM ({_price_fields_sql()}) WHERE reason IS NULL
"""

PRICE_LINE_REJECTS_SQL = f"""
SELECT line_id, value, reason FROM ({_price_fields_sql()}) WHERE reason IS NOT NULL
"""
