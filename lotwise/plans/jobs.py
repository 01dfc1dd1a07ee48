"""Batch jobs: read an input path, compute a report, write it, return it.

Each job is a function of ``(spark, input_path, output_path, ...)`` and is
also runnable from the command line::

    python -m lotwise.plans.jobs make-catalog --input IN --output OUT --format json

An input path ending in ``.parquet`` is a table: the listing tables as they
are, or a table of text lines (``line_id, file_name, value``). Any other
path is read as text or CSV files. Every job returns the rows it wrote, read
back from the output, and logs how many it wrote.
"""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.bands import price_band
from lotwise.functions.numbers import parse_decimal, parse_int
from lotwise.operators import cleaning
from lotwise.operators.descriptions import top_words_function
from lotwise.operators.model_stats import make_catalog
from lotwise.plans import lines as line_plans
from lotwise.plans.reports import REPORT_COLUMNS, SQL, market_segment_report
from lotwise.sinks import writers
from lotwise.sources import csv_text, files, listing_lines
from lotwise.sources.csv_text import MARKET_COLUMNS

log = logging.getLogger("lotwise.jobs")

CATALOG_SCHEMA = (
    "make_name STRING, models ARRAY<STRUCT<model_name: STRING, car_count: BIGINT, "
    "min_price: DOUBLE, max_price: DOUBLE, avg_price: DOUBLE, years_present: ARRAY<INT>>>"
)
PRICE_INPUT_SCHEMA = "make_name STRING, model_name STRING, price DOUBLE, year INT"
MARKET_INPUT_SCHEMA = (
    "city STRING, year INT, price DOUBLE, model_name STRING, daysonmarket INT, description STRING"
)
REPORT_SCHEMA = (
    "city STRING, year INT, fascia STRING, num_modelli BIGINT, num_auto BIGINT, "
    "avg_daysonmarket DOUBLE, top3_str STRING"
)


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with ``line_id``, ``file_name`` and ``value``."""
    if _is_table(path):
        return spark.read.parquet(path).select("line_id", "file_name", "value")
    return files.scan_text_lines(spark, path)


def read_price_input(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Job 1 input by column name: a table, or CSV files with a header.

    CSV columns may come in any order, with others between them. Their text is
    parsed strictly; NaN is a price, as in the table.
    """
    if _is_table(path):
        return spark.read.parquet(path).select("make_name", "model_name", "price", "year")
    price = F.when(F.col("price") == "NaN", F.lit(float("nan"))).otherwise(parse_decimal("price"))
    return files.scan_csv_strings(spark, path, ["make_name", "model_name", "price", "year"], multiline).select(
        "make_name", "model_name", price.alias("price"), parse_int("year").alias("year")
    )


# ------------------------------------------------------------------- job 1


def make_catalog_job(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "json"
) -> DataFrame:
    """Price statistics per make and model, nested by make, in json, csv or parquet.

    CSV cannot hold nested values, so the csv format stores ``models`` as
    JSON text in a ``models_json`` column.
    """
    catalog = make_catalog(read_price_input(spark, input_path))
    if fmt == "json":
        writers.write_json(catalog, output_path)
        out = writers.read_json(spark, output_path, CATALOG_SCHEMA)
    elif fmt == "parquet":
        writers.write_parquet(catalog, output_path)
        out = writers.read_parquet(spark, output_path)
    elif fmt == "csv":
        writers.write_csv(writers.nested_to_json_text(catalog, ["models"]), output_path)
        out = writers.read_csv(spark, output_path, "make_name STRING, models_json STRING")
    else:
        raise ValueError(f"unknown format {fmt!r}")
    log.info("make catalog: wrote %s to %s", fmt, output_path)
    return out


def model_stats_text_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Price lines to ``make,model,count,min,max,mean,years`` text lines.

    Header lines go wherever they are; the output folder must not exist.
    """
    out_lines = line_plans.model_stats_text_lines(read_lines(spark, input_path))
    writers.write_text(out_lines, output_path)
    written = writers.read_text(spark, output_path)
    log.info("model stats: %d output lines", written.count())
    return written


def model_stats_mr_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Price lines to tab-separated statistics, sorted by make, then model."""
    out_lines = line_plans.model_stats_mr_lines(read_lines(spark, input_path))
    writers.write_text(out_lines, output_path)
    return writers.read_text(spark, output_path)


# ------------------------------------------------------------------- job 2


def _parse_market_strings(strings: DataFrame) -> DataFrame:
    return strings.select(
        "city",
        parse_int("year").alias("year"),
        parse_decimal("price").alias("price"),
        "model_name",
        parse_int("daysonmarket").alias("daysonmarket"),
        "description",
    )


def market_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Typed job 2 rows from CSV files held as lines, one record per line."""
    return _parse_market_strings(csv_text.scan_csv_strings(lines))


def read_market_strings(spark: SparkSession, path: str) -> DataFrame:
    """Job 2 CSV by header with every field as text, one record per line."""
    if _is_table(path):
        return csv_text.scan_csv_strings(read_lines(spark, path))
    return files.scan_csv_strings(spark, path, MARKET_COLUMNS)


def load_market_deliveries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """CSV deliveries with a header as one typed job 2 input.

    Columns are matched by name in every file; others are ignored. Descriptions
    may hold line breaks. Numbers are parsed strictly: what isn't one is null.
    """
    return _parse_market_strings(files.scan_csv_strings(spark, paths, MARKET_COLUMNS, multiline=True))


def market_report_job(
    spark: SparkSession, input_path: str, output_path: str, stopwords: list[str]
) -> DataFrame:
    """CSV listings to the market segment report, written as CSV with a header."""
    rows = _parse_market_strings(read_market_strings(spark, input_path))
    report = market_segment_report(rows, stopwords, SQL)
    writers.write_csv(report, output_path)
    written = writers.read_csv(spark, output_path, REPORT_SCHEMA)
    log.info("market report: %d output rows", written.count())
    return written


def market_report_text_job(
    spark: SparkSession, input_path: str, output_path: str, stopwords: list[str]
) -> DataFrame:
    """Market lines, each parsed alone, to comma-separated report lines.

    Every rejected line is written with its reason to ``<output>_rejects``
    (JSON lines), so the log of rejects is as distributed as the input. The
    input and parsed line counts are observed while that log is written; the
    group and output counts come from the written report.
    """
    lines = read_lines(spark, input_path)
    out_lines = line_plans.market_report_text_lines(lines, stopwords)
    writers.write_text(out_lines, output_path)
    classified = listing_lines.classify_market_lines(lines)
    seen = Observation("market_lines")
    classified = classified.observe(
        seen,
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed_rows"),
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    rejects.write.mode("errorifexists").json(output_path.rstrip("/") + "_rejects")
    written = writers.read_text(spark, output_path)
    n_out = written.count()
    counts = {**seen.get, "group_count": n_out, "output_rows": n_out}
    log.info("market report lines: %s", counts)
    return written


def market_report_mr_job(
    spark: SparkSession, input_path: str, output_path: str, stopwords: list[str]
) -> DataFrame:
    """CSV records that may span lines to padded report lines, sorted by key."""
    out_lines = line_plans.market_report_mr_lines(read_lines(spark, input_path), stopwords)
    writers.write_text(out_lines, output_path)
    return writers.read_text(spark, output_path)


def load_market_deliveries_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """CSV deliveries, their paths parted by commas, to one Parquet table."""
    writers.write_parquet(load_market_deliveries(spark, input_path.split(",")), output_path)
    return writers.read_parquet(spark, output_path)


def market_sql_job(
    spark: SparkSession, input_path: str, output_path: str, statement: str, stopwords: Iterable[str] = ()
) -> DataFrame:
    """A user's own SQL over the listings, known as ``cars``, written as CSV.

    ``cars`` has the input's columns and ``fascia``, the price band. Statements may
    call ``top3_words(text)``, the most frequent keywords of any text expression.
    """
    spark.udf.register("top3_words", top_words_function(stopwords))
    cars = spark.read.parquet(input_path).withColumn("fascia", price_band("price"))
    result = files.sql_over_view(cars, "cars", statement)
    writers.write_csv(result, output_path)
    return writers.read_csv(spark, output_path, result.schema)


# --------------------------------------------------------------- cleaning


def clean_price_extract_job(
    spark: SparkSession, input_path: str, output_path: str, na_tokens: list[str]
) -> DataFrame:
    """Raw extract to the job 1 input, written as CSV with a header."""
    clean = cleaning.clean_price_input(spark.read.parquet(input_path), na_tokens)
    writers.write_csv(clean, output_path)
    return writers.read_csv(spark, output_path, PRICE_INPUT_SCHEMA)


def clean_market_extract_job(
    spark: SparkSession, input_path: str, output_path: str, na_tokens: list[str]
) -> DataFrame:
    """Raw extract to the job 2 input, written as CSV with a header."""
    clean = cleaning.clean_market_input(spark.read.parquet(input_path), na_tokens)
    writers.write_csv(clean, output_path)
    return writers.read_csv(spark, output_path, MARKET_INPUT_SCHEMA)


def extract_to_make_catalog_job(
    spark: SparkSession, input_path: str, clean_path: str, output_path: str, na_tokens: list[str]
) -> DataFrame:
    """Raw extract, cleaned to CSV, then the nested catalog as JSON lines."""
    clean = clean_price_extract_job(spark, input_path, clean_path, na_tokens)
    catalog = make_catalog(clean)
    writers.write_json(catalog, output_path)
    return writers.read_json(spark, output_path, CATALOG_SCHEMA)


def extract_to_market_report_job(
    spark: SparkSession,
    input_path: str,
    clean_path: str,
    output_path: str,
    na_tokens: list[str],
    stopwords: list[str],
) -> DataFrame:
    """Raw extract, cleaned to CSV, then the market report as CSV."""
    clean = clean_market_extract_job(spark, input_path, clean_path, na_tokens)
    report = market_segment_report(clean, stopwords, SQL).select(*REPORT_COLUMNS)
    writers.write_csv(report, output_path)
    return writers.read_csv(spark, output_path, REPORT_SCHEMA)


# --------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> None:
    from lotwise.session import build_session
    from lotwise.sources.tables import word_list

    parser = argparse.ArgumentParser(prog="lotwise-jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--clean-output", help="where cleaning jobs write their CSV")
    parser.add_argument("--format", default="json", choices=["json", "csv", "parquet"])
    parser.add_argument("--statement", help="the SQL statement of market-sql, over the view cars")
    parser.add_argument("--tables", help="folder holding word_lists.parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"lotwise-{args.job}")

    def words(name: str) -> list[str]:
        folder = args.tables or os.path.dirname(args.input.rstrip("/"))
        return word_list(spark, folder, name)

    result = JOBS[args.job](spark, args, words)
    log.info("%s wrote %d rows", args.job, result.count())


JOBS = {
    "make-catalog": lambda s, a, w: make_catalog_job(s, a.input, a.output, a.format),
    "model-stats-text": lambda s, a, w: model_stats_text_job(s, a.input, a.output),
    "model-stats-mr": lambda s, a, w: model_stats_mr_job(s, a.input, a.output),
    "market-report": lambda s, a, w: market_report_job(s, a.input, a.output, w("stop_sql")),
    "market-report-text": lambda s, a, w: market_report_text_job(
        s, a.input, a.output, w("stop_sql")
    ),
    "market-sql": lambda s, a, w: market_sql_job(s, a.input, a.output, a.statement, w("stop_sql")),
    "load-market-deliveries": lambda s, a, w: load_market_deliveries_job(s, a.input, a.output),
    "market-report-mr": lambda s, a, w: market_report_mr_job(s, a.input, a.output, w("stop_mr")),
    "clean-price-extract": lambda s, a, w: clean_price_extract_job(
        s, a.input, a.output, w("na_token")
    ),
    "clean-market-extract": lambda s, a, w: clean_market_extract_job(
        s, a.input, a.output, w("na_token")
    ),
    "extract-to-make-catalog": lambda s, a, w: extract_to_make_catalog_job(
        s, a.input, a.clean_output, a.output, w("na_token")
    ),
    "extract-to-market-report": lambda s, a, w: extract_to_market_report_job(
        s, a.input, a.clean_output, a.output, w("na_token"), w("stop_sql")
    ),
}


if __name__ == "__main__":
    main()
