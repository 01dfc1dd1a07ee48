"""Queries that read a table's rows from real CSV and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import new_output_folder
from lotwise.sinks.writers import write_csv
from lotwise.sources.files import scan_csv_inferred
from lotwise.sources.tables import read_table

TEXT_LINE_SCAN_SQL = """
SELECT file_name, regexp_replace(value, '\\r$', '') AS value
FROM (SELECT file_name, value FROM price_lines UNION ALL SELECT file_name, value FROM market_lines)
"""
CSV_SCAN_INFERRED_SQL = "SELECT make_name, model_name, price, year FROM model_prices"


def csv_scan_inferred_at(spark: SparkSession, folder: str) -> DataFrame:
    """The job 1 input as CSV files, read back with inferred types."""
    path = new_output_folder(spark, "model-prices-csv")
    write_csv(read_table(spark, folder, "model_prices"), path)
    return scan_csv_inferred(spark, path)


def text_line_scan_at(spark: SparkSession, folder: str) -> DataFrame:
    """The input files of both jobs as text, one row per physical line."""
    path = new_output_folder(spark, "text-lines")
    tables = [read_table(spark, folder, name).select("file_name", "value") for name in ("price_lines", "market_lines")]
    tables[0].union(tables[1]).write.partitionBy("file_name").text(path)
    return spark.read.schema("value string, file_name string").text(path).select("file_name", "value")
