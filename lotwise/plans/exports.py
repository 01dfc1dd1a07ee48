"""Reports written to files and read back, one function per output format.

Each ``*_at(spark, folder)`` computes a report from the tables in
``folder``, writes it under a fresh folder of the session's shared root and
returns what reading that output gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import catalog, market
from lotwise.plans.jobs import CATALOG_SCHEMA, REPORT_SCHEMA
from lotwise.sinks import writers
from lotwise.session import new_output_folder


def catalog_json_export_at(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "catalog-json")
    writers.write_json(catalog.make_catalog_at(spark, folder), out)
    return writers.read_json(spark, out, CATALOG_SCHEMA)


def catalog_parquet_export_at(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "catalog-parquet")
    writers.write_parquet(catalog.make_catalog_at(spark, folder), out)
    return writers.read_parquet(spark, out)


def catalog_nested_csv_export_at(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "catalog-csv")
    encoded = writers.nested_to_json_text(catalog.make_catalog_at(spark, folder), ["models"])
    writers.write_csv(encoded, out)
    return writers.read_csv(spark, out, "make_name STRING, models_json STRING")


def report_csv_export_at(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "report-csv")
    writers.write_csv(market.market_segment_report_at(spark, folder), out)
    return writers.read_csv(spark, out, REPORT_SCHEMA)


def report_text_export_at(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "report-text")
    writers.write_text(market.market_report_csv_lines_at(spark, folder), out)
    return writers.read_text(spark, out)
