"""Readers for the listing tables and the fixed word lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STOP_SQL = "stop_sql"
STOP_MR = "stop_mr"
NA_TOKEN = "na_token"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``folder`` (``car_listings``, ...)."""
    return spark.read.parquet(table_path(folder, name))


def word_list(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    """The words of one list in the ``word_lists`` table.

    The list becomes a literal set inside the plan, a hash lookup per word. It
    is a fixed vocabulary that does not grow with the listings.
    """
    words = read_table(spark, folder, "word_lists").where(F.col("list_name") == list_name)
    return sorted(r["word"] for r in words.select("word").distinct().collect() if r["word"] is not None)
