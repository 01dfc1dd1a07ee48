"""Writers and matching readers that round-trip exactly.

CSV options are spelled out because Spark's defaults trim white space on
write and read a quoted empty field as null; with these settings quotes,
commas, line breaks, accents, surrounding spaces and the difference between
null and the empty string all survive a write and a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Marks a quoted empty field while reading, so it can be told apart from an
# unquoted empty field (null); it is turned back into "" right after.
EMPTY_MARK = "\u0000empty\u0000"

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARK,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back what :func:`write_csv` wrote, with the given schema.

    Quoted fields may span lines, so each file is read whole by one task; as
    Spark wrote the files, there are as many as tasks that wrote them.
    """
    return restore_empty(spark.read.options(**_CSV_READ).schema(schema).csv(path))


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the mark of quoted empty fields back into empty text."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.when(df[name] == EMPTY_MARK, "").otherwise(df[name]) for name in texts})


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines with nested values, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet with nested values, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_text(lines: DataFrame, path: str) -> None:
    """Headerless text part files, one line per row; fails if ``path`` exists."""
    lines.select(F.col(lines.columns[0]).cast("string").alias("value")).write.mode(
        "errorifexists"
    ).option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def nested_to_json_text(df: DataFrame, nested: list[str]) -> DataFrame:
    """Nested columns encoded as JSON text (CSV cannot hold them)."""
    return df.select(
        *[F.to_json(F.col(c)).alias(f"{c}_json") if c in nested else F.col(c) for c in df.columns]
    )
