"""The three versions of the market segment report side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.segments import SEGMENT_KEYS
from lotwise.plans.jobs import market_rows_from_lines
from lotwise.plans.lines import mr_records
from lotwise.plans.reports import MR, PAD, PROFILES, RDD, REPORT_COLUMNS, SQL, market_segment_report
from lotwise.sources.listing_lines import ingest_market_lines
from lotwise.sources.tables import read_table, word_list

VALUES = [name for name in REPORT_COLUMNS if name not in SEGMENT_KEYS]


def compare_versions(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per segment of any report: each report's values, and what differs.

    The reports are stacked and grouped by segment, so that none has to be joined
    on keys that may be null. Padding and the case of the band don't count.
    """
    words = F.array_join(F.filter(F.split("top3_str", ","), lambda word: word != PAD), ",")
    stacked = [
        report.withColumns({"fascia": F.lower("fascia"), "top3_str": words}).select(
            *SEGMENT_KEYS, F.lit(name).alias("version"), F.struct(*VALUES).alias("values")
        )
        for name, report in reports.items()
    ]
    found = reduce(DataFrame.unionAll, stacked).groupBy(*SEGMENT_KEYS).agg(
        *(F.max(F.when(F.col("version") == name, F.col("values"))).alias(name) for name in reports)
    )
    first, *others = reports
    missing = reduce(lambda a, b: a | b, (F.col(name).isNull() for name in reports))

    def differs(value: str):
        same = (F.col(f"{first}.{value}").eqNullSafe(F.col(f"{other}.{value}")) for other in others)
        return F.when(~reduce(lambda a, b: a & b, same), value)

    differences = F.when(missing, F.array(F.lit("segment"))).otherwise(F.array_compact(F.array(*map(differs, VALUES))))
    return found.withColumn("differences", differences)


def market_version_comparison(lines: DataFrame, stopwords: dict[str, list[str]]) -> DataFrame:
    """The reports that each profile makes of the same market lines, compared."""
    rows = {SQL.name: market_rows_from_lines, RDD.name: ingest_market_lines, MR.name: mr_records}
    return compare_versions(
        {name: market_segment_report(read(lines), stopwords[name], PROFILES[name]) for name, read in rows.items()}
    )


def market_version_comparison_at(spark: SparkSession, folder: str) -> DataFrame:
    stopwords = {name: word_list(spark, folder, profile.stop_list) for name, profile in PROFILES.items()}
    return market_version_comparison(read_table(spark, folder, "market_lines"), stopwords)
