"""Writers read back exactly; jobs run from the command line."""

from __future__ import annotations

import os
import tempfile

import pytest

from lotwise.plans import catalog, exports, jobs, market
from lotwise.sinks import writers
from support import spark_rows

REPORT_SCHEMA = jobs.REPORT_SCHEMA


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="lotwise-out-"), name)


def test_csv_round_trip_of_awkward_text(spark):
    # made-up values: quotes, commas, line breaks, accents, spaces, null and empty
    rows = [
        ('Say "hi", now', 2020, "media", 1, 2, 3.5, 'a,"b"'),
        ("line\nbreak\r\nx", None, "alta", 0, 1, None, ""),
        ("  padded  ", 1999, "bassa", 2, 2, 1.0e7, "café,straße"),
        (None, 2001, "bassa", 1, 1, 0.1, "x"),
        ("", 2002, "bassa", 1, 1, 2.25, "y"),
    ]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    path = fresh("report")
    writers.write_csv(df, path)
    assert spark_rows(writers.read_csv(spark, path, REPORT_SCHEMA)) == spark_rows(df)
    writers.write_csv(df.limit(1), path)  # a second write replaces the first
    assert writers.read_csv(spark, path, REPORT_SCHEMA).count() == 1


def test_text_sink_refuses_to_overwrite(spark):
    path = fresh("lines")
    df = spark.createDataFrame([("a,b",), ("c",)], "line string")
    writers.write_text(df, path)
    with pytest.raises(Exception):
        writers.write_text(spark.createDataFrame([("z",)], "line string"), path)
    assert sorted(r[0] for r in writers.read_text(spark, path).collect()) == ["a,b", "c"]


@pytest.mark.parametrize(
    "query,expected",
    [
        (exports.catalog_json_export_at, catalog.make_catalog_at),
        (exports.catalog_parquet_export_at, catalog.make_catalog_at),
        (exports.report_csv_export_at, market.market_segment_report_at),
        (exports.report_text_export_at, market.market_report_csv_lines_at),
    ],
)
def test_exports_read_back_unchanged(spark, odd, query, expected):
    assert spark_rows(query(spark, odd)) == spark_rows(expected(spark, odd))


def test_nested_csv_export_parses_back(spark, odd):
    from pyspark.sql import functions as F

    got = exports.catalog_nested_csv_export_at(spark, odd)
    models_type = catalog.make_catalog_at(spark, odd).schema["models"].dataType
    parsed = got.select("make_name", F.from_json("models_json", models_type).alias("models"))
    assert spark_rows(parsed) == spark_rows(catalog.make_catalog_at(spark, odd))


def test_make_catalog_job_reads_csv_by_header(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-in-")
    src = os.path.join(folder, "prices.csv")
    with open(src, "w") as fh:
        fh.write("year,price,model_name,make_name\n2019,18250.0,Nara,Velto\n2020,10.5,X,Velto\n")
    for fmt in ["json", "parquet", "csv"]:
        out = fresh(f"catalog-{fmt}")
        got = jobs.make_catalog_job(spark, src, out, fmt)
        assert got.count() == 1


def test_command_line_runs_a_job(spark, sf001):
    out = fresh("cli-lines")
    jobs.main(["model-stats-text", "--input", os.path.join(sf001, "price_lines.parquet"), "--output", out])
    assert spark.read.text(out).count() > 0


def test_market_report_job_same_from_files_and_line_table(spark, sf001):
    import duckdb

    from lotwise.sources.tables import word_list

    files = {}
    rows = duckdb.sql(
        f"SELECT file_name, value FROM read_parquet('{sf001}/market_lines.parquet') ORDER BY line_id"
    ).fetchall()
    for name, value in rows:
        files.setdefault(name, []).append(value)
    folder = tempfile.mkdtemp(prefix="lotwise-csv-in-")
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    stop = word_list(spark, sf001, "stop_sql")
    from_files = jobs.market_report_job(spark, folder, fresh("from-files"), stop)
    from_table = jobs.market_report_job(
        spark, os.path.join(sf001, "market_lines.parquet"), fresh("from-table"), stop
    )
    assert spark_rows(from_files) == spark_rows(from_table)


def _write_line_files(folder_in, table_path):
    import duckdb

    files = {}
    rows = duckdb.sql(
        f"SELECT file_name, value FROM read_parquet('{table_path}') ORDER BY line_id"
    ).fetchall()
    for name, value in rows:
        files.setdefault(name, []).append(value)
    for name, lines in files.items():
        with open(os.path.join(folder_in, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_text_jobs_same_from_files_and_line_table(spark, sf001):
    from lotwise.sources.tables import word_list

    prices = os.path.join(sf001, "price_lines.parquet")
    markets = os.path.join(sf001, "market_lines.parquet")
    price_dir = tempfile.mkdtemp(prefix="lotwise-price-in-")
    market_dir = tempfile.mkdtemp(prefix="lotwise-market-in-")
    _write_line_files(price_dir, prices)
    _write_line_files(market_dir, markets)
    assert spark_rows(jobs.model_stats_text_job(spark, price_dir, fresh("a"))) == spark_rows(
        jobs.model_stats_text_job(spark, prices, fresh("b"))
    )
    stop = word_list(spark, sf001, "stop_mr")
    assert spark_rows(jobs.market_report_mr_job(spark, market_dir, fresh("c"), stop)) == spark_rows(
        jobs.market_report_mr_job(spark, markets, fresh("d"), stop)
    )


def test_make_catalog_job_header_only_input(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-in-")
    src = os.path.join(folder, "prices.csv")
    with open(src, "w") as fh:
        fh.write("make_name,model_name,price,year\n")
    for fmt in ["json", "parquet", "csv"]:
        got = jobs.make_catalog_job(spark, src, fresh(f"empty-{fmt}"), fmt)
        assert got.count() == 0
