"""File readers and the SQL form of the reports."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict
from statistics import median
from lotwise.operators.model_stats import model_price_stats
from lotwise.plans import insights, jobs
from lotwise.plans.sql_views import model_price_stats_sql
from lotwise.sources.tables import read_table, word_list
from support import spark_rows


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="lotwise-src-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_sql_view_report_equals_dataframe_report(spark, odd):
    prices = read_table(spark, odd, "model_prices")
    assert spark_rows(model_price_stats_sql(prices)) == spark_rows(model_price_stats(prices))


def test_market_csv_is_read_by_header_name(spark):
    # made-up adverts with the columns in another order and one more
    path = _write('year,city,extra,price,model_name,daysonmarket,description\n2019,"",x,10.5,M,3,\n')
    row = jobs.read_market_strings(spark, path).first()
    assert tuple(row) == ("", "2019", "10.5", "M", "3", None)


def test_each_file_is_read_by_its_own_header(spark):
    # made-up deliveries: other orders, a missing and an extra column, line ends of two kinds
    first = _write('city,year,price,model_name,daysonmarket,description\nOslo,2020,5,M,3,"a ""b"",\r\nc"\n\n')
    second = _write('\ufeffyear,city,note,description,price\r\n2021,"",x,"two\nlines",NaN\r\n')
    with open(os.path.join(os.path.dirname(first), "more.csv"), "w", newline="") as file:
        file.write('price,"city"\n7.5,Rome\n$8,"open\n')
    rows = jobs.load_market_deliveries(spark, [os.path.dirname(first), second]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("Oslo", 2020, 5.0, "M", 3, 'a "b",\r\nc'),
        ("", 2021, None, None, None, "two\nlines"),
        ("Rome", None, 7.5, None, None, None),
        ("open", None, None, None, None, None),
    ], key=str)


def test_segment_medians(spark, odd):
    groups = defaultdict(list)
    rows = insights.segment_rows(read_table(spark, odd, "market_rows"), extra=("price",))
    for row in rows.collect():
        groups[row["city"], row["year"], row["fascia"]].append(row["price"])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in insights.segment_price_median_at(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, prices in groups.items():
        assert got[key][0] == len(prices) and abs(got[key][1] - median(prices)) < 1e-6


def test_large_word_list(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-words-")
    words = spark.range(120_000).selectExpr("'stop_sql' AS list_name", "concat('w', id) AS word")
    words.write.parquet(os.path.join(folder, "word_lists.parquet"))
    assert len(word_list(spark, folder, "stop_sql")) == 120_000
