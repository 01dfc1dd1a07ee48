"""Line parsers against plain-Python parsers written from the rules."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from lotwise.plans import lines as L
from lotwise.sources import csv_text

PRICE_HEADER = "make_name,model_name,price,year"
MARKET_HEADER = "city,year,price,model_name,daysonmarket,description"
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
def strip(s):
    # str.strip() with no argument removes exactly the Unicode white space
    return None if s is None else s.strip()


def is_int(s):
    return s is not None and INT.fullmatch(s) is not None and -(2**31) <= int(s) < 2**31


def is_dec(s):
    return s is not None and DEC.fullmatch(s) is not None


def csv_split(line, empty_as_null=False):
    """Plain-Python CSV field splitter for one record held in a string."""
    if line == "":
        return []
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(",", i)
            j = n if j < 0 else j
            buf.append(line[i:j])
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            v = line[i:j]
            fields.append(None if (empty_as_null and v == "") else v)
        if j >= n:
            return fields
        i = j + 1


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def test_csv_split_cases():
    assert csv_split('a,"b, ""c""",d') == ["a", 'b, "c"', "d"]
    assert csv_split(',a,') == ["", "a", ""]
    assert csv_split('"open, to end') == ["open, to end"]
    assert csv_split('"x"y,z') == ["xy", "z"]


def test_csv_fields_match_plain_python(spark):
    # made-up lines that exercise quoting corners
    samples = [
        'a,"b, ""c""",d',
        ",a,",
        '"open, to end',
        '"x"y,z',
        "",
        '""',
        'p,"",q',
        'say "hi" there,x',
        '"multi\nline",y',
    ]
    df = spark.createDataFrame([(s,) for s in samples], "value string")
    got = [r[0] for r in df.select(csv_text.csv_fields("value", empty_as_null=True)).collect()]
    assert got == [csv_split(s, empty_as_null=True) for s in samples]


def _price_accept(value):
    f = [strip(x) for x in value.split(",")]
    if len(f) < 4:
        return None, "too_few_fields"
    if not is_dec(f[2]):
        return None, "bad_price"
    if not is_int(f[3]):
        return None, "bad_year"
    return (f[0], f[1], float(f[2]), int(f[3])), None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_price_lines(spark, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    rows = [r for r in table(folder, "price_lines")]
    want_ok, want_bad = Counter(), Counter()
    for line_id, _file, value in rows:
        if value == PRICE_HEADER:
            continue
        parsed, reason = _price_accept(value)
        if parsed:
            want_ok[(line_id, *parsed)] += 1
        else:
            want_bad[(line_id, value, reason)] += 1
    got_ok = Counter(tuple(r) for r in L.price_line_ingest_at(spark, folder).collect())
    got_bad = Counter(tuple(r) for r in L.price_line_rejects_at(spark, folder).collect())
    assert got_ok == want_ok
    assert got_bad == want_bad


def _market_accept(value):
    f = [strip(x) for x in csv_split(value)]
    if len(f) < 6:
        return None, "too_few_fields"
    if not is_int(f[1]):
        return None, "bad_year"
    if not is_dec(f[2]):
        return None, "bad_price"
    if not is_int(f[4]):
        return None, "bad_days"
    desc = f[5].strip('"')
    return (f[0], int(f[1]), float(f[2]), f[3], int(f[4]), desc), None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_market_lines(spark, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    want_ok, want_bad = Counter(), Counter()
    for line_id, _file, value in table(folder, "market_lines"):
        if value == MARKET_HEADER:
            continue
        parsed, reason = _market_accept(value)
        if parsed:
            want_ok[(line_id, *parsed)] += 1
        else:
            want_bad[(line_id, value, reason)] += 1
    got_ok = Counter(tuple(r) for r in L.market_line_ingest_at(spark, folder).collect())
    got_bad = Counter(tuple(r) for r in L.market_line_rejects_at(spark, folder).collect())
    assert got_ok == want_ok
    assert got_bad == want_bad


def _files(folder):
    files = {}
    for line_id, file_name, value in table(folder, "market_lines"):
        files.setdefault(file_name, []).append((line_id, value))
    return {k: [v for _, v in sorted(x)] for k, x in files.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_csv_scan_strings(spark, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    want = Counter()
    for lines in _files(folder).values():
        for value in lines[1:]:
            if value in ("", "\r"):
                continue
            f = csv_split(value, empty_as_null=True)
            want[tuple((f + [None] * 6)[:6])] += 1
    got = Counter(tuple(r) for r in L.csv_scan_strings_at(spark, folder).collect())
    assert got == want


def read_with_csv_module(lines):
    """Records of one file by Python's own reader, which has the same rules.

    It would end a record at a carriage return, so that is hidden from it. It
    also keeps the last newline of a quote left open at the end of the file.
    """
    rows = list(csv.reader(line.replace("\r", "\x01") + "\n" for line in lines))
    if rows and rows[-1]:
        rows[-1][-1] = rows[-1][-1].removesuffix("\n")
    texts = [[field.replace("\x01", "\r") or None for field in row] for row in rows]
    return Counter(tuple((row + [None] * 6)[:6]) for row in texts[1:] if row and row != ["\r"])


def without_empty(df):
    """Rows with empty text as null, since the csv module has no null."""
    return Counter(tuple(value or None for value in row) for row in df.collect())


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_csv_scan_multiline(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    want = sum((read_with_csv_module(lines) for lines in _files(folder).values()), Counter())
    assert without_empty(L.csv_scan_multiline_at(spark, folder)) == want


def test_records_across_blocks_of_lines(spark, monkeypatch):
    # random made-up lines, most of them with stray or open quotes
    monkeypatch.setattr(csv_text, "BLOCK_LINES", 3)
    random = Random(4)
    lines = ["".join(random.choices('"",ab', k=random.randint(0, 7))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string").withColumn("file_name", F.lit("f"))
    want = read_with_csv_module(lines)
    assert without_empty(csv_text.scan_csv_multiline(df)) == want


def test_open_quote_that_ends_in_a_comma_is_one_field(spark):
    df = spark.createDataFrame([('a,b,c,d,"text,',)], "value string")
    assert df.select(csv_text.csv_fields("value")).first()[0] == ["a", "b", "c", "d", "text,"]


def test_header_line_removal(spark, sf01):
    from support import assert_same, duck

    assert_same(L.header_line_removal_at(spark, sf01), duck(sf01), L.HEADER_LINE_REMOVAL_SQL)


def test_report_row_counts_laws(spark, sf01):
    row = L.report_row_counts_at(spark, sf01).first()
    assert row["parsed_rows"] <= row["input_lines"]
    assert row["output_rows"] == row["group_count"]
    assert row["parsed_rows"] == L.market_line_ingest_at(spark, sf01).count()
