"""Small hand-built inputs with known answers, one per rule."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.functions.bands import CAPITALISED_LABELS, price_band
from lotwise.functions.numbers import parse_decimal, parse_int, rounded_mean, shortest_text
from lotwise.functions.text import strip_ws, tokenize_alpha, tokenize_words
from lotwise.operators.descriptions import listing_top_words
from lotwise.operators.model_stats import make_catalog, model_price_stats, unnest_catalog
from lotwise.operators.segments import segment_rows, segment_top_phrases, segment_top_words_first_seen
from lotwise.plans.reports import MR, RDD, SQL, market_segment_report

def _words(name):
    import os

    import duckdb

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "word_lists.parquet")
    rows = duckdb.sql(f"SELECT word FROM read_parquet('{path}') WHERE list_name = '{name}'")
    return [r[0] for r in rows.fetchall()]


STOP_SQL = _words("stop_sql")
STOP_MR = _words("stop_mr")

PRICES = [
    ("Velto", "Nara", 18250.0, 2017),
    ("Orvik", "Tundal", 31000.0, 2019),
    ("Orvik", "Tundal", 33500.0, 2018),
    ("Orvik", "Tundal", 34755.0, 2019),
    ("Orvik", "Selk", 72100.0, 2021),
    ("Sumari", "K7", 25499.5, 2015),
]
PRICE_SCHEMA = "make_name string, model_name string, price double, year int"
MARKET_SCHEMA = (
    "row_no long, city string, year int, price double, model_name string, "
    "daysonmarket int, description string"
)
MARKET = [
    ("Harnow", 2018, 21000.0, "Nara", 30, "Roof rack, roof box, ROOF light, side step"),
    ("Harnow", 2018, 35000.0, "K7", 41, "Roof box, side mirror"),
    ("Pellat", 2014, 27000.0, "K7", 90, None),
    ("Pellat", 2021, 72100.0, "Selk", 12, "Grey trim, grey dash"),
    ("Pellat", 2021, 80000.0, "Tundal", 15, "Grey trim, dash cams"),
]


def market_df(spark, rows=MARKET):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], MARKET_SCHEMA)


def test_catalog_nests_and_unnests(spark):
    prices = spark.createDataFrame(PRICES, PRICE_SCHEMA)
    catalog = make_catalog(prices)
    assert catalog.count() == 3
    orvik = catalog.where(F.col("make_name") == "Orvik").first()
    assert [m["model_name"] for m in orvik["models"]] == ["Selk", "Tundal"]

    def key(r):
        return tuple(tuple(x) if isinstance(x, list) else x for x in r)

    flat = {key(r) for r in model_price_stats(prices).collect()}
    assert {key(r) for r in unnest_catalog(catalog).collect()} == flat


def test_catalog_orders_null_model_first(spark):
    rows = [("A", "b", 1.0, 2000), ("A", None, 2.0, 2001), ("A", "B", 3.0, 2002)]
    catalog = make_catalog(spark.createDataFrame(rows, PRICE_SCHEMA)).first()
    assert [m["model_name"] for m in catalog["models"]] == [None, "B", "b"]


def test_model_stats_edge_rows(spark):
    # made-up rows: stray spaces, NaN and null prices, repeated years, a pipe
    rows = [
        ("Civic ", " Honda", 10.0, 2018),
        ("Civic", "Honda\t", float("nan"), 2012),
        ("Civic", "Honda", None, 2018),
        ("X", "a|b", 5.0, None),
    ]
    got = {(r[0], r[1]): r for r in model_price_stats(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}
    civic = got[("Civic", "Honda")]
    assert (civic["car_count"], civic["min_price"], civic["max_price"], civic["avg_price"]) == (3, 10.0, 10.0, 10.0)
    assert civic["years_present"] == [2012, 2018]
    assert got[("X", "a|b")]["years_present"] == []


def test_market_report_golden(spark):
    got = {tuple(r) for r in market_segment_report(market_df(spark), STOP_SQL, SQL).collect()}
    assert got == {
        ("Harnow", 2018, "media", 2, 2, 35.5, "roof,side,light"),
        ("Pellat", 2014, "media", 1, 1, 90.0, ""),
        ("Pellat", 2021, "alta", 2, 2, 13.5, "grey,dash,trim"),
    }


def test_bands_at_the_limits(spark):
    df = spark.createDataFrame([(19999.99,), (20000.0,), (50000.0,), (50000.001,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in df.select(price_band("p")).collect()] == ["bassa", "media", "media", "alta", None, None]
    assert [r[0] for r in df.select(price_band("p", labels=CAPITALISED_LABELS)).collect()][:4] == [
        "Bassa", "Media", "Media", "Alta"
    ]


def test_ties_by_word_or_first_seen(spark):
    rows = [("C", 2020, 30000.0, "m", 1, "zeta beta alfa gamma")]
    report = market_segment_report(market_df(spark, rows), STOP_SQL, SQL).first()
    assert report["top3_str"] == "alfa,beta,gamma"
    seg = segment_rows(market_df(spark, rows), extra=("description", "row_no"))
    first = segment_top_words_first_seen(seg, STOP_SQL).first()
    assert [t["term"] for t in first["top_words"]] == ["zeta", "beta", "alfa"]


def test_rounding_profiles(spark):
    days = [484] * 7 + [489]  # sum 3877 over 8 rows: 484.625
    rows = [("C", 2020, 30000.0, f"m{i}", d, None) for i, d in enumerate(days)]
    df = market_df(spark, rows)
    assert market_segment_report(df, STOP_SQL, SQL).first()["avg_daysonmarket"] == 484.63
    assert market_segment_report(df, STOP_SQL, RDD).first()["avg_daysonmarket"] == 484.62
    assert market_segment_report(df, STOP_MR, MR).first()["avg_daysonmarket"] == 484.62


def test_tokenizers(spark):
    df = spark.createDataFrame([("Café 4WD V6_turbo 2019 all-wheel",)], "d string")
    words = df.select(tokenize_words("d")).first()[0]
    assert [w for w in words if len(w) >= 4] == ["café", "v6_turbo", "2019", "wheel"]
    assert [w for w in df.select(tokenize_alpha("d")).first()[0] if len(w) >= 4] == ["wheel"]


def test_stopword_lists(spark):
    rows = [("C", 2020, 30000.0, "m", 1, "will have more high seats")]
    df = market_df(spark, rows)
    assert market_segment_report(df, STOP_SQL, SQL).first()["top3_str"] == "seats"
    # the longer list keeps will, more and high; ties go by word
    assert market_segment_report(df, STOP_MR, MR).first()["top3_str"] == "high,more,seats"


def test_missing_days_rules(spark):
    rows = [("C", 2020, 30000.0, "m", 10, None), ("C", 2020, 30000.0, "m", None, None)]
    df = market_df(spark, rows)
    sql = market_segment_report(df, STOP_SQL, SQL).first()
    rdd = market_segment_report(df, STOP_SQL, RDD).first()
    mr = market_segment_report(df, STOP_MR, MR).first()
    assert (sql["num_auto"], sql["avg_daysonmarket"]) == (2, 10.0)
    assert (rdd["num_auto"], rdd["avg_daysonmarket"]) == (1, 10.0)
    assert (mr["num_auto"], mr["avg_daysonmarket"]) == (2, 5.0)


def test_padding_and_capitals(spark):
    rows = [("C", 2020, 30000.0, "m", 1, "seats")]
    df = market_df(spark, rows)
    mr = market_segment_report(df, STOP_MR, MR).first()
    assert (mr["fascia"], mr["top3_str"]) == ("Media", "seats,n/a,n/a")
    assert market_segment_report(df, STOP_SQL, SQL).first()["top3_str"] == "seats"


def test_phrases(spark):
    rows = [("C", 2020, 30000.0, "m", 1, "ABS brakes, Sunroof, abs brakes")]
    seg = segment_rows(market_df(spark, rows), extra=("description",))
    assert segment_top_phrases(seg).first()["top_phrases"] == ["abs brakes", "sunroof"]


def test_listing_top_words_small(spark):
    rows = [(1, "gamma beta beta alfa alfa"), (2, None), (3, "the and"), (4, "")]
    df = spark.createDataFrame(rows, "row_no long, description string")
    got = {r[0]: r[1] for r in listing_top_words(df, STOP_SQL).collect()}
    assert got == {1: ["beta", "alfa", "gamma"], 2: [], 3: [], 4: []}


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], MARKET_SCHEMA)
    report = market_segment_report(df, STOP_SQL, SQL)
    assert report.count() == 0
    assert report.columns == [
        "city", "year", "fascia", "num_modelli", "num_auto", "avg_daysonmarket", "top3_str"
    ]


def test_parsers(spark):
    texts = [" 2019 ", "2019.0", "abc", "", None, "+7", "99999999999", "$23,141", "NaN", "23141.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ints = [r[0] for r in df.select(parse_int("t")).collect()]
    decs = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert ints == [2019, None, None, None, None, 7, None, None, None, None]
    assert decs == [2019.0, 2019.0, None, None, None, 7.0, 99999999999.0, None, None, 23141.0]


def test_strip_is_unicode_aware(spark):
    df = spark.createDataFrame([(" \tCivic 　",), (" a b ",)], "t string")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == ["Civic", "a b"]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=12),
    st.booleans(),
)
def test_rounded_mean_is_exact(spark, cents, half_even):
    from decimal import Decimal

    total_cents, n = sum(cents), len(cents)
    total_text = str(Decimal(total_cents).scaleb(-2))
    got = spark.range(1).select(
        rounded_mean(F.lit(total_text).cast("decimal(38,6)"), F.lit(n), half_even=half_even)
    ).first()[0]
    q = abs(Fraction(total_cents, n))  # the mean in cents, rounded on its magnitude
    floor = q.numerator // q.denominator
    rem = q - floor
    if half_even:
        up = rem > Fraction(1, 2) or (rem == Fraction(1, 2) and floor % 2 == 1)
    else:
        up = rem >= Fraction(1, 2)
    want = (floor + (1 if up else 0)) * (1 if total_cents >= 0 else -1) / 100
    assert got == want


def test_shortest_text_matches_python_repr(spark):
    values = [2500.0, 31.25, 0.5, 12000000.0, 41.0, 19999.99, 7100000.0, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(shortest_text("v")).collect()] == [repr(v) for v in values]


def test_global_rank_across_many_partitions(spark):
    from lotwise.operators.model_stats import global_rank

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(f"m{i % 37:02d}", None if i % 50 == 0 else f"x{i:04d}") for i in range(600)]
        df = spark.createDataFrame(rows, "make_name string, model_name string").repartition(7)
        ranked = global_rank(df, ["make_name", "model_name"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    in_rank_order = [(r["make_name"], r["model_name"]) for r in sorted(ranked, key=lambda r: r["sort_rank"])]
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert [r["sort_rank"] for r in sorted(ranked, key=lambda r: r["sort_rank"])] == list(range(1, 601))
    assert in_rank_order == expected


@pytest.mark.parametrize("prices,mean", [((1e20, 10.0), 5e19), ((1e33, 10.0), 5e32), ((1.0, 2.01), 1.51)])
def test_means_hold_for_any_price(spark, prices, mean):
    rows = [("A", "b", price, 2000) for price in prices]
    assert model_price_stats(spark.createDataFrame(rows, PRICE_SCHEMA)).first()["avg_price"] == mean


def test_price_text_reads_back(spark):
    values = [2500.3333333333335, 1e-11, 1e30, -1.5e20, 2500.0, 12345678.9, 0.0]
    texts = spark.createDataFrame([(v,) for v in values], "v double").select(shortest_text("v")).collect()
    assert [float(t[0]) for t in texts] == values
    assert not any("E" in t[0] for t in texts)
