"""Streaming jobs over small files that arrive one after another."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lotwise.operators.cleaning import latest_snapshot
from lotwise.streaming import listings
from support import spark_rows

RAW_SCHEMA = (
    "listing_id bigint, vin string, make_name string, model_name string, year string, "
    "price string, mileage double, body_type string, city string, dealer_zip string, "
    "daysonmarket string, listed_date string, is_new boolean, description string, "
    "scraped_at timestamp"
)


def advert(listing_id, price, day, model="Strata"):
    # a made-up advert scraped on 2026-03-<day>
    return (
        listing_id, "VIN0000000000000X", "Corvane", model, "2020", price, None, "SUV",
        "Town", "00000", "10", "2026-03-01", False, "rear camera, rear camera",
        dt.datetime(2026, 3, day, 12, 0, 0),
    )


def append(spark, landing, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_keeps_the_newest_scrape_and_survives_a_restart(spark):
    root = tempfile.mkdtemp(prefix="lotwise-stream-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    first = [advert(1, "100", 10), advert(2, "200", 10)]
    append(spark, landing, first)
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    listings.stream_listing_snapshot(spark, landing, schema, out, ckpt)
    # a newer scrape of 1, an older late scrape of 2, a new advert 3
    second = [advert(1, "90", 12), advert(2, "250", 5), advert(3, "300", 11)]
    append(spark, landing, second)
    got = listings.stream_listing_snapshot(spark, landing, schema, out, ckpt)
    prices = {r["listing_id"]: r["price"] for r in got.collect()}
    assert prices == {1: "90", 2: "200", 3: "300"}
    want = latest_snapshot(spark.createDataFrame(first + second, RAW_SCHEMA))
    assert spark_rows(got) == spark_rows(want)


def test_model_stats_stream_counts_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="lotwise-stream-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    append(spark, landing, [advert(1, "100", 10), advert(1, "100", 10)])
    listings.stream_model_price_stats(spark, landing, schema, out, ckpt)
    append(spark, landing, [advert(2, "$1,000", 11), advert(3, "300.5", 12)])
    got = listings.stream_model_price_stats(spark, landing, schema, out, ckpt).first()
    assert (got["car_count"], got["min_price"], got["max_price"], got["avg_price"]) == (
        4, 100.0, 300.5, 166.83
    )
    assert got["years_present"] == [2020]


def test_daily_counts_keep_rows_that_come_months_late(spark):
    root = tempfile.mkdtemp(prefix="lotwise-stream-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    late = advert(1, "100", 10)
    append(spark, landing, [(*late[:-1], dt.datetime(2026, 8, 30)), late])
    listings.stream_daily_new_listings(spark, landing, schema, out, ckpt)
    append(spark, landing, [late, advert(2, "200", 10)])
    got = listings.stream_daily_new_listings(spark, landing, schema, out, ckpt)
    counts = {str(r["scrape_day"]): (r["row_count"], r["listing_count"]) for r in got.collect()}
    assert counts == {"2026-08-30": (1, 1), "2026-03-10": (3, 2)}
