"""The report versions side by side, and the tables that streams keep current."""

from __future__ import annotations

import random
from itertools import pairwise

from lotwise.plans import lines, market, versions
from lotwise.sources.tables import STOP_SQL, read_table, word_list
from lotwise.operators.cleaning import latest_snapshot
from lotwise.streaming import listings
from support import spark_rows


def test_versions_hold_each_report(spark, odd):
    got = versions.market_version_comparison_at(spark, odd).collect()
    rows = lines.listing_lines.ingest_market_lines(read_table(spark, odd, "market_lines"))
    report = market.market_segment_report(rows, word_list(spark, odd, STOP_SQL), market.RDD).collect()
    assert {(r["city"], r["year"], r["fascia"], *r["rdd"]) for r in got if r["rdd"]} == {tuple(r) for r in report}
    names = ["num_modelli", "num_auto", "avg_daysonmarket", "top3_str"]
    for r in got:
        held = [r["sql"], r["rdd"], r["mr"]]
        want = ["segment"] if None in held else [n for n in names if len({h[n] for h in held}) > 1]
        assert r["differences"] == want
    assert len({tuple(r)[:3] for r in got}) == len(got)


RAW = "listing_id long, scraped_at timestamp, price string"


def arrivals(spark, landing, seed):
    """Made-up scrapes of a few adverts, written in three deliveries in random order."""
    choose = random.Random(seed)
    rows = [(choose.randrange(8), f"2026-03-{choose.randrange(1, 29):02d} 00:00:00") for _ in range(90)]
    rows = [(i, at, choose.choice(["5", "6.5", "7", "n/a"])) for i, at in sorted(set(rows))]
    choose.shuffle(rows)
    made = spark.createDataFrame(rows, "listing_id long, at string, price string")
    made = made.selectExpr("listing_id", "timestamp(at) AS scraped_at", "price").coalesce(1)
    return [made.where(f"pmod(hash(listing_id, scraped_at), 3) = {part}") for part in range(3)], rows


def test_late_prices_correct_earlier_cuts(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    parts, rows = arrivals(spark, landing, 1)
    for part in parts:
        part.write.mode("append").parquet(landing)
        got = listings.stream_price_cuts(spark, landing, part.schema, out, checkpoint)
    want = set()
    for advert in range(8):
        history = sorted((at, float(price)) for i, at, price in rows if i == advert and price != "n/a")
        want |= {(advert, b[0], a[1], b[1]) for a, b in pairwise(history) if b[1] < a[1]}
    found = [(r["listing_id"], str(r["scraped_at"]), r["old_price"], r["new_price"]) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_snapshot_rewrites_only_touched_parts(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    parts, _ = arrivals(spark, landing, 2)
    for part in [*parts, parts[0].where("listing_id = 3")]:
        part.write.mode("append").parquet(landing)
        got = listings.stream_listing_snapshot(spark, landing, part.schema, out, checkpoint)
    assert spark_rows(got) == spark_rows(latest_snapshot(parts[0].union(parts[1]).union(parts[2])))
    newest = sorted((tmp_path / "out").glob("epoch=*"))[-1]
    assert len(list(newest.glob("_bucket=*"))) == 1
