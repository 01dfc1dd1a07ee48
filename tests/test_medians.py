"""Exact medians against Python's, and what each monthly or quality rule says."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from lotwise.operators.medians import exact_medians
from lotwise.plans.valuations import best_deal_listings, model_price_trend


def test_medians_of_any_group(spark):
    choose, rows = random.Random(3), []
    for group in range(40):
        for _ in range(choose.randint(1, 60)):
            value = choose.choice([0.0, -5.5, 7.25, choose.uniform(-1e6, 1e6), choose.uniform(0, 2), None, float("nan")])
            rows.append((None if group == 0 else f"g{group}", group % 3, value))
    rows += [("hot", 1, 5.0)] * 2000 + [("hot", 1, 6.0)] * 2000
    groups = defaultdict(list)
    for key, part, value in rows:
        if value is not None and value == value:
            groups[key, part].append(value)
    got = exact_medians(spark.createDataFrame(rows, "key string, part int, value double"), ["key", "part"], "value").collect()
    assert {(r["key"], r["part"]): (r["n"], r["median"]) for r in got} == {k: (len(v), median(v)) for k, v in groups.items()}
    assert len(got) == len(groups)


def test_medians_look_up_the_middle_without_sorting_all_values(spark, capsys):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "key string, value double")
    exact_medians(rows, ["key"], "value").explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_price_trend_leaves_gaps_null(spark):
    rows = [
        (1, "2026-03-31 23:59:59", "A", "b", "100", "2000"),
        (1, "2026-04-01 00:00:00", "A", "b", "90", "2000"),
        (1, "2026-04-30 10:00:00", "A ", "b", "80.5", "2000"),
        (2, "2026-04-30 10:00:00", "A", "b", "n/a", "2000"),
        (3, "2026-06-01 00:00:00", "A", "b", "70", "2000"),
    ]
    raw = spark.createDataFrame(rows, "listing_id long, scraped_at string, make_name string, model_name string, price string, year string")
    got = model_price_trend(raw.withColumn("scraped_at", raw.scraped_at.cast("timestamp")), ["n/a"]).orderBy("month").collect()
    assert [(r["month"].month, r["listing_count"], r["avg_price"], r["price_change"]) for r in got] == [
        (3, 1, 100.0, None), (4, 1, 80.5, -19.5), (6, 1, 70.0, None)
    ]


def test_best_deals_equal_brute_force(spark):
    choose = random.Random(8)
    rows = [(i, "A", choose.choice("xy"), 2000 + choose.randrange(5), float(choose.randrange(12)), float(choose.randrange(12))) for i in range(300)]

    def beaten(a):
        return any(
            b[2] == a[2] and b[3] >= a[3] and b[4] <= a[4] and b[5] <= a[5] and b[3:] != a[3:] for b in rows
        )

    adverts = spark.createDataFrame(rows, "listing_id long, make_name string, model_name string, year int, price double, mileage double")
    assert {r["listing_id"] for r in best_deal_listings(adverts).collect()} == {a[0] for a in rows if not beaten(a)}
