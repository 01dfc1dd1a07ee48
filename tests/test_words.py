"""Word rankings against plain-Python counting written from the rules."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from lotwise.plans import market

def words(text):
    """Maximal runs of letters, digits and underscore in the lower-cased text."""
    if text is None:
        return None
    low = text.lower()
    out, cur = [], []
    for ch in low:
        if ch.isalpha() or ch.isnumeric() or ch == "_":
            cur.append(ch)
        else:
            if cur:
                out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def stop(folder, name="stop_sql"):
    rows = duckdb.sql(
        f"SELECT word FROM read_parquet('{folder}/word_lists.parquet') WHERE list_name = '{name}'"
    ).fetchall()
    return {r[0] for r in rows}


def rows(folder):
    return duckdb.sql(
        f"SELECT row_no, city, year, price, description FROM read_parquet('{folder}/market_rows.parquet')"
    ).fetchall()


def band(p):
    return "alta" if p > 50000 else ("media" if p >= 20000 else "bassa")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_listing_top_words_brute_force(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    sw = stop(folder)
    want = {}
    for row_no, _c, _y, _p, desc in rows(folder):
        kws = [w for w in (words(desc) or []) if len(w) >= 4 and w not in sw]
        first = {}
        for i, w in enumerate(kws):
            first.setdefault(w, i)
        counts = Counter(kws)
        want[row_no] = sorted(counts, key=lambda w: (-counts[w], first[w]))[:3]
    got = {r[0]: list(r[1]) for r in market.listing_top_words_at(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_segment_top_words_first_seen_brute_force(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    sw = stop(folder)
    groups = {}
    for row_no, city, year, price, desc in sorted(rows(folder), key=lambda r: r[0]):
        if price is None or price != price:
            continue
        key = (None if city is None else city.strip(), year, band(price))
        g = groups.setdefault(key, (Counter(), {}))
        kws = [w for w in (words(desc) or []) if len(w) >= 4 and w not in sw]
        for i, w in enumerate(kws):
            g[0][w] += 1
            g[1].setdefault(w, (row_no, i))
    want = {
        k: [(w, c[w]) for w in sorted(c, key=lambda w: (-c[w], f[w]))[:3]]
        for k, (c, f) in groups.items()
    }
    got = {
        (r[0], r[1], r[2]): [(t["term"], t["n"]) for t in r[3]]
        for r in market.segment_top_words_first_seen_at(spark, folder).collect()
    }
    assert got == want


def test_plain_python_words_agree_with_tokens(spark, sf01):
    got = {r[0]: r[1] for r in market.description_tokens_at(spark, sf01).collect()}
    for row_no, _c, _y, _p, desc in rows(sf01):
        assert got[row_no] == words(desc)
