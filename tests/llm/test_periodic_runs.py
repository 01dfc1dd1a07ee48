"""Periodic runs against a search of every period from every place."""

from __future__ import annotations

import random

import pytest

from lotwise.llm import periodic_runs

SCHEMA = "doc_id long, text string"


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


def made_up_words(seed):
    """Words of a small vocabulary, with some stretches made to repeat."""
    choose = random.Random(seed)
    size = choose.randint(1, 400)
    words = [f"w{choose.randrange(choose.choice([1, 2, 3, 50]))}" for _ in range(size)]
    for _ in range(choose.randint(0, 4)):
        start, period = choose.randrange(size), choose.randint(1, size // 3 + 1)
        for at in range(start + period, min(size, start + choose.randint(1, size))):
            words[at] = words[at - period]
    return words


@pytest.mark.parametrize("tile_words", [8, 50, periodic_runs.TILE_WORDS])
def test_runs_equal_brute_force(spark, monkeypatch, tile_words):
    monkeypatch.setattr(periodic_runs, "LONG_TEXT", 900)  # some texts count as long ones
    texts = {i: made_up_words(i) for i in range(250)}
    rows = spark.createDataFrame([(i, " \n".join(words)) for i, words in texts.items()], SCHEMA)
    for row in periodic_runs.collapse_runs(rows, tile_words).collect():
        words = texts[row["doc_id"]]
        want = brute_force(words)
        assert [tuple(run) for run in row["runs"]] == want, words
        assert (row["n_words"], row["collapsed"]) == (len(words), collapsed(words, want))


def test_very_long_text(spark):
    words = [f"w{i}" for i in range(70_000)] * 3 + ["end"] * 50_000
    row = periodic_runs.collapse_runs(spark.createDataFrame([(1, " ".join(words))], SCHEMA)).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 70_000, 210_000), (210_000, 1, 50_000)]
    assert row["collapsed"] == " ".join(words[:70_000] + ["end"])


def test_odd_rows(spark, odd_docs, no_docs):
    got = periodic_runs.collapse_runs(odd_docs).collect()
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["n_words"]) for r in got) == [
        (0, 0, 3), (1, 0, 180), (1, 0, 180), (2, 0, 0), (3, 0, 0), (4, 0, 1), (5, 0, 0)
    ]
    assert periodic_runs.collapse_runs(no_docs).collect() == []
