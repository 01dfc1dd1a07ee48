"""The market segment report (job 2) in its three profiles.

``sql`` is the default. ``rdd`` drops listings without days, counts only
words made of a-z and rounds half to even. ``mr`` counts missing days as 0,
uses the longer stopword list, capitalises the bands, rounds half to even
and pads the top words to three with ``n/a``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.bands import BAND_LABELS, CAPITALISED_LABELS
from lotwise.functions.numbers import rounded_mean
from lotwise.operators.segments import (
    SEGMENT_KEYS,
    attach,
    segment_rows,
    segment_stats,
    segment_term_counts,
    segment_top_words,
)
from lotwise.sources.tables import STOP_MR, STOP_SQL

REPORT_COLUMNS = [
    "city",
    "year",
    "fascia",
    "num_modelli",
    "num_auto",
    "avg_daysonmarket",
    "top3_str",
]


@dataclass(frozen=True)
class Profile:
    name: str
    stop_list: str
    alpha_only: bool
    half_even: bool
    days_rule: str  # ignore | drop | zero
    labels: tuple[str, str, str]
    pad_to: int | None
    min_len: int = 4
    k: int = 3


SQL = Profile("sql", STOP_SQL, False, False, "ignore", BAND_LABELS, None)
RDD = Profile("rdd", STOP_SQL, True, True, "drop", BAND_LABELS, None)
MR = Profile("mr", STOP_MR, False, True, "zero", CAPITALISED_LABELS, 3)
PROFILES = {p.name: p for p in (SQL, RDD, MR)}

PAD = "n/a"


def market_segment_report(
    rows: DataFrame, stopwords: Iterable[str], profile: Profile = SQL
) -> DataFrame:
    """Per (city, year, fascia): distinct models, listings, mean days, top words.

    ``rows`` has ``city, year, price, model_name, daysonmarket, description``.
    A segment without keywords still appears, with an empty word list.
    """
    stop = list(stopwords)
    seg = segment_rows(rows, labels=profile.labels)
    if profile.days_rule == "drop":
        seg = seg.where(F.col("daysonmarket").isNotNull())
    stats = segment_stats(seg, profile.days_rule)
    counts = segment_term_counts(seg, stop, profile.min_len, profile.alpha_only)
    top = segment_top_words(counts, k=profile.k).select(
        *SEGMENT_KEYS, F.transform("top_words", lambda x: x["term"]).alias("words")
    )
    joined = attach(stats, top)
    words = F.coalesce(F.col("words"), F.array().cast("array<string>"))
    if profile.pad_to:
        n = profile.pad_to
        words = F.slice(F.concat(words, F.array_repeat(F.lit(PAD), n)), 1, n)
    return joined.select(
        *SEGMENT_KEYS,
        "num_modelli",
        "num_auto",
        rounded_mean(F.col("days_total"), F.col("days_count"), half_even=profile.half_even).alias(
            "avg_daysonmarket"
        ),
        F.array_join(words, ",").alias("top3_str"),
    )
