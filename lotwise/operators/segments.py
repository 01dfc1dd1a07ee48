"""Market segments (job 2): city, model year and price band.

The report is built from two narrow branches of the same input: per-segment
statistics, which read only the short columns, and keyword counts, which
explode descriptions into ``(segment, term)`` rows and count them with a
map-side partial aggregate before anything is shuffled. No description text
is ever collected per segment.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.bands import BAND_LABELS, price_band
from lotwise.functions.text import long_words, not_stopword, phrases, strip_ws
from lotwise.operators.topk import top_k

SEGMENT_KEYS = ["city", "year", "fascia"]


def segment_rows(
    rows: DataFrame,
    labels: tuple[str, str, str] = BAND_LABELS,
    extra: Iterable[str] = ("model_name", "daysonmarket", "description"),
) -> DataFrame:
    """Rows with a usable price, tagged with their segment.

    Null and NaN prices are dropped; city and model are stripped; a null city
    or year is a segment value of its own.
    """
    price = F.col("price")
    cols = [
        strip_ws("city").alias("city"),
        F.col("year"),
        price_band(price, labels=labels).alias("fascia"),
    ]
    for c in extra:
        cols.append(strip_ws(c).alias(c) if c == "model_name" else F.col(c))
    # written on the raw column so that IS NOT NULL reaches the Parquet scan
    return rows.where(price.isNotNull() & ~F.isnan(price)).select(*cols)


def segment_stats(seg: DataFrame, days_rule: str = "ignore") -> DataFrame:
    """Distinct models, listings and the exact days total per segment.

    ``days_rule`` says what a null days value means: ``ignore`` leaves it out
    of the mean, ``zero`` counts it as 0, ``drop`` (applied by the caller)
    has already removed the row.
    """
    days = F.col("daysonmarket")
    if days_rule == "zero":
        days = F.coalesce(days, F.lit(0))
    return seg.groupBy(*SEGMENT_KEYS).agg(
        F.count_distinct("model_name").alias("num_modelli"),
        F.count(F.lit(1)).alias("num_auto"),
        F.sum(days.cast("long")).alias("days_total"),
        F.count(days).alias("days_count"),
    )


def segment_term_counts(
    seg: DataFrame,
    stopwords: Iterable[str],
    min_len: int = 4,
    alpha_only: bool = False,
) -> DataFrame:
    """Keyword occurrences per segment: ``city, year, fascia, term, n``.

    Long words are exploded first and stopwords removed with a set test on
    the exploded rows, which stays in generated code.
    """
    terms = seg.select(
        *SEGMENT_KEYS,
        F.explode(long_words("description", min_len, alpha_only)).alias("term"),
    ).where(not_stopword("term", stopwords))
    return terms.groupBy(*SEGMENT_KEYS, "term").agg(F.count(F.lit(1)).alias("n"))


def segment_top_words(term_counts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` terms per segment with counts, ties by term ascending."""
    return top_k(term_counts, SEGMENT_KEYS, "term", "n", k=k, out="top_words")


def segment_top_words_first_seen(
    seg: DataFrame,
    stopwords: Iterable[str],
    k: int = 3,
    min_len: int = 4,
    order_col: str = "row_no",
) -> DataFrame:
    """Top ``k`` terms per segment; among equal counts the earliest seen wins.

    The first occurrence of a term is the smallest (row, position) pair, an
    ordinary ``min`` aggregate, so the tie rule costs no extra shuffle.
    """
    # positions among the long words keep the keywords' relative order
    exploded = seg.select(
        *SEGMENT_KEYS,
        F.col(order_col).alias("_row"),
        F.posexplode(long_words("description", min_len)).alias("_pos", "term"),
    ).where(not_stopword("term", stopwords))
    counts = exploded.groupBy(*SEGMENT_KEYS, "term").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("_row", "_pos")).alias("_first"),
    )
    return top_k(
        counts,
        SEGMENT_KEYS,
        "term",
        "n",
        k=k,
        tie_break=[F.col("_first").asc()],
        out="top_words",
    )


def segment_top_phrases(seg: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` comma-separated phrases per segment, ties by phrase."""
    exploded = seg.select(*SEGMENT_KEYS, F.explode(phrases("description")).alias("phrase"))
    counts = exploded.groupBy(*SEGMENT_KEYS, "phrase").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, SEGMENT_KEYS, "phrase", "n", k=k, out="top_phrases", keep_score=False)


def segment_keys(seg: DataFrame) -> DataFrame:
    """Every segment present, once."""
    return seg.select(*SEGMENT_KEYS).distinct()


def attach(base: DataFrame, extra: DataFrame, keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    """Left join on keys that may be null (null matches null).

    Both sides hold one row per segment, so the join is small; adaptive
    execution broadcasts the smaller side when its measured size allows.
    """
    cond = [base[k].eqNullSafe(extra[k]) for k in keys]
    rest = [extra[c] for c in extra.columns if c not in keys]
    return base.join(extra, cond, "left").select(*[base[c] for c in base.columns], *rest)


def segment_descriptions(seg_with_order: DataFrame, order_col: str = "row_no") -> DataFrame:
    """All non-null descriptions of a segment in input order, space-joined.

    The output row of a segment holds all of its text, so that text has to
    meet in one task; the query exists for small inputs and inspection.
    """
    texts = F.collect_list(
        F.when(F.col("description").isNotNull(), F.struct(order_col, "description"))
    )
    return seg_with_order.groupBy(*SEGMENT_KEYS).agg(
        F.array_join(F.transform(F.array_sort(texts), lambda x: x["description"]), " ").alias(
            "descriptions"
        )
    )


def city_band_counts(seg: DataFrame) -> DataFrame:
    """Listings per city in each band, and their total, in one aggregate."""
    low, mid, high = "bassa", "media", "alta"
    return seg.groupBy("city").agg(
        F.count_if(F.col("fascia") == low).alias("bassa"),
        F.count_if(F.col("fascia") == mid).alias("media"),
        F.count_if(F.col("fascia") == high).alias("alta"),
        F.count(F.lit(1)).alias("total"),
    )
