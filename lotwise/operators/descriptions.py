"""Per-advert text operators: tokens, keywords and each advert's top words.

These work inside each row with array functions, so a description is never
shuffled and the cost is linear in the text held by each partition. The one
Python function here is for SQL statements, which may hand it any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from heapq import nsmallest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import keywords, tokenize_alpha, tokenize_words


def description_tokens(rows: DataFrame, alpha_only: bool = False) -> DataFrame:
    """``row_no, tokens``: lower-cased words of each description."""
    tokens = tokenize_alpha("description") if alpha_only else tokenize_words("description")
    return rows.select("row_no", tokens.alias("tokens"))


def description_keywords(rows: DataFrame, stopwords: Iterable[str], min_len: int = 4) -> DataFrame:
    """``row_no, keywords``: words of ``min_len`` or more, stopwords removed."""
    return rows.select("row_no", keywords("description", stopwords, min_len).alias("keywords"))


def top_in_array(df: DataFrame, words: str, out: str, k: int = 3) -> DataFrame:
    """Add ``out``: the ``k`` most frequent entries of array column ``words``,
    ties going to the entry seen first.

    Entries are tagged with their position and sorted, so equal entries sit
    together with their first occurrence leading; each run's length is its
    count. Every intermediate array is its own column, so the lambdas read it
    instead of recomputing it per element: O(n log n) per row overall.
    """
    keep = [c for c in df.columns if c != words]
    tagged = df.select(
        *keep,
        F.array_sort(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i")))).alias(
            "_tagged"
        ),
    ).withColumn("_n", F.size("_tagged"))
    tagged_col, n = F.col("_tagged"), F.col("_n")
    starts = tagged.withColumn(
        "_starts",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda j: (n > 0)
            & (
                (j == 1)
                | (
                    F.try_element_at(tagged_col, j)["w"]
                    != F.try_element_at(tagged_col, F.greatest(j - 1, F.lit(1)))["w"]
                )
            ),
        ),
    )
    starts_col = F.col("_starts")
    scored = starts.withColumn(
        "_scored",
        F.transform(
            starts_col,
            lambda b, j: F.struct(
                (b - F.coalesce(F.try_element_at(starts_col, j + 2), n + 1)).alias("neg_count"),
                F.element_at(tagged_col, b)["i"].alias("first"),
                F.element_at(tagged_col, b)["w"].alias("term"),
            ),
        ),
    )
    top = F.slice(F.transform(F.array_sort("_scored"), lambda x: x["term"]), 1, k)
    return scored.select(*keep, F.coalesce(top, F.array().cast("array<string>")).alias(out))


def listing_top_words(rows: DataFrame, stopwords: Iterable[str], k: int = 3) -> DataFrame:
    """``row_no, top_words``: each description's ``k`` most frequent keywords."""
    kws = rows.select("row_no", keywords("description", stopwords).alias("_kws"))
    return top_in_array(kws, "_kws", "top_words", k)


def top_words_function(stopwords: Iterable[str], k: int = 3, min_len: int = 4):
    """A function for SQL: the ``k`` most frequent keywords of a text, ties by word.

    It works on Arrow batches and gives an empty array for a missing text.
    """
    stop = frozenset(stopwords)
    word = re.compile(rf"\w{{{min_len},}}")

    def top_words(texts: pd.Series) -> pd.Series:
        counts = (Counter(word.findall(text.lower())) if text else Counter() for text in texts)
        kept = ([(-n, found) for found, n in count.items() if found not in stop] for count in counts)
        return pd.Series([[found for _, found in nsmallest(k, pairs)] for pairs in kept], index=texts.index)

    return F.pandas_udf(top_words, "array<string>")
