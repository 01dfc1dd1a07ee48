"""Corpus preparation: from raw documents to token ids, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.byte_bpe import encode_and_decode, read_ranks
from lotwise.llm.decontamination import find_items
from lotwise.llm.line_chunks import cut_repeats, text_version
from lotwise.llm.near_duplicates import link_groups
from lotwise.llm.quality_bands import judge_quality
from lotwise.llm.texts import growing, saved
from lotwise.sources.tables import read_table

# Near-duplicates here share four fifths of their five-word shingles.
SHINGLE_WORDS = 5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the listed ids; rows that have no id stay."""
    listed = ids.where("doc_id is not null").distinct()
    return docs.join(growing(listed), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and the compression bands."""
    return _without(docs, judge_quality(docs).where("not kept").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has.

    A document that has no other text is dropped: all of it is in earlier ones.
    """
    cut = cut_repeats(docs).where("n_removed > 0 and doc_id is not null")
    texts = cut.groupBy(F.col("doc_id").alias("cut_id"), "version").agg(F.max("text").alias("cut_text"))
    # columns are named by their table, as the documents may have any others
    same = (docs["doc_id"] == texts["cut_id"]) & (text_version(docs["text"]) == texts["version"])
    new = texts["cut_text"]
    joined = docs.join(growing(texts), same, "left").where(new.isNull() | (new != ""))
    size = F.when(new.isNotNull(), F.length(new)).otherwise(docs["n_chars"])
    changed = {
        "text": F.coalesce(new, docs["text"]).alias("text"),
        "n_chars": size.cast(docs.schema["n_chars"].dataType).alias("n_chars"),
    }
    return joined.select(*(changed.get(name, docs[name]) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the least id, of each group of near copies."""
    return _without(docs, link_groups(docs, SHINGLE_WORDS).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the size of the text they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_and_decode(docs, ranks).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.length("decoded").alias("n_bytes")
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
