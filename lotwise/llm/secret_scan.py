"""Secrets in documents, found through a trigram inverted index.

Every rule's regular expression implies trigrams that a matching text must
hold. The index posts documents under those trigrams; intersecting the
postings leaves few candidates per rule, and only those are searched with the
expression itself. A rule without mandatory trigrams, such as a long run of
hexadecimal digits, searches every text. All steps are built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.texts import id_and_text
from lotwise.llm.trigram_queries import trigram_query
from lotwise.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one group."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
]
# Further formats that issuers publish for their keys.
MORE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("stripe", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("login", r"[a-z]{2,10}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
]
RULES = BASE_RULES + MORE_RULES


def post_trigrams(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row per trigram and document that holds it.

    Only the trigrams that some rule asks for are posted.
    """
    vocabulary = F.array(*map(F.lit, trigrams))
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.filter(vocabulary, lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("doc_id", F.explode(held).alias("trigram")).distinct()


def intersect_postings(spark: SparkSession, postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Candidate rules per document: some alternative has all its trigrams."""
    terms = [
        (rule.kind, number, len(alternative), trigram)
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern) or [])
        for trigram in sorted(alternative)
    ]
    wanted = spark.createDataFrame(terms, "kind string, alternative int, needed int, trigram string")
    return (
        postings.join(F.broadcast(wanted), "trigram")  # a few terms for each rule
        .groupBy("doc_id", "kind", "alternative", "needed")
        .count()
        .where(F.col("count") == F.col("needed"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("candidates"))
    )


def match_spans(text: Column, rule: Rule) -> Column:
    """(start, end, kind) of the matches of one rule, in code points.

    Splitting by the expression gives the texts between the matches, so the
    lengths of both, added up in turn, are the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    span = "struct<start:int,end:int,part:int>"
    walked = F.aggregate(
        sizes,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + F.coalesce(s["size"], F.lit(0))).alias("at"),
            F.when(s["part"] < rule.least, done["spans"])
            .when(s["size"].isNull(), done["spans"])
            .otherwise(
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + s["gap"]).alias("start"),
                        (done["at"] + s["gap"] + s["size"]).alias("end"),
                        s["part"].alias("part"),
                    ),
                )
            )
            .alias("spans"),
        ),
    )
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Spans of every kind of secret: an array column per rule, named by kind.

    One row per input row. A missing text counts as empty. Rows that share an
    id, or have none, share their candidate rules, and each is searched in its
    own text, so the spans are right for every row.
    """
    rows = id_and_text(docs)
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    trigrams = sorted({t for rule in indexed for query in trigram_query(rule.pattern) for t in query})
    candidates = intersect_postings(docs.sparkSession, post_trigrams(rows, trigrams), indexed)
    candidates = candidates.withColumnRenamed("doc_id", "candidate_id")
    checked = rows.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    none = F.array().cast("array<struct<start:int,end:int,part:int>>")
    spans = [
        F.when(F.array_contains("candidates", rule.kind), match_spans(F.col("text"), rule)).otherwise(none)
        if rule in indexed
        else match_spans(F.col("text"), rule)
        for rule in rules
    ]
    return checked.select("doc_id", *(s.alias(rule.kind) for s, rule in zip(spans, rules)))


def span_text(rules: list[Rule]) -> Column:
    """``kind:start:end`` of all spans by start, then by the rules' order."""

    def tagged(order: int, kind: str) -> Column:
        def tag(span: Column) -> Column:
            text = F.concat_ws(":", F.lit(kind), span["start"], span["end"])
            return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), text.alias("text"))

        return F.transform(kind, tag)

    spans = F.concat(*(tagged(order, rule.kind) for order, rule in enumerate(rules)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")


def scan_secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.size(rule.kind).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(span_text(BASE_RULES), 256).alias("base_sha256"),
        span_text(RULES).alias("spans"),
    )
