"""The words that set a market segment apart: frequent there, rare elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.segments import SEGMENT_KEYS, attach, segment_keys
from lotwise.operators.topk import top_k
from lotwise.plans.market import SEGMENT_TERM_COUNTS_SQL, segment_term_counts_at
from lotwise.session import new_output_folder

SEGMENT_DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({SEGMENT_TERM_COUNTS_SQL}),
s AS (SELECT DISTINCT city, year, fascia FROM c),
d AS (SELECT term, count(*) AS d FROM c GROUP BY term),
r AS (SELECT c.*, row_number() OVER (PARTITION BY city, year, fascia
             ORDER BY round(n * ln((SELECT count(*) FROM s) / d), 6) DESC, term) AS rk
      FROM c JOIN d USING (term) WHERE d < (SELECT count(*) FROM s)),
t AS (SELECT city, year, fascia, list(term ORDER BY rk) AS top_words FROM r WHERE rk <= 3 GROUP BY city, year, fascia)
SELECT s.city, s.year, s.fascia, coalesce(t.top_words, []) AS top_words FROM s LEFT JOIN t
ON s.city IS NOT DISTINCT FROM t.city AND s.year IS NOT DISTINCT FROM t.year AND s.fascia = t.fascia
"""


def segment_distinctive_words(term_counts: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` words per segment by count times ln(segments / segments with the word).

    ``term_counts`` is read several times, so pass a table. Words that every
    segment has say nothing about one and are left out.
    """
    segments = segment_keys(term_counts)
    total = segments.count()
    spread = term_counts.groupBy("term").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") < total)
    score = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("d")), 6)
    scored = term_counts.join(spread, "term").withColumn("score", score)
    top = top_k(scored, SEGMENT_KEYS, "term", "score", k=k, out="top_words", keep_score=False)
    none = F.array().cast("array<string>")
    return attach(segments, top).withColumn("top_words", F.coalesce("top_words", none))


def segment_distinctive_words_at(spark: SparkSession, folder: str) -> DataFrame:
    path = new_output_folder(spark, "segment-terms")
    segment_term_counts_at(spark, folder).write.parquet(path)
    return segment_distinctive_words(spark.read.parquet(path))
