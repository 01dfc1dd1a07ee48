"""Job 2 over the ``market_rows`` table: market segments and their words.

Each ``*_at(spark, folder)`` function reads the tables in ``folder`` and
returns the result DataFrame; the ``*_SQL`` constants state the same result
in DuckDB SQL over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.bands import price_band
from lotwise.operators import descriptions, segments
from lotwise.operators.approx import approx_models_per_segment
from lotwise.plans import layouts
from lotwise.plans.reports import MR, RDD, SQL, Profile, market_segment_report
from lotwise.plans.sqltext import half_even_mean, half_up_mean, strip
from lotwise.sources.tables import STOP_SQL, read_table, word_list


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_rows")


def report_at(spark: SparkSession, folder: str, profile: Profile = SQL) -> DataFrame:
    stop = word_list(spark, folder, profile.stop_list)
    return market_segment_report(_rows(spark, folder), stop, profile)


def market_segment_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return report_at(spark, folder, SQL)


def market_segment_report_rdd_at(spark: SparkSession, folder: str) -> DataFrame:
    return report_at(spark, folder, RDD)


def market_segment_report_mr_at(spark: SparkSession, folder: str) -> DataFrame:
    return report_at(spark, folder, MR)


def market_report_csv_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.market_report_csv_lines(report_at(spark, folder, RDD))


def market_report_padded_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.market_report_padded_lines(report_at(spark, folder, MR))


def listing_price_band_at(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select("row_no", "price", price_band("price").alias("fascia"))


def description_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    return descriptions.description_tokens(_rows(spark, folder))


def description_alpha_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    return descriptions.description_tokens(_rows(spark, folder), alpha_only=True)


def description_keywords_at(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, STOP_SQL)
    return descriptions.description_keywords(_rows(spark, folder), stop)


def listing_top_words_at(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, STOP_SQL)
    return descriptions.listing_top_words(_rows(spark, folder), stop)


def segment_term_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, STOP_SQL)
    return segments.segment_term_counts(segments.segment_rows(_rows(spark, folder)), stop)


def segment_top_words_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top three keywords with counts; segments without keywords included."""
    stop = word_list(spark, folder, STOP_SQL)
    seg = segments.segment_rows(_rows(spark, folder))
    top = segments.segment_top_words(segments.segment_term_counts(seg, stop))
    return _all_segments(seg, top, "top_words", "array<struct<term:string,n:bigint>>")


def segment_top_words_first_seen_at(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(spark, folder, STOP_SQL)
    seg = segments.segment_rows(_rows(spark, folder), extra=("description", "row_no"))
    top = segments.segment_top_words_first_seen(seg, stop)
    return _all_segments(seg, top, "top_words", "array<struct<term:string,n:bigint>>")


def segment_top_phrases_at(spark: SparkSession, folder: str) -> DataFrame:
    seg = segments.segment_rows(_rows(spark, folder), extra=("description",))
    top = segments.segment_top_phrases(seg)
    return _all_segments(seg, top, "top_phrases", "array<string>")


def _all_segments(seg: DataFrame, top: DataFrame, col: str, type_: str) -> DataFrame:
    joined = segments.attach(segments.segment_keys(seg), top)
    return joined.select(
        *segments.SEGMENT_KEYS, F.coalesce(F.col(col), F.array().cast(type_)).alias(col)
    )


def segment_descriptions_at(spark: SparkSession, folder: str) -> DataFrame:
    seg = segments.segment_rows(_rows(spark, folder), extra=("description", "row_no"))
    return segments.segment_descriptions(seg)


def city_band_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    seg = segments.segment_rows(_rows(spark, folder), extra=())
    return segments.city_band_counts(seg)


# ---------------------------------------------------------------- DuckDB SQL

_WORD = r"[\p{L}\p{N}_]+"


def _band(labels=("alta", "media", "bassa")) -> str:
    a, m, b = labels
    return f"CASE WHEN price > 50000 THEN '{a}' WHEN price >= 20000 THEN '{m}' ELSE '{b}' END"


def _seg(labels=("alta", "media", "bassa"), extra_filter: str = "") -> str:
    return f"""
    SELECT {strip('city')} AS city, year, {_band(labels)} AS fascia,
           {strip('model_name')} AS model_name, daysonmarket, description, row_no
    FROM market_rows WHERE price IS NOT NULL AND NOT isnan(price) {extra_filter}
    """


def _terms(stop_list: str, alpha: bool = False) -> str:
    alpha_rule = "AND regexp_full_match(term, '[a-z]+')" if alpha else ""
    return f"""
    SELECT city, year, fascia, term, count(*)::BIGINT AS n FROM (
      SELECT city, year, fascia, unnest(regexp_extract_all(lower(description), '{_WORD}')) AS term
      FROM seg)
    WHERE length(term) >= 4 {alpha_rule}
      AND term NOT IN (SELECT word FROM word_lists WHERE list_name = '{stop_list}')
    GROUP BY city, year, fascia, term
    """


def _report_sql(
    labels=("alta", "media", "bassa"),
    stop_list="stop_sql",
    alpha=False,
    days="ignore",
    half_even=False,
    pad=False,
) -> str:
    extra = "AND daysonmarket IS NOT NULL" if days == "drop" else ""
    d = "coalesce(daysonmarket, 0)" if days == "zero" else "daysonmarket"
    units = f"(sum({d})::HUGEINT * 1000000)"
    n = f"count({d})"
    mean = half_even_mean(units, n) if half_even else half_up_mean(units, n)
    words = "coalesce(t.top3, '')"
    if pad:
        words = (
            "array_to_string(list_concat(coalesce(t.top_list, []::VARCHAR[]), "
            "['n/a','n/a','n/a'])[1:3], ',')"
        )
    return f"""
    WITH seg AS ({_seg(labels, extra)}),
    stats AS (
      SELECT city, year, fascia, count(DISTINCT model_name)::BIGINT AS num_modelli,
             count(*)::BIGINT AS num_auto, {mean} AS avg_daysonmarket
      FROM seg GROUP BY city, year, fascia),
    terms AS ({_terms(stop_list, alpha)}),
    ranked AS (
      SELECT *, row_number() OVER (PARTITION BY city, year, fascia ORDER BY n DESC, term) AS rk
      FROM terms),
    t AS (
      SELECT city, year, fascia, string_agg(term, ',' ORDER BY rk) AS top3,
             list(term ORDER BY rk) AS top_list
      FROM ranked WHERE rk <= 3 GROUP BY city, year, fascia)
    SELECT s.city, s.year, s.fascia, s.num_modelli, s.num_auto, s.avg_daysonmarket,
           {words} AS top3_str
    FROM stats s LEFT JOIN t ON s.city IS NOT DISTINCT FROM t.city
      AND s.year IS NOT DISTINCT FROM t.year AND s.fascia = t.fascia
    """


MARKET_SEGMENT_REPORT_SQL = _report_sql()
MARKET_SEGMENT_REPORT_RDD_SQL = _report_sql(alpha=True, days="drop", half_even=True)
MARKET_SEGMENT_REPORT_MR_SQL = _report_sql(
    labels=("Alta", "Media", "Bassa"), stop_list="stop_mr", days="zero", half_even=True, pad=True
)

MARKET_REPORT_CSV_LINES_SQL = f"""
SELECT concat_ws(',', coalesce(city, 'None'), coalesce(year::VARCHAR, 'None'), fascia,
                 num_modelli::VARCHAR, num_auto::VARCHAR, printf('%.2f', avg_daysonmarket),
                 top3_str) AS line
FROM ({MARKET_SEGMENT_REPORT_RDD_SQL})
"""

MARKET_REPORT_PADDED_LINES_SQL = f"""
SELECT concat_ws(',', coalesce(city, 'None'), coalesce(year::VARCHAR, 'None'), fascia,
                 num_modelli::VARCHAR, num_auto::VARCHAR,
                 CASE WHEN avg_daysonmarket = trunc(avg_daysonmarket)
                      THEN printf('%.1f', avg_daysonmarket) ELSE avg_daysonmarket::VARCHAR END,
                 top3_str) AS line
FROM ({MARKET_SEGMENT_REPORT_MR_SQL})
"""

LISTING_PRICE_BAND_SQL = """
SELECT row_no, price,
       CASE WHEN price IS NULL OR isnan(price) THEN NULL WHEN price > 50000 THEN 'alta'
            WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS fascia
FROM market_rows
"""

DESCRIPTION_TOKENS_SQL = f"""
SELECT row_no, regexp_extract_all(lower(description), '{_WORD}') AS tokens FROM market_rows
"""

DESCRIPTION_ALPHA_TOKENS_SQL = f"""
SELECT row_no, list_filter(regexp_extract_all(lower(description), '{_WORD}'),
                           lambda w: regexp_full_match(w, '[a-z]+')) AS tokens
FROM market_rows
"""

DESCRIPTION_KEYWORDS_SQL = f"""
WITH stop AS (SELECT list(word) AS words FROM word_lists WHERE list_name = 'stop_sql')
SELECT row_no, list_filter(regexp_extract_all(lower(description), '{_WORD}'),
                           lambda w: length(w) >= 4 AND NOT list_contains(stop.words, w)) AS keywords
FROM market_rows, stop
"""

SEGMENT_TERM_COUNTS_SQL = f"""
WITH seg AS ({_seg()})
{_terms('stop_sql')}
"""

CITY_BAND_COUNTS_SQL = f"""
WITH seg AS ({_seg()})
SELECT city, count(*) FILTER (WHERE fascia = 'bassa')::BIGINT AS bassa,
       count(*) FILTER (WHERE fascia = 'media')::BIGINT AS media,
       count(*) FILTER (WHERE fascia = 'alta')::BIGINT AS alta, count(*)::BIGINT AS total
FROM seg GROUP BY city
"""

SEGMENT_DESCRIPTIONS_SQL = f"""
WITH seg AS ({_seg()})
SELECT city, year, fascia,
       coalesce(string_agg(description, ' ' ORDER BY row_no) FILTER (WHERE description IS NOT NULL),
                '') AS descriptions
FROM seg GROUP BY city, year, fascia
"""

SEGMENT_TOP_WORDS_SQL = f"""
WITH seg AS ({_seg()}),
terms AS ({_terms('stop_sql')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city, year, fascia ORDER BY n DESC, term) AS rk
           FROM terms),
t AS (SELECT city, year, fascia, list({{'term': term, 'n': n}} ORDER BY rk) AS top_words
      FROM ranked WHERE rk <= 3 GROUP BY city, year, fascia),
k AS (SELECT DISTINCT city, year, fascia FROM seg)
SELECT k.city, k.year, k.fascia, coalesce(t.top_words, []) AS top_words
FROM k LEFT JOIN t ON k.city IS NOT DISTINCT FROM t.city AND k.year IS NOT DISTINCT FROM t.year
  AND k.fascia = t.fascia
"""

SEGMENT_TOP_PHRASES_SQL = f"""
WITH seg AS ({_seg()}),
p AS (SELECT city, year, fascia, {strip('piece')} AS phrase
      FROM (SELECT city, year, fascia, unnest(string_split(lower(description), ',')) AS piece
            FROM seg)),
c AS (SELECT city, year, fascia, phrase, count(*) AS n FROM p WHERE phrase <> ''
      GROUP BY city, year, fascia, phrase),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year, fascia ORDER BY n DESC, phrase) AS rk
      FROM c),
t AS (SELECT city, year, fascia, list(phrase ORDER BY rk) AS top_phrases FROM r WHERE rk <= 3
      GROUP BY city, year, fascia),
k AS (SELECT DISTINCT city, year, fascia FROM seg)
SELECT k.city, k.year, k.fascia, coalesce(t.top_phrases, []) AS top_phrases
FROM k LEFT JOIN t ON k.city IS NOT DISTINCT FROM t.city AND k.year IS NOT DISTINCT FROM t.year
  AND k.fascia = t.fascia
"""


def approx_models_per_segment_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_models_per_segment(_rows(spark, folder))


def _positioned_keywords(keep: str = "") -> str:
    """Each kept row's keywords with their position among its long words."""
    return f"""
    SELECT * FROM (
      SELECT city, year, fascia, row_no, unnest(ws) AS term, unnest(generate_series(1, len(ws))) AS pos
      FROM (SELECT *, regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}_]{{4,}}') AS ws
            FROM seg {keep}))
    WHERE term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_sql')
    """


SEGMENT_TOP_WORDS_FIRST_SEEN_SQL = f"""
WITH seg AS ({_seg()}),
c AS (SELECT city, year, fascia, term, count(*)::BIGINT AS n,
             min(row_no::HUGEINT * 10000000 + pos) AS first
      FROM ({_positioned_keywords()}) GROUP BY city, year, fascia, term),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year, fascia ORDER BY n DESC, first) AS rk
      FROM c),
t AS (SELECT city, year, fascia, list({{'term': term, 'n': n}} ORDER BY rk) AS top_words
      FROM r WHERE rk <= 3 GROUP BY city, year, fascia),
k AS (SELECT DISTINCT city, year, fascia FROM seg)
SELECT k.city, k.year, k.fascia, coalesce(t.top_words, []) AS top_words
FROM k LEFT JOIN t ON k.city IS NOT DISTINCT FROM t.city AND k.year IS NOT DISTINCT FROM t.year
  AND k.fascia = t.fascia
"""

LISTING_TOP_WORDS_SQL = """
WITH w AS (
  SELECT row_no, unnest(ws) AS term, unnest(generate_series(1, len(ws))) AS pos
  FROM (SELECT row_no, regexp_extract_all(lower(description), '[\\p{L}\\p{N}_]{4,}') AS ws
        FROM market_rows)),
c AS (SELECT row_no, term, count(*) AS n, min(pos) AS first FROM w
      WHERE term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_sql')
      GROUP BY row_no, term),
r AS (SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY n DESC, first) AS rk FROM c),
t AS (SELECT row_no, list(term ORDER BY rk) AS top_words FROM r WHERE rk <= 3 GROUP BY row_no)
SELECT m.row_no, coalesce(t.top_words, []::VARCHAR[]) AS top_words
FROM market_rows m LEFT JOIN t ON m.row_no = t.row_no
"""
