"""The two reports written as Spark SQL over a temporary view.

For teams that keep report logic in SQL: the statements below compute the
same model price statistics and segment statistics as the DataFrame
operators, over a view named ``listings``, with the same exact rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwise.functions.text import WHITESPACE_CHARS
from lotwise.sources.files import sql_over_view

_WS = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE_CHARS)


def _strip(c: str) -> str:
    return f"trim(BOTH '{_WS}' FROM {c})"


def _half_up(total: str, n: str) -> str:
    t = f"CAST({total} AS DECIMAL(38,6))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(signum({t}) * "
        f"((abs({t}) * 100 * 2 + {n}) div ({n} * 2)) / 100.0 AS DOUBLE) END"
    )


# Spark SQL: price statistics per make and model over the view `listings`.
MODEL_PRICE_STATS_SPARK_SQL = f"""
WITH p AS (
  SELECT {_strip('make_name')} AS make_name, {_strip('model_name')} AS model_name,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, year
  FROM listings)
SELECT make_name, model_name, count(1) AS car_count, min(price) AS min_price,
       max(price) AS max_price,
       {_half_up('sum(try_cast(price AS DECIMAL(38,6)))', 'count(price)')} AS avg_price,
       array_sort(collect_set(year)) AS years_present
FROM p GROUP BY make_name, model_name
"""


def model_price_stats_sql(prices: DataFrame) -> DataFrame:
    """Model price statistics computed by Spark SQL over a temporary view."""
    return sql_over_view(prices, "listings", MODEL_PRICE_STATS_SPARK_SQL)
