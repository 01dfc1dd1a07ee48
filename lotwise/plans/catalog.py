"""Job 1 over the ``model_prices`` table: price statistics per make and model.

Each ``*_at(spark, folder)`` function reads the tables in ``folder`` and
returns the result DataFrame; the ``*_SQL`` constants state the same result
in DuckDB SQL over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.model_stats import (
    make_catalog,
    model_price_stats,
    model_stats_sorted,
    model_year_price_stats,
)
from lotwise.operators.approx import approx_price_quantiles
from lotwise.plans import layouts
from lotwise.plans.sqltext import exact_units, half_up_mean, nan_null, strip
from lotwise.sources.tables import read_table


def model_price_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_price_stats(read_table(spark, folder, "model_prices"))


def model_year_price_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_year_price_stats(read_table(spark, folder, "model_prices"))


def make_catalog_at(spark: SparkSession, folder: str) -> DataFrame:
    return make_catalog(read_table(spark, folder, "model_prices"))


def model_stats_sorted_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_stats_sorted(read_table(spark, folder, "model_prices"))


def model_stats_csv_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    prices = layouts.complete_prices(read_table(spark, folder, "model_prices"))
    return layouts.model_stats_csv_lines(layouts.line_stats(prices))


def model_stats_tab_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    prices = layouts.complete_prices(read_table(spark, folder, "model_prices"))
    return layouts.model_stats_tab_lines(layouts.line_stats(prices))


def model_stats_legacy_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    prices = layouts.complete_prices(read_table(spark, folder, "model_prices"), strip=False)
    return layouts.model_stats_legacy_lines(layouts.line_stats(prices))


_PRICES = f"""
    SELECT {strip('make_name')} AS make_name, {strip('model_name')} AS model_name,
           {nan_null('price')} AS price, year
    FROM model_prices
"""

_UNITS = exact_units("sum(price::DECIMAL(38,6))")

MODEL_PRICE_STATS_SQL = f"""
WITH p AS ({_PRICES})
SELECT make_name, model_name, count(*)::BIGINT AS car_count,
       min(price) AS min_price, max(price) AS max_price,
       {half_up_mean(_UNITS, 'count(price)')} AS avg_price,
       coalesce(list_sort(list_distinct(list(year))), []::INT[]) AS years_present
FROM p GROUP BY make_name, model_name
"""

MODEL_YEAR_PRICE_STATS_SQL = f"""
WITH p AS ({_PRICES})
SELECT make_name, model_name, year, count(*)::BIGINT AS car_count,
       min(price) AS min_price, max(price) AS max_price,
       {half_up_mean(_UNITS, 'count(price)')} AS avg_price
FROM p GROUP BY make_name, model_name, year
"""

MODEL_STATS_SORTED_SQL = f"""
WITH s AS ({MODEL_PRICE_STATS_SQL})
SELECT *, row_number() OVER (ORDER BY make_name ASC NULLS FIRST, model_name ASC NULLS FIRST)::BIGINT
       AS sort_rank
FROM s
"""

_LINE_UNITS = exact_units("sum(price::DECIMAL(38,6))")


def _line_source(stripped: bool) -> str:
    make = strip("make_name") if stripped else "make_name"
    model = strip("model_name") if stripped else "model_name"
    return f"""
    SELECT {make} AS make_name, {model} AS model_name, price, year FROM model_prices
    WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL
      AND price IS NOT NULL AND NOT isnan(price)
    """


def _line_stats(stripped: bool) -> str:
    return f"""
    SELECT make_name, model_name, count(*) AS n, min(price) AS lo, max(price) AS hi,
           {half_up_mean(_LINE_UNITS, 'count(*)')} AS mean,
           {_LINE_UNITS} AS units,
           list_sort(list_distinct(list(year))) AS years
    FROM ({_line_source(stripped)}) GROUP BY make_name, model_name
    """


def _short(x: str) -> str:
    """Shortest round-trip text of a double, at least one fraction digit."""
    return f"CASE WHEN {x} = trunc({x}) THEN printf('%.1f', {x}) ELSE {x}::VARCHAR END"


MODEL_STATS_CSV_LINES_SQL = f"""
SELECT concat_ws(',', make_name, model_name, n::VARCHAR, printf('%.2f', lo), printf('%.2f', hi),
                 printf('%.2f', mean), array_to_string(years, '|')) AS line
FROM ({_line_stats(True)})
"""

MODEL_STATS_TAB_LINES_SQL = f"""
SELECT concat_ws(chr(9), make_name, model_name, n::VARCHAR, {_short('lo')}, {_short('hi')},
                 printf('%.2f', mean), array_to_string(years, ',')) AS line
FROM ({_line_stats(True)})
"""

MODEL_STATS_LEGACY_LINES_SQL = f"""
SELECT make_name || chr(9) || concat_ws(',', model_name, n::VARCHAR, {_short('lo')}, {_short('hi')},
       (CASE WHEN units >= 0 THEN units // (n * 1000000)
             ELSE -((-units + n * 1000000 - 1) // (n * 1000000)) END)::VARCHAR,
       '[' || array_to_string(years, ', ') || ']') AS line
FROM ({_line_stats(False)})
"""


def approx_price_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(read_table(spark, folder, "model_prices"))


MAKE_CATALOG_SQL = f"""
WITH s AS ({MODEL_PRICE_STATS_SQL})
SELECT make_name,
       list({{'model_name': model_name, 'car_count': car_count, 'min_price': min_price,
              'max_price': max_price, 'avg_price': avg_price, 'years_present': years_present}}
            ORDER BY model_name ASC NULLS FIRST) AS models
FROM s GROUP BY make_name
"""
