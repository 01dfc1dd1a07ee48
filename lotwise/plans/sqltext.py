"""SQL fragments shared by the DuckDB statements that restate the queries.

Each query module keeps, next to its Spark code, a DuckDB statement that
states the same result; the tests run both and compare. These helpers spell
the shared rules (stripping, exact rounding) once.
"""

from __future__ import annotations

from lotwise.functions.text import WHITESPACE_CHARS

_WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS)


def strip(expr: str) -> str:
    """White space removed from both ends, as ``strip_ws`` does."""
    return f"trim({expr}, {_WS_SQL})"


def nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def exact_units(sum_expr: str) -> str:
    """Exact sum in millionths as HUGEINT."""
    return f"(({sum_expr})::DECIMAL(38,6) * 1000000)::HUGEINT"


def half_up_mean(units: str, n: str, scale: int = 2) -> str:
    """Mean of values given as an exact sum in millionths, rounded half up."""
    m = 10**6
    f = 10**scale
    return (
        f"CASE WHEN ({n}) > 0 THEN sign({units}) * "
        f"((abs({units}) * {2 * f} + ({n}) * {m}) // (2 * ({n}) * {m})) / {float(f)} END"
    )


def half_even_mean(units: str, n: str, scale: int = 2) -> str:
    """Mean of values given as an exact sum in millionths, rounded half to even."""
    m = 10**6
    f = 10**scale
    num = f"(abs({units}) * {f})"
    den = f"(({n}) * {m})"
    q = f"({num} // {den})"
    r2 = f"(2 * ({num} - {q} * {den}))"
    bump = f"(CASE WHEN {r2} > {den} THEN 1 WHEN {r2} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END)"
    return f"CASE WHEN ({n}) > 0 THEN sign({units}) * ({q} + {bump}) / {float(f)} END"
