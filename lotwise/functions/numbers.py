"""Parsing of scraped number text, exact rounded means and number layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import strip_ws

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits and an optional fraction; no exponent, no NaN.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Sums are kept as exact decimals with this many fraction digits, so a mean
# does not depend on the order in which partitions are combined.
EXACT = "decimal(38,6)"
# A double from here on has no cents left, so sums that hold such values are
# plain doubles; below it an exact sum has room for 10^17 values.
EXACT_BELOW = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_int(c: Column | str, strip: bool = True) -> Column:
    """INT from text that is an optional sign and digits within INT range.

    Anything else (``2019.0``, ``abc``, empty, overflow) gives null.
    """
    s = strip_ws(c) if strip else _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_decimal(c: Column | str, strip: bool = True) -> Column:
    """DOUBLE from text that is a plain decimal number, else null."""
    s = strip_ws(c) if strip else _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def clean_double(c: Column | str) -> Column:
    """The value, with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact(c: Column | str) -> Column:
    """A number below ``EXACT_BELOW`` as an exact decimal, else null."""
    return F.when(F.abs(_col(c)) < EXACT_BELOW, _col(c).try_cast(EXACT))


def price_sum(c: Column | str) -> Column:
    """Aggregate for :func:`price_mean`: the exact sum (null if some value is
    too large for one) and the plain sum."""
    fits = F.max(F.abs(_col(c))) < EXACT_BELOW
    return F.struct(F.when(fits, F.sum(exact(c))).alias("exact"), F.sum(_col(c)).alias("plain"))


def price_mean(total: Column, count: Column) -> Column:
    """Mean from a :func:`price_sum`, rounded half up to two decimals."""
    return F.coalesce(rounded_mean(total["exact"], count), F.when(count > 0, total["plain"] / count))


def _div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero, exact on decimals."""
    return F.call_function("div", a, b)


def rounded_mean(total: Column, count: Column, scale: int = 2, half_even: bool = False) -> Column:
    """Exact ``total / count`` rounded to ``scale`` decimals, as a double.

    ``total`` is an exact sum (integral or decimal) and ``count`` the number of
    summed values. The quotient is rounded with integer arithmetic, half away
    from zero or half to even, so no intermediate binary or decimal rounding
    can move a value that sits on or near a half. Null when ``count`` is 0.
    """
    t = total.cast(EXACT)
    n = count.cast("long")
    scaled = F.abs(t) * F.lit(10**scale)
    if half_even:
        q_floor = _div(scaled, n)
        rem2 = (scaled - q_floor * n) * 2
        bump = F.when(rem2 > n, 1).when((rem2 == n) & (q_floor % 2 == 1), 1).otherwise(0)
        q = q_floor + bump
    else:
        q = _div(scaled * 2 + n, n * 2)
    value = F.signum(t) * q / F.lit(float(10**scale))
    return F.when(n > 0, value.cast("double"))


def floor_mean(total: Column, count: Column) -> Column:
    """``floor`` of the mean from a :func:`price_sum`, as text."""
    t = total["exact"].cast(EXACT)
    n = count.cast("long")
    q = _div(t, n)
    adjust = F.when((t < 0) & (q * n != t), 1).otherwise(0)
    large = F.floor(total["plain"] / n).try_cast("decimal(38,0)").cast("string")
    return F.when(n > 0, F.coalesce((q - adjust).cast("string"), large))


def fixed2(c: Column | str) -> Column:
    """Text with exactly two decimals, rounded half up, no grouping."""
    return F.format_string("%.2f", _col(c))


def shortest_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double.

    It has at least one fraction digit and no exponent: ``2500.0``,
    ``31.25``, ``0.00000000001``.
    """
    text = _col(c).cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0?$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    expanded = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power > 0, large).otherwise(small))
    return F.when(text.contains("E"), expanded).otherwise(text)
