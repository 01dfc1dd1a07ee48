"""Column-level building blocks: text, numbers and price bands."""

from lotwise.functions.bands import price_band
from lotwise.functions.numbers import (
    clean_double,
    exact,
    fixed2,
    floor_mean,
    parse_decimal,
    parse_int,
    rounded_mean,
    shortest_text,
)
from lotwise.functions.text import (
    keywords,
    phrases,
    strip_quotes,
    strip_ws,
    tokenize_alpha,
    tokenize_words,
)

__all__ = [
    "clean_double",
    "exact",
    "fixed2",
    "floor_mean",
    "keywords",
    "parse_decimal",
    "parse_int",
    "phrases",
    "price_band",
    "rounded_mean",
    "shortest_text",
    "strip_quotes",
    "strip_ws",
    "tokenize_alpha",
    "tokenize_words",
]
