"""Column expressions for names and free advert text.

Everything here returns a Spark ``Column`` built from JVM-side functions, so
the work stays inside whole-stage code generation and never crosses into
Python workers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of names and numbers: every code point
# that Python's str.isspace() accepts (ASCII controls \t..\r, the
# information separators U+001C..U+001F, space, U+0085, no-break space, the
# U+2000 spaces, line and paragraph separators, ideographic space, ...).
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A word is a maximal run of Unicode letters, digits and underscore.
WORD_CHARS = r"[\p{L}\p{N}_]"
WORD_PATTERN = WORD_CHARS + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    ``trim`` with a character set only looks at the two ends of the text,
    so long descriptions cost no more than short names.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_quotes(c: Column | str) -> Column:
    """Strip surrounding white space, then every leading and trailing ``"``."""
    return F.btrim(strip_ws(c), F.lit('"'))


def tokenize_words(c: Column | str) -> Column:
    """Lower-case the text and return its words in order, repeats kept.

    Null text gives null; text without words gives an empty array.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def alpha_word_pattern(min_len: int = 1) -> str:
    """Pattern of whole words made only of the letters a to z.

    A run of word characters that holds a digit, ``_`` or any other letter
    is dropped whole rather than split, which the look-arounds enforce.
    """
    return f"(?<!{WORD_CHARS})[a-z]{{{min_len},}}(?!{WORD_CHARS})"


def tokenize_alpha(c: Column | str) -> Column:
    """Lower-cased words that consist only of a-z, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(alpha_word_pattern()), 0)


def long_word_pattern(min_len: int, alpha_only: bool = False) -> str:
    """Pattern of whole words of at least ``min_len`` code points."""
    if alpha_only:
        return alpha_word_pattern(min_len)
    return f"{WORD_CHARS}{{{min_len},}}"


def keep_keywords(tokens: Column, stopwords: Iterable[str], min_len: int = 4) -> Column:
    """Keep tokens of at least ``min_len`` characters that are not stopwords.

    Order and repeats are preserved (unlike ``array_except``).
    """
    stop = sorted(set(stopwords))
    return F.filter(tokens, lambda w: (F.length(w) >= min_len) & ~w.isin(stop))


def long_words(text: Column | str, min_len: int = 4, alpha_only: bool = False) -> Column:
    """Lower-cased words of at least ``min_len`` code points, in order."""
    return F.regexp_extract_all(
        F.lower(_col(text)), F.lit(long_word_pattern(min_len, alpha_only)), 0
    )


def not_stopword(word: Column | str, stopwords: Iterable[str]) -> Column:
    """A set test against the stopwords; compiled into the stage's code."""
    return ~_col(word).isin(sorted(set(stopwords)))


def keywords(
    text: Column | str,
    stopwords: Iterable[str],
    min_len: int = 4,
    alpha_only: bool = False,
) -> Column:
    """Lower-cased keywords of a text: long enough, not a stopword, in order.

    The length rule is folded into the extraction pattern so that short words
    never materialise; only the stopword test runs per word.
    """
    words = F.regexp_extract_all(
        F.lower(_col(text)), F.lit(long_word_pattern(min_len, alpha_only)), 0
    )
    stop = sorted(set(stopwords))
    if not stop:
        return words
    return F.filter(words, lambda w: ~w.isin(stop))


def phrases(text: Column | str) -> Column:
    """Comma-separated phrases: lower-cased, stripped, empty pieces dropped."""
    pieces = F.split(F.lower(_col(text)), ",", -1)
    return F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != "")
