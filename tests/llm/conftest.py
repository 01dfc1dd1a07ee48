"""Documents that the tests build: odd rows, copies and made-up secrets."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, content string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, repeated rows and ids, a long text, clashing names."""
    prose = " ".join(f"word{i} goes on." for i in range(60))
    rows = [
        (1, prose, "en", "a", 10, "x", "y"),
        (1, prose, "en", "a", 10, "x", "y"),
        (2, None, None, None, None, None, None),
        (3, "", "en", "a", 0, None, None),
        (None, "no id here", "en", None, 10, None, None),
        (4, "ab" * 50_000, "en", "a", 100_000, None, None),
        (5, " \n\t ", "de", "b", 4, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
