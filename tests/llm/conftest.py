"""Small made-up rows shared by the tests of the text operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, score double, `__note` string"


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows: nulls, empty, blank and long texts, a repeated row, extra columns."""
    rows = [
        (1, None, "en", 0.5, "x"),
        (2, "", "en", None, None),
        (3, " \n\t ", None, 0.1, "y"),
        (4, "one two", "en", 0.2, "z"),
        (5, "the quick brown fox jumps over the lazy dog " * 3000, "en", 0.3, "z"),
        (6, "a" * 60_000, "de", 0.3, "z"),
        (7, "the same words of a repeated row stand here", "en", 0.3, "z"),
        (7, "the same words of a repeated row stand here", "en", 0.3, "z"),
        (None, "a text without an id", "en", 0.3, "z"),
        (8, "naïve \U0001f600 字 \x1c café", "fr", 0.3, "z"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
