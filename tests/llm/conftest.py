"""A few made-up documents with awkward rows for every operator."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sketch string, size string, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, repeated rows, and columns whose names the operators use too."""
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, "one two three four five six seven", "en", "a"), (1, "one two three four five six seven", "en", "a"),
            (2, None, None, None), (3, "", "en", "b"), (None, "one two three four five six seven", None, "a"),
            (None, None, None, None), (4, long, "en", None), (5, long + " end", "en", "c"), (6, "\n \t\n", "fr", "b"),
            (7, "été déjà vu", "fr", "b"), (8, "x" * 50_000, "en", "c")]
    return spark.createDataFrame([(*r, None, "s", None, "l") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
