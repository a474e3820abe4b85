"""Small made-up documents for the text operators."""

from __future__ import annotations

import random

import pytest
from samples import words

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, texts and sources, empty and one very long text, repeated rows, and columns named like results."""
    rng = random.Random(1)
    long_text = words(rng, 30_000)
    rows = [(1, "", "en", "a", "x", "y"), (2, None, None, None, None, None), (3, long_text, "en", "a", "x", "y"),
            (4, " \n\t ", "en", "b", "x", "y"), (None, words(rng, 80), "en", "b", "x", "y"), (6, "1234 !!", None, "b", "x", "y")]
    rows += [(7, words(rng, 60), "de", "a", "x", "y")] * 3
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
