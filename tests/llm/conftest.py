"""Small tables for the corpus operators; all texts in these tests are made up."""

from __future__ import annotations

import os

import pytest

# Python workers import the library from the folder that the tests run in.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")]
)

DOCUMENTS = "doc_id long, text string, lang string, source string, family string, n long, band int"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts, or from (id, text) pairs; some extra columns have names that operators use."""

    def make(texts, lang="en"):
        pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        rows = [(i, text, lang, f"s{(i or 0) % 3}", "x", 1, 2) for i, text in pairs]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
