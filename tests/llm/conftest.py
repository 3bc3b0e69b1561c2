"""Documents that every text operator has to cope with."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

PROSE = "the river ran past the old mill and on to the sea where boats lay waiting for the tide to turn again in the evening light"


@pytest.fixture(scope="session")
def odd(spark):
    """Made up: nulls, blanks, repeated rows, a very long text, and columns named like the operators' own."""
    rows = [(1, None, "en", None, 5), (2, "", None, "x", None), (3, " \n\t\n ", "en", "x", 1), (4, PROSE, "en", "x", 1), (4, PROSE, "en", "x", 1),
            (5, "\n".join([PROSE] * 400), "de", "x", 1), (6, "w" * 50_000, "en", "x", 1), (7, "é 😀 ▁ ü", "fr", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, n_words long")


@pytest.fixture(scope="session")
def data_dir():
    """The largest tables, which have enough labels to learn from."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
