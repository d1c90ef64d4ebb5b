"""Small tables of odd rows shared by the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, blank and very long texts, repeated rows, characters outside ASCII."""
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [
        (1, passage, "en", "a", None), (2, passage + " tail", "en", "a", None), (3, passage, "en", None, None),
        (4, None, None, None, None), (5, "", "en", "b", 0), (6, " \t\n", "en", "b", 3),
        (7, "Ärger MIT \U0001F600 Größe", "de", "c", None), (8, "x", None, "c", 1),
        (9, "long text " * 60_000, "en", "a", None), (10, "long  text\n" * 60_000, "en", "a", None),
        (11, "same", "en", "a", 4), (11, "same", "en", "a", 4), (None, "no id", "en", "a", 5)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
