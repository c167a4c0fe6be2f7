"""Small document tables, made up for the tests, with every odd kind of row."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, n_words string"


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """Makes reproducible nonsense of a given number of words."""

    def make(seed: int, words: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Null, empty, repeated and very long texts, null keys, and columns named like results."""
    texts = [None, "", " ", "...", "one", prose(1, 40), prose(1, 40), prose(2, 30_000), "tab\tand\nline  two", "é 中文 \U0001f600"]
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)] + [(None, prose(3, 20), "en", None, None), (5, prose(1, 40), None, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
