"""Small documents for the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, row string, score string, key string, slot string, spans string, part string, features string"


def table(spark, rows):
    """Documents from (doc_id, text), with columns named like the operators' own ones."""
    return spark.createDataFrame([(i, text, *["x"] * 7) for i, text in rows], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Repeatable made-up text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture
def odd_rows():
    """Null, empty and blank texts, a null id, a repeated row and a long text."""
    return [(1, None), (2, ""), (3, " \n\t"), (None, "one two three"), (4, "same text"), (4, "same text"), (5, prose(1, 30_000))]


@pytest.fixture
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
