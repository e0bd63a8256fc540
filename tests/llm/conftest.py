"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu na ne ni no nu ra re ri ro ru".split()


def prose(seed: int, words: int) -> str:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and blank texts, symbols alone, repeated
    rows, ties, one very long text, and columns with clashing names."""
    rows = [
        (1, None, "en", "a", 0), (2, "", "en", "a", 1), (3, "  \n\t ", None, None, 2), (4, "*** !!! ***", "en", "b", 3),
        (5, prose(5, 60), "en", "a", 4), (5, prose(5, 60), "en", "a", 4), (None, prose(6, 40), None, None, None),
        (7, prose(7, 30_000), "de", "b", 6), (8, "one", "en", "b", 7), (9, "one", "de", None, 8), (10, "naïve Ünïcode 漢字 текст", "fr", "c", 9),
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, taken int").selectExpr(
        "*", "taken as score", "taken as size", "'x' as words", "'y' as id", "'z' as label", "0 as class_id", "1 as toxicity")
