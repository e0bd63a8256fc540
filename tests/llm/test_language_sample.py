"""Which texts the languages are learned from."""

from __future__ import annotations

from tablewright.llm import languages
from tests.llm.conftest import prose


def test_long_and_much_copied_texts_are_learned_from(spark, monkeypatch):
    long = [prose(seed, 9_000) for seed in range(3)]
    copied = [prose(seed, 50) for seed in range(10, 13)]
    rows = [(t, "long") for t in long] + [(t, "copied") for t in copied] * 400 + [(prose(s, 20), "many") for s in range(100, 1100)]
    seen = {}
    monkeypatch.setattr(languages, "fit_language_field", seen.update)
    languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"), 100)
    assert sorted(seen["copied"]) == sorted(copied)
    assert len(seen["long"]) == 3 and all(len(t.split()) == languages.MOST_FITTED_WORDS for t in seen["long"])
    assert all(any(f" {run} " in f" {t} " for t in long) for run in seen["long"])
    assert 50 < len(seen["many"]) < 150
