"""The similarity join against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablewright.llm import similar_documents as join
from tests.llm.conftest import prose


def shingle_set(text: str) -> frozenset:
    words = re.findall(r"\w+", text.lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: dict[int, str]) -> tuple[dict[int, int], dict[int, int]]:
    """Links and class (the smallest connected id) of each document."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    near = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    classes = {i: i for i in sets}
    for _ in sets:
        classes = {i: min([classes[i], *(classes[j] for j in near[i])]) for i in sets}
    return {i: len(n) for i, n in near.items()}, classes


def corpus() -> dict[int, str]:
    rng, texts = random.Random(1), {}
    for group in range(30):
        words = prose(group, rng.randint(40, 300)).split()
        for _ in range(rng.randint(1, 9)):
            own = words.copy()
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                own[rng.randrange(len(own))] = prose(rng.randrange(10**9), 1)
            texts[len(texts)] = " ".join(own)
    return texts


def compare(spark, texts: dict[int, str]) -> None:
    rows = join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    links, classes = brute_force(texts)
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["links"] for r in rows} == links
    assert {r["doc_id"]: r["class_id"] for r in rows} == classes


def test_links_and_classes_equal_brute_force(spark):
    compare(spark, corpus())


def test_large_groups_split_into_leaves_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(join, "LEAF_SETS", 6)
    monkeypatch.setattr(join, "MOST_BLOCKS", 2)
    monkeypatch.setattr(join, "SPLITS", 2)
    words = prose(1, 200).split()
    texts = {i: " ".join(words[:i * 3] + ["changed"] + words[i * 3 + 1:]) for i in range(40)}
    compare(spark, texts)


def test_leaves_of_many_shingles_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(join, "LEAF_SHINGLES", 500)
    compare(spark, corpus())


def test_near_copies_of_one_leaf_take_rows_in_proportion(spark):
    def leaf_rows(copies: int) -> int:
        words = prose(1, 150).split()
        texts = [" ".join(words[:i % 150] + [f"changed{i}"] + words[i % 150 + 1:]) for i in range(copies)]
        written = []

        class Kept(join.Scratch):
            def write(self, df, name):
                out = super().write(df, name)
                if name == "leaves":
                    written.append(out.count())
                return out

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(join, "Scratch", Kept)
            join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
        return written[0]

    assert leaf_rows(1800) < 3.3 * leaf_rows(600)


def test_runs_grow_with_recall():
    assert join.runs_for(0.5) < join.runs_for(0.99) < join.runs_for(0.9999)


def test_odd_rows(spark, odd_documents):
    rows = join.similar_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    links = {(r["doc_id"], r["class_id"]): r["links"] for r in rows}
    assert links[(1, 1)] == links[(2, 2)] == links[(3, 3)] == links[(4, 4)] == 0  # blank texts match nothing
    assert links[(5, 5)] == 1 and links[(8, 8)] == links[(9, 8)] == 1
    assert links[(None, None)] == 0
    assert join.similar_documents(odd_documents.limit(0)).count() == 0


def test_runs_reach_the_recall_with_shared_samples():
    # Pairs at the threshold share each of the samples by chance, once for all runs.
    shared = np.random.default_rng(3).binomial(join.SAMPLED, join.SIMILARITY, 200_000) / join.SAMPLED
    missed = (1 - join.meeting_probability(shared, join.SPLITS)) ** join.runs_for(join.RECALL)
    assert 1 - missed.mean() > join.RECALL - 0.001
