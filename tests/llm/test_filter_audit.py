"""The filter audit against a run of every order, and tries against sets."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tablewright.llm import text_tries
from tablewright.llm.filter_audit import FILTERS, document_failures, document_filter_audit, interactions
from tests.llm.conftest import prose

LABELS = "doc_id bigint, quality int, toxic int"


def fails(text: str, smaller: set[str]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, failed in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in smaller}.items() if failed)


def audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Each order run filter by filter over the rows (``id, text, lang``)."""
    failed = [(i, lang or "", fails(text or "", {t or "" for j, t, _ in rows if None not in (i, j) and j < i})) for i, text, lang in rows]
    out = {}
    for part in {p for _, p, _ in failed}:
        own, shapley = [(i, f) for i, p, f in failed if p == part], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                failing = sum(name in f for _, f in own)
                left = [x for x in left if x not in gone]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f == name for _, f in own),
                    sum(labels.get(i, (0, 0))[0] for i, _ in gone), sum(labels.get(i, (0, 0))[1] for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_a_run_of_the_filters(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(1, 150), prose(2, 150).upper(), prose(3, 20), prose(4, 30) + " #", " ".join([prose(5, 20)] * 9), "", None, "A$", prose(6, 120) + " %"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(200)]
    rng.shuffle(rows)
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 200, 3)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 as failed", "'x' as part", "0 as text_key")
    marked = spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marked.write.parquet(f"{tmp_path}/labels.parquet")
    found = document_filter_audit(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[3:]) for r in found} == audit(rows, labels)


def test_tries_hold_the_least_id_of_each_text(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "TRIE_CHARACTERS", 3_000)  # many tries in a range
    rng, shared = random.Random(5), "the same long beginning " * 40
    texts = ["", "a", "ab", "abc", "b", shared, *[shared + prose(i, 2) for i in range(60)], *[prose(i, 30) for i in range(60)], "é漢字", "é漢"]
    rows = [(rng.randrange(10**6), rng.choice(texts) if i % 3 else shared) for i in range(2_000)]
    least: dict[str, int] = {}
    for i, text in rows:
        least[text] = min(i, least.get(text, i))
    found = text_tries.first_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)).collect()
    assert sorted(r["id"] for r in found) == sorted(least.values())


def test_borders_tell_texts_with_a_shared_beginning_apart(spark):
    texts = spark.createDataFrame([("x" * 5_000 + prose(i, 3),) for i in range(500)], "text string")
    borders = text_tries.range_borders(texts, 8)
    assert len(borders) == 7 and all(5_000 < len(b) < 5_020 for b in borders)


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(5, 1, None), (5, 0, 1), (None, 1, 1)], LABELS)
    rows = document_failures(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count()
    repeated = sorted(r["doc_id"] for r in rows if r["failed"] & 16)
    assert repeated == [2, 9]  # an empty text after a null one, and "one" again; the same row twice repeats no smaller id
    assert {(r["doc_id"], r["good"], r["toxic"]) for r in rows if r["good"] or r["toxic"]} == {(5, True, True)}
    empty = odd_documents.limit(0)
    assert interactions(document_failures(empty, labels), FILTERS).count() == 0
