"""Operators whose results can be stated exactly, on small rows."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import benchmark_leaks, fingerprints, source_mix, web_archive
from tablewright.llm.token_totals import TokenTotals, Vocabulary, count_tokens
from tablewright.operators.publish import Warehouse
from tablewright.session import new_run_dir
from tests.llm.conftest import prose


def test_benchmark_items_inside_long_documents(spark):
    items = {i: prose(100 + i, 8 + 3 * i) for i in range(20)}
    rng, docs, planted = random.Random(2), [], set()
    for d in range(60):
        words = prose(1000 + d, rng.choice([50, 500, 3000])).split()
        if d % 3 == 0:
            item, at = rng.randrange(20), rng.randrange(len(words))
            words[at:at] = items[item].upper().replace(" ", ", ").split(" ")
            planted.add((d, item))
        docs.append((d, " ".join(words)))
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                            spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted


def test_benchmark_search_on_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (None, prose(5, 20)), (5, prose(5, 60))], "item_id bigint, text string")
    found = benchmark_leaks.benchmark_leaks(odd_documents, items)
    assert sorted((r["doc_id"], r["item_id"] or 0) for r in found.collect()) == [(5, 0), (5, 0), (5, 5), (5, 5)]
    assert benchmark_leaks.benchmark_leaks(odd_documents, items.limit(0)).count() == 0
    assert benchmark_leaks.benchmark_leaks(odd_documents.limit(0), items).count() == 0


def test_block_tables_find_all_fingerprints_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    near = [b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in range(6)]
    prints = spark.createDataFrame([(signed(x),) for x in {*base, *near}], "fingerprint bigint")
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.within_radius(prints, prints).collect()}
    values = {*base, *near}
    assert found == {(signed(a), signed(b)) for a in values for b in values if (a ^ b).bit_count() <= fingerprints.RADIUS}


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near():
    text, other = prose(1, 400), prose(2, 400)
    edited = " ".join(text.split()[:300] + other.split()[:100])
    a, b, c, d, empty = (int(x) & (2**64 - 1) for x in fingerprints.simhash(pa.array([text, text, edited, other, ""])))
    assert a == b and empty == 0 and (a ^ c).bit_count() < 25 < (a ^ d).bit_count() + 5


def test_next_row_in_id_order(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 3)
    ids = [None, 1, 2, 2, 50, 51, 52, 53, 900, 901, 10_000]
    rows = spark.createDataFrame([(v, i, f"t{i:02}") for i, v in enumerate(ids)], "id bigint, tie int, text string")
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next(rows, "text", "tie").collect()}
    assert found == {f"t{i:02}": f"t{(i + 1) % len(ids):02}" for i in range(len(ids))}


def test_outlying_ids_leave_the_ranges_even(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 100)
    rows = spark.range(10_000).union(spark.createDataFrame([(2**62,)], "id bigint")).selectExpr("id", "0 as tie", "cast(id as string) as text")
    ranged = fingerprints.in_ranges(rows)
    assert ranged.groupBy("part").count().agg(F.max("count")).first()[0] < 400
    following = {r["id"]: r["next_text"] for r in fingerprints.with_next(rows, "text", "tie").collect()}
    assert following == {**{i: str(i + 1) for i in range(9_999)}, 9_999: str(2**62), 2**62: "0"}


def test_archive_round_trip(spark):
    long = "é" * 80
    rows = [(3, "u", long), (1, "v", long), (2, None, long), (4, "w", "short"), (5, "w", "short"), (6, "x", None), (7, "a\r\nb: c", "<p>\r\n\r\nWARC/1.1</p>" * 9), (None, "n", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archive = web_archive.write_archive(pages, new_run_dir(spark, "archive-test"))
    assert spark.read.parquet(archive.payloads).count() == 4
    found = {r["page_id"]: r for r in web_archive.read_archive(spark, archive).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert bytes(found[page]["payload"]) == payload and found[page]["digest"] == hashlib.sha256(payload).hexdigest()
        assert found[page]["header"].startswith("WARC/1.1\r\n") and found[page]["header"].endswith("\r\n\r\n")
    assert {p: (r["record_type"], r["refers_to"]) for p, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), None: ("revisit", 1), **{p: ("response", None) for p in (4, 5, 6, 7)}}
    path = new_run_dir(spark, "warc-test")
    web_archive.export_warc(spark, archive, path)
    assert spark.read.text(path, wholetext=True).select(F.sum(F.regexp_count("value", F.lit("WARC-Record-ID: ")))).first()[0] == 8


def test_water_filling_by_hand(spark):
    sources = spark.createDataFrame([("a", 100, 1), ("b", 10, 2), ("c", 50, 3), (None, 40, 1)], "source string, source_size bigint, weight int")
    found = {r["source"]: r["target"] for r in source_mix.target_sizes(sources).collect()}
    # 200 words: b is clamped at 30; the other 170 are shared 1 : 3 : 1.
    assert found == pytest.approx({"a": 34, "b": 30, "c": 102, None: 34})


def test_mix_meets_its_targets(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(source_mix, "ROWS_PER_DRAW", 20)
    mixed = source_mix.document_source_mix(spark, mid_dir)
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    assert per_source.filter("abs(taken - target) > 5 or target > 3 * size + 1").count() == 0
    assert mixed.filter("taken > 3 * size or taken < 0").count() == 0
    assert mixed.exceptAll(source_mix.document_source_mix(spark, mid_dir)).count() == 0


def test_mix_of_odd_rows(spark, odd_documents):
    mixed = source_mix.mixed_documents(odd_documents)
    assert mixed.filter("text is null or size = 0").count() == 0
    assert mixed.select("doc_id", "text").distinct().exceptAll(odd_documents.select("doc_id", "text").distinct()).count() == 0
    per_source = mixed.groupBy("source").agg(F.sum(source_mix.word_count(F.col("text"))).alias("words"), F.first("target").alias("target"),
                                             F.max("size").alias("longest"))
    assert per_source.count() == 4
    assert per_source.filter("abs(words - target) > longest / 2 + 1").count() == 0
    assert source_mix.mixed_documents(odd_documents.limit(0)).count() == 0


def test_token_totals_follow_changes(spark):
    warehouse, vocabulary = Warehouse(spark, new_run_dir(spark, "totals-test")), Vocabulary.read()
    schema = "change string, change_no int, doc_id bigint, text string, source string, lang string"
    batches = {
        "one": [("insert", 1, 1, "a b c", "s", "en"), ("insert", 1, 2, "a b", "s", "en"), ("insert", 1, 3, None, None, None), ("insert", 1, None, "x", "s", "en")],
        "two": [("delete", 1, 2, None, None, None), ("revise", 2, 1, "a", "t", "en"), ("revise", 1, 1, "ignored", "s", "en"), ("delete", 1, 99, None, "s", "en"), ("other", 1, 3, "x", "s", "en")],
        "three": [("insert", 1, 2, "a b c d", "s", "en")],
    }
    for key in ("one", "one", "two", "one", "two", "three"):
        TokenTotals(warehouse, vocabulary).apply(spark.createDataFrame(batches[key], schema), key)
    found = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in TokenTotals(warehouse, vocabulary).read().collect()}
    assert found == {("s", "en"): (1, 4), ("t", "en"): (1, 1), (None, None): (1, 0)}
    assert count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).count() == 0
