"""The stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_the_columns_and_only_drop_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        assert kept.count() > 0.8 * docs.count()


def test_odd_and_empty_documents_pass_through(spark, odd_documents, odd_dir):
    for docs in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, odd_dir).count() <= 4 * docs.count()


def test_rows_are_told_apart_by_id_and_text(spark, mid_dir):
    item = spark.read.parquet(f"{mid_dir}/benchmark.parquet").filter("size(split(text, ' ')) > 20").first()["text"]
    one, two, three, four = (prose(seed, 60) for seed in range(4))
    rows = [(1, one), (2, two), (2, three), (2, three), (3, one), (None, two), (None, four), (None, four),
            (4, f"{prose(5, 30)} {item}"), (4, prose(6, 60)), (None, f"{prose(7, 30)} {item}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    single = corpus_pipeline.one_of_each_group(spark, docs, mid_dir)
    leaking = [row for row in rows if item in (row[1] or "")]
    expected = [(1, one), (2, two), (2, three), (None, four), *rows[8:]]
    assert sorted(map(tuple, single.collect()), key=str) == sorted(expected, key=str)
    clean = corpus_pipeline.without_benchmark_items(spark, single, mid_dir)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((row for row in expected if row not in leaking), key=str)
