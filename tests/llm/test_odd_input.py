"""Stops between two writes, very long white space, texts of signs alone, pages
with unusual markup, and documents with columns of any name."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tablewright.llm.languages import identify_languages, learn_languages
from tablewright.llm.page_text import BlockWeights
from tablewright.llm.token_totals import TokenTotals, Vocabulary, count_tokens
from tablewright.operators.publish import Warehouse
from tests.llm.conftest import prose

CHANGES = "change string, change_no int, doc_id bigint, text string, source string, lang string"


@pytest.mark.parametrize("step", ["ledger", "totals"])
def test_a_stopped_batch_may_come_after_the_next(spark, tmp_path, monkeypatch, step):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    totals, publish = TokenTotals(wh, Vocabulary.read()), wh.publish
    one = spark.createDataFrame([("insert", 1, 1, "a b c", "s", "en")], CHANGES)
    two = spark.createDataFrame([("revise", 2, 1, "a", "s", "en")], CHANGES)

    def stop(name, *args, **more):
        if name == step:
            raise RuntimeError("stopped")
        return publish(name, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "publish", stop)
        with pytest.raises(RuntimeError):
            totals.apply(one, "one")
    if step == "totals":  # the ledger has the first batch, so the next one builds on it
        totals.apply(two, "two")
        totals.apply(one, "one")
    else:
        totals.apply(one, "one")
        totals.apply(two, "two")
    assert [(r["documents"], r["tokens"]) for r in totals.read().collect()] == [(1, 1)]


def test_white_space_of_any_length_is_counted(spark):
    texts = spark.createDataFrame([(1, " " * 3_000_000), (2, "a" + "\n" * 2_000_000 + "b"), (3, "a b")], "doc_id int, text string")
    counts = {r["doc_id"]: r["tokens"] for r in count_tokens(texts, Vocabulary.read()).collect()}
    assert counts[3] == 2 and counts[1] > 0 and counts[2] > 2


def test_signs_have_no_language_and_no_known_language_gives_none(spark):
    known = spark.createDataFrame([(i, prose(i, 40), "xx" if i % 2 else "yy") for i in range(40)], "doc_id int, text string, lang string")
    signs = spark.createDataFrame([(1, "❤️ ✌️"), (2, "́ 12"), (3, prose(1, 20))], "doc_id int, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(signs, learn_languages(known)).collect()}
    assert found[1] == found[2] == "und" and found[3] in ("xx", "yy")
    nothing = learn_languages(known.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {(r["lang_pred"], r["lang_score"]) for r in identify_languages(signs, nothing).collect()} == {("und", 0.0)}


def test_pages_with_unusual_markup_keep_their_text():
    text = "This sentence belongs to the article and has enough words to count."
    main = BlockWeights({}).main_text
    assert main(f"<body><form action=/x><nav><a>Home</a></nav><article><p>{text}</p></article><button>Send</button></form></body>") == text
    assert main(f"<article><p>{text}</p><form><p>{text} Your name please.</p></form></article>") == text
    assert main(f"<article><p title=don't>{text}</p><p title=\"a > b\">{text}</p></article>") == f"{text}\n{text}"
    assert main(f"<article><p>{text}</p><section class=\"search\"><p>{text}</p></section><div class=search>Search this site</div></article>") == f"{text}\n{text}"


def test_stages_return_columns_of_any_name_unchanged(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(200).selectExpr(
        "*", "'a' as letters_only", "1 as folded_text", "2.5D as lang_score", "doc_id as toxicity", "'o' as others", "array(1) as `two words`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.dtypes == docs.dtypes and kept.count() > 100 and kept.exceptAll(docs).count() == 0
