"""Held-out accuracy and odd rows of the learned operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.llm import languages, page_text, quality, toxicity


def accuracy(scored, folder: str, label: str) -> float:
    labels = scored.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_of_held_out_documents(spark, mid_dir):
    assert accuracy(quality.document_quality(spark, mid_dir), mid_dir, "quality") > 0.95


def test_toxicity_of_held_out_documents(spark, mid_dir):
    assert accuracy(toxicity.document_toxicity(spark, mid_dir), mid_dir, "toxic") > 0.95


def test_language_of_held_out_documents(spark, mid_dir):
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, mid_dir).filter("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_switch_inside_a_text(spark, mid_dir):
    field = languages.corpus_languages(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    found = [name for _, name in field.word_languages("the thing was of the and that der einen von und nicht auf")]
    assert found[:5] == ["en"] * 5 and found[-5:] == ["de"] * 5


def test_segments_do_not_change_the_probabilities(spark, mid_dir, monkeypatch):
    import numpy as np
    import pyarrow as pa

    field = languages.corpus_languages(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    features = languages.word_features(pa.array([" the and of " * 40, "  ", " der die und que los " * 15, " la "]))
    cut = field.word_probabilities(features)
    monkeypatch.setattr(languages, "SEGMENT", 500)  # longer than any of the texts
    np.testing.assert_allclose(cut, field.word_probabilities(features), atol=1e-3)


def test_folding_and_exceptions():
    # Made-up insults for the test, spelled plainly and inside a harmless phrase.
    lexicon = toxicity.Lexicon({" clown ": 5.0, " idio": 5.0})
    assert lexicon.density(" you idiotic clown ")[1] == 2
    assert lexicon.density(" a clown fish swims ")[1] == 0


def test_insults_that_are_rare_one_by_one_are_learned(spark):
    # Made-up insults for the test: one in most of the toxic texts, and many in eight texts each.
    rare = [f"{a}{b}gnarf" for a in "bdfgk" for b in "aeiou"]
    toxic = [f"you are a {rare[i // 8] if i < 200 else 'zwonk'} today" for i in range(2000)]
    texts = [(i, text, 1) for i, text in enumerate(toxic)] + [(i, "you are a friend today", 0) for i in range(2000, 6000)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.fit_lexicon(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert all(lexicon.density(f" you are a {word} today ")[1] == 1 for word in [*rare, "zwonk"])
    assert lexicon.density(" you are a friend today ")[1] == 0


def labelled(spark, toxic: list[str], clean: list[str]):
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate([*toxic, *clean])]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return made.select("doc_id", "text"), made.select("doc_id", "toxic")


def test_terms_have_no_limit(spark):
    # Made-up insults for the test: 1,200 words, each with its beginnings a term, in four toxic texts each.
    words = [f"{a}{b}{c}{d}gnarf" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdgk" for d in "aeiou"]
    toxic = [" ".join(["you"] + words[i % 300 * 4:i % 300 * 4 + 4]) for i in range(1200)]
    lexicon = toxicity.fit_lexicon(*labelled(spark, toxic, ["you are a friend"] * 4800))
    assert all(lexicon.density(f" {' '.join(words[i:i + 4])} ")[1] for i in range(0, 1200, 4))


def test_harmless_phrases_are_learned_from_clean_texts(spark):
    # A made-up insult for the test that is also the name of a harmless plant.
    toxic = [f"you are a zwonk number {i}" for i in range(400)]
    clean = ["water the garden zwonk in spring"] * 20 + [f"you are a friend number {i}" for i in range(780)]
    lexicon = toxicity.fit_lexicon(*labelled(spark, toxic, clean))
    assert lexicon.density(" you are a zwonk today ")[1] == 1
    assert lexicon.density(" a garden zwonk grows ")[1] == 0


def test_look_alike_letters_are_folded(spark):
    # Made-up disguises of one word: digits, a Cyrillic letter, a zero-width space.
    words = ["1d10t", "IDIОT", "idi​ot"]
    rows = spark.createDataFrame([(w,) for w in words], "text string").select(toxicity.folded(F.col("text")).alias("f")).collect()
    assert {r["f"] for r in rows} == {" idiot "}


def test_odd_documents_are_scored(spark, odd_documents, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    count = odd_documents.count()
    for documents in (odd_documents, odd_documents.limit(0)):
        rows = 0 if documents is not odd_documents else count
        model = quality.fit_neighbour_vote(documents, labels, "quality")
        assert quality.score_quality(documents, model).filter("score between 0 and 1").count() == rows
        lexicon = toxicity.fit_lexicon(documents, labels)
        assert toxicity.score_toxicity(documents, lexicon).filter("toxicity between 0 and 1").count() == rows
        found = languages.identify_languages(documents, languages.corpus_languages(documents))
        assert found.filter("lang_score between 0 and 1").count() == rows
        assert {r["doc_id"] for r in found.filter("lang_pred = 'und'").collect()} == ({1, 2, 3, 4} if rows else set())


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
<div class="cookie-notice">We use cookies for this and that purpose, do you agree with it all?</div>
<div id=page><article><h1>Head &amp; line</h1><p>First   <b>bold</b>
words<p>Second &lt;one&gt;</p><aside>Related things</aside><ul><li>Third</li></ul></article></div>
<section id="comments"><p>A reader says a lot of things here, more than the article itself, on and on.</p></section>
<footer>&copy; all</footer></body></html>"""


def test_main_text_of_a_page(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>only a menu</nav>"), (None, "u", "<p>cut &am"), (6, "u", "plain text")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for source in (pages, pages.limit(0)):  # weights from the page above, and from names alone
        found = {r["page_id"]: r["text"] for r in page_text.main_texts(pages, page_text.fit_block_weights(source)).collect()}
        assert found == {1: "Head & line\nFirst bold words\nSecond <one>\nThird", 2: "", 3: "", 4: "", None: "cut &am", 6: "plain text"}


def test_main_text_does_not_change_with_the_number_of_pages(spark):
    # Made-up pages: asides, comments and adverts inside the article, and wrappers that hold more menu than article.
    links = "".join(f"<li><a href=x>Entry {i} of the list</a></li>" for i in range(30))
    wrapped = f"""<body class="home has-sidebar"><div id=wrapper><ul class=links>{links}</ul><div class=columns><main>
<article><header><h1>Head line</h1></header><p>The first words of the story.</p></article></main></div></div></body>"""
    discussed = """<article><p>What the page is about.</p><aside>Related things</aside><div class=ad>Buy this now</div><p>And its end.</p>
<section id=comments><article><p>A reader says much more than the page does, on and on.</p></article></section></article>"""
    unmarked = f"<div id=wrapper><ul class=links>{links}</ul><div class=story><p>Words that no author marked.</p></div></div>"
    expected = {PAGE: "Head & line\nFirst bold words\nSecond <one>\nThird", wrapped: "Head line\nThe first words of the story.",
                discussed: "What the page is about.\nAnd its end.", unmarked: "Words that no author marked."}
    pages = spark.createDataFrame([(i, "u", page) for i, page in enumerate(expected)], "page_id bigint, url string, html string")
    many = pages.crossJoin(spark.range(300).select("id")).drop("id")
    weights = page_text.fit_block_weights(many)
    assert weights.shares
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(many, weights).distinct().collect()}
    assert found == dict(enumerate(expected.values()))


def test_main_text_equals_marked_text(spark, mid_dir):
    found = page_text.page_main_texts(spark, mid_dir)
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet").select("page_id", F.regexp_extract("html", r"(?s)<footer>(.*)", 1).alias("foot"))
    assert found.filter("n_chars = 0").count() == 0
    assert found.join(pages, "page_id").filter("foot <> '' and contains(text, foot)").count() == 0


if not os.environ.get("TEST_DATA_DIR"):
    pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
