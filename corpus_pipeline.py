"""A corpus made ready for training, in five stages.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the columns of ``documents``; the last returns the finished mix.
``run`` applies them in order, each written and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.benchmark_leaks import benchmark_leaks
from tablewright.llm.languages import UNKNOWN, corpus_languages, identify_languages
from tablewright.llm.scratch import Scratch
from tablewright.llm.similar_documents import similar_documents
from tablewright.llm.source_mix import mixed_documents
from tablewright.llm.tables import corpus_table, id_remainder
from tablewright.llm.toxicity import fit_lexicon, score_toxicity

LEAST_LANGUAGE_SHARE = 0.4
MOST_TOXICITY = 0.5
ROW_KEY = "row_key_of_stage"


def row_key() -> Column:
    """A row's id and text as one value, so that different texts under one id,
    or under none, stay apart.  It sorts by id, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, lang`` and all columns but the text as one, ``others``, so
    that none meets a name that an operator uses."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]
    return docs.select("doc_id", "text", "lang", F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or of which no language covers
    ``LEAST_LANGUAGE_SHARE``; texts in two languages stay."""
    found = identify_languages(packed(docs), corpus_languages(docs))
    return unpacked(found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SHARE)), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is ``MOST_TOXICITY`` or more."""
    labels = corpus_table(spark, folder, "labels").filter(id_remainder("doc_id", 5) != 0)
    return unpacked(score_toxicity(packed(docs), fit_lexicon(docs, labels)).filter(F.col("toxicity") < MOST_TOXICITY), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of similar documents, keep the one with the smallest id;
    one without an id only if none has one.  Rows with the same id and text
    count once."""
    keyed = docs.withColumn(ROW_KEY, row_key())
    classes = similar_documents(keyed, id_column=ROW_KEY)
    kept = keyed.join(classes.filter(F.col(ROW_KEY) != F.col("class_id")).select(ROW_KEY), ROW_KEY, "left_anti")
    repeated = keyed.groupBy(ROW_KEY).count().filter("count > 1").select(ROW_KEY)
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    return kept.join(repeated, ROW_KEY, "left_anti").select(*docs.columns).union(
        kept.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(*docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    keyed = docs.withColumn(ROW_KEY, row_key())
    leaks = benchmark_leaks(keyed, corpus_table(spark, folder, "benchmark"), id_column=ROW_KEY)
    return keyed.join(leaks.select(ROW_KEY).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each source repeated or thinned towards its weight."""
    return mixed_documents(docs)


STAGES = [
    ("known language", known_language),
    ("not toxic", not_toxic),
    ("one of each group", one_of_each_group),
    ("without benchmark items", without_benchmark_items),
    ("mixed sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``folder``."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), corpus_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, folder), name.replace(" ", "-"))
        if i > 1:
            scratch.drop(STAGES[i - 2][0].replace(" ", "-"))
    return docs
