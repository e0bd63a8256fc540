"""How text filters overlap, and what each removes in every order.

A document's failures are one bit per filter.  The rows are reduced to counts
of each set of failures, and every figure of every order of the filters follows
from these few counts: a filter removes the documents that fail it and none of
the filters before it.  Repeated texts are found by tries (``text_tries``).
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, unique_columns
from tablewright.llm.text_tries import first_documents

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"  # the last one fails repeated texts


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A too short, B repetitive, C loud,
    D holds symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }


def order_steps(filters: str) -> Column:
    """Every order of the filters, step by step: the bit of the step's filter
    and those of the filters before it."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << filters.index(order[i]),
              "earlier": sum(1 << filters.index(f) for f in order[:i])}
             for order in permutations(filters) for i in range(len(filters))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")


def interactions(failures: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` holds ``part, failed, good, toxic`` for each document: bit
    ``i`` of ``failed`` is set if it fails ``filters[i]``.  ``shapley`` is the
    number of documents that the step's filter removes, summed over all orders:
    of the filters that a document fails, each comes first in as many orders.
    """
    counts = failures.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    steps = counts.select("*", F.inline(order_steps(filters)))
    fails, fails_earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~fails_earlier
    total = lambda when, what="n": F.sum(F.when(when, F.col(what)).otherwise(F.lit(0)))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~fails_earlier).alias("kept"), total(removed).alias("removed"),
        total(fails & fails_earlier).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.expr(f"{factorial(len(filters))} div bit_count(failed)")).otherwise(F.lit(0))).alias("shapley"))


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, part, failed, good, toxic`` for each row of ``documents``.

    The part is the row's language, or an empty string.  A document repeats if
    its text is that of any smaller id; null texts count as empty ones, and a row
    without an id repeats nothing.  Of several labels for one id the
    greatest holds.
    """
    docs = unique_columns(documents, "doc_id", "text", "lang").withColumn("text", F.coalesce("text", F.lit("")))
    failed = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), F.xxhash64("text").alias("text_key"))
    marks = unique_columns(labels, "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    first = first_documents(docs).select(F.col("id").alias("doc_id"), "text_key", F.lit(True).alias("first"))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(first, ["doc_id", "text_key"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeats, F.lit(1 << 4)).otherwise(F.lit(0))).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over the whole ``documents`` table: what each order of
    them keeps, removes and loses at every step, by language."""
    return interactions(document_failures(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")), FILTERS)
