"""Mixing sources to target weights by capped water-filling.

Every source asks for its weight's share of the mix.  A source that would need
more than ``max_epochs`` passes over its own text is clamped there, and what it
leaves is shared again among the others by weight, until no source is above its
cap.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import corpus_table, unique_columns

MAX_EPOCHS = 3
ROWS_PER_DRAW = 2_000
WORD = r"[^\x20\x09-\x0D]+"
ADDED = ["size", "source_size", "target", "taken"]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_weights(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, source_rows, weight``: the sources in code point
    order, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
            .withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), place % len(weights))))


def target_sizes(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size, weight``, a row for each source) with
    ``target``: shares of the total size, none above ``max_epochs`` times its
    own source.

    Sources reach their cap in the order of cap over weight, so the clamped
    ones are a beginning of that order.  The water level before each source is
    what the earlier ones leave of the total, over the weight that is left; a
    source is clamped if that level lifts it to its cap, and the first that is
    not sets the level for the rest.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    everything = Window.partitionBy()
    earlier = (Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sources.withColumn("level", left / weight_left)
    clamped = F.col("level") * F.col("weight") >= cap
    open_level = F.max(F.when(~clamped, F.col("level"))).over(everything)
    return levels.withColumn("open_level", open_level).select(
        *sources.columns, F.when(clamped, cap).otherwise(F.col("open_level") * F.col("weight")).cast("double").alias("target"))


def mix_sources(sized: DataFrame, targets: DataFrame, order: list[str], seed: int = 0) -> DataFrame:
    """``sized`` (with ``source`` and ``size``) and, for each row, its source's
    ``source_size`` and ``target`` and ``taken``: the words that the mix takes
    from the row, repetitions counted.

    Every row is taken ``floor(target / source_size)`` times whole.  What is
    left of the target is drawn from the rows in a seeded random order of the
    columns ``order``, each once more; only the row that reaches it is taken in
    part, so the sum meets the target.  A source is drawn in parts of about
    ``ROWS_PER_DRAW`` rows, so a large one is spread over many tasks.  Rows that
    are equal in ``order`` are interchangeable: a rerun takes the same words.
    """
    plan = targets.select(F.col("source").alias("of"), "source_size", "target",
                          F.ceil(F.col("source_rows") / ROWS_PER_DRAW).alias("draws"))
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("random", F.xxhash64(F.lit(seed), *order))
            .withColumn("draw", F.pmod(F.xxhash64(F.lit("draw"), "random"), F.col("draws"))))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = Window.partitionBy("source", "draw")
    until = part.orderBy("random", *order, "size").rowsBetween(Window.unboundedPreceding, 0)
    quota = F.round((epochs - F.floor(epochs)) * F.sum("size").over(part)).cast("bigint")
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), quota - (F.sum("size").over(until) - F.col("size"))))
    return (rows.withColumn("taken", (F.floor(epochs) * F.col("size") + drawn).cast("bigint"))
            .drop("random", "draw", "draws"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with the
    columns of ``documents`` and ``size, source_size, target, taken``.

    Texts stay whole: the document that reaches a draw's quota is taken once
    more if at least half of it fits, so a draw misses its quota by half a
    document at most.  Documents without words and those not drawn are left out;
    null sources are a source of their own.  Columns of ``documents`` that have
    one of the added names are replaced.
    """
    kept = documents.drop(*ADDED)
    sized = kept.withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(sized, target_sizes(repeating_weights(sized.select("source", "size"))), ["doc_id", "text"], seed)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mixed.filter("taken > 0").withColumn("taken", times * F.col("size"))
            .withColumn("turn_in_mix", F.explode(F.array_repeat(F.lit(1), times))).select(*kept.columns, *ADDED))


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources, in order,
    weigh 1, 2, 3 and so on again, each repeated three times at most."""
    sized = (unique_columns(corpus_table(spark, folder, "documents"), "doc_id", "source", "text")
             .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mix_sources(sized, target_sizes(repeating_weights(sized)), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
