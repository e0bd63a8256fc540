"""Visitors and spend of any range of weeks, from one stored summary a week.

A summary holds two sketches: a theta sketch of the persons, which can be united
and intersected, and a quantile sketch of the amounts, which can be merged.  With
``PERSONS_LOG2`` a count of persons has a standard error of 1.1 %, and with
``AMOUNTS_K`` a quantile's rank is off by less than 0.5 % as a rule; small counts
are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse
from tablewright.sources import read_table

PERSONS_LOG2 = 13
AMOUNTS_K = 800


def store_summaries(wh: Warehouse, visits: DataFrame) -> DataFrame:
    """Summarise the batches that table ``summaries`` lacks; the others are not
    read again.  Copies within a batch count once."""
    if wh.exists("summaries"):
        visits = visits.join(F.broadcast(wh.read("summaries").select("batch_no")), "batch_no", "left_anti")
    cents = (F.col("amount") * 100).cast("bigint")
    once = visits.select("batch_no", "visit_id", "person_id", cents.alias("cents")).dropDuplicates(["batch_no", "visit_id"])
    wh.publish("summaries", once.groupBy("batch_no").agg(
        F.theta_sketch_agg("person_id", PERSONS_LOG2).alias("persons"), F.kll_sketch_agg_bigint("cents", AMOUNTS_K).alias("amounts"),
        F.count("cents").alias("n_amounts")), mode="append")
    return wh.read("summaries")


def week_ranges(summaries: DataFrame) -> DataFrame:
    """Visitors, returning visitors and the median amount for every range of
    batches, from their summaries alone.

    There is one summary a batch, a few ten kilobytes each, so all of them go to
    every task and the ranges are spread over the tasks."""
    weeks = summaries.select("batch_no")
    ranges = (weeks.toDF("first_batch").join(weeks.toDF("last_batch"), F.col("first_batch") <= F.col("last_batch"))
              .repartition("first_batch", "last_batch"))
    within = ranges.join(F.broadcast(summaries), F.col("batch_no").between(F.col("first_batch"), F.col("last_batch")))
    persons = lambda which: F.first(F.when(F.col("batch_no") == F.col(which), F.col("persons")), ignorenulls=True)
    merged = within.groupBy("first_batch", "last_batch").agg(
        F.theta_union_agg("persons", PERSONS_LOG2).alias("all"), persons("first_batch").alias("a"), persons("last_batch").alias("b"),
        F.kll_merge_agg_bigint("amounts", AMOUNTS_K).alias("amounts"), F.sum("n_amounts").alias("n"))
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return merged.select(
        "first_batch", "last_batch", F.theta_sketch_estimate("all").alias("visitors"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning_visitors"), (median / F.lit(100)).cast("decimal(18,2)").alias("median_amount"))


def visits_week_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every range of weekly batches."""
    return week_ranges(store_summaries(job_warehouse(spark, "visits_week_ranges"), read_table(spark, data_dir, "visits")))


# The exact figures, which the estimates must come near.
WEEK_RANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (batch_no, visit_id) batch_no, person_id, amount FROM visits), w AS (SELECT DISTINCT batch_no FROM v),
     r AS (SELECT a.batch_no AS f, b.batch_no AS l FROM w a JOIN w b ON a.batch_no <= b.batch_no)
SELECT f, l, count(DISTINCT person_id) AS visitors,
       (SELECT count(DISTINCT person_id) FROM v WHERE batch_no = f AND person_id IN (SELECT person_id FROM v WHERE batch_no = l)) AS returning_visitors,
       (SELECT count(DISTINCT person_id) FROM v WHERE batch_no IN (f, l)) AS either, list(amount) FILTER (WHERE amount IS NOT NULL) AS amounts
FROM r JOIN v ON batch_no BETWEEN f AND l GROUP BY f, l
"""
