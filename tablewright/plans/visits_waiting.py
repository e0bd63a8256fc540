"""Visits loaded under a foreign key whose parents may arrive later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse
from tablewright.plans.person_totals import land_by_run, weekly_runs
from tablewright.sources import read_table
from tablewright.streaming.loads import latest_batch_wins

COLUMNS = ["visit_id", "batch_no", "person_id", "amount", "entered_at", "runs_waited"]


def load_when_person_known(wh: Warehouse, visits: DataFrame, changes: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Keep table ``visits``: per visit_id the row of the greatest batch that has
    entered.  A row enters in the first run in which its person is NULL or known;
    until then it is stored in table ``waiting``, which each run tries again.

    The table is written before the waiting rows are replaced, and both steps are
    recorded, so a run that was stopped between them can be repeated.  The rows that
    a run tries are stored with the outcome, since both steps read them."""
    columns = ["visit_id", "batch_no", "person_id", "amount", "run"]
    visits = land_by_run(wh, "landed_visits", visits, runs)
    first_known = changes.select("person_id", "loaded_at").groupBy("person_id").agg(F.min("loaded_at").alias("loaded_at"))
    known = land_by_run(wh, "known_persons", first_known, runs).select(F.col("person_id").alias("known"), F.col("run").alias("known_run"))
    table = IncrementalTable(wh, "visits", strategy=latest_batch_wins, unique_key="visit_id")
    for i, moment in enumerate(runs):
        if str(moment) in wh.applied_runs("waiting"):
            continue
        arrived = visits.where(F.col("run") == i).select(*columns).dropDuplicates(["visit_id", "batch_no"])
        if wh.exists("waiting"):
            arrived = arrived.unionByName(wh.read("waiting"))
        tried = arrived.join(known.where(F.col("known_run") <= i), F.col("person_id") == F.col("known"), "left")
        enters = F.col("person_id").isNull() | F.col("known").isNotNull()
        wh.publish("tried", tried.select(*columns, enters.alias("enters")))
        tried = wh.read("tried")
        entered = tried.where("enters").withColumn("entered_at", F.lit(moment).cast("timestamp_ntz")).withColumn("runs_waited", F.lit(i) - F.col("run"))
        table.apply(entered.select(*COLUMNS), str(moment))
        wh.publish("waiting", tried.where("not enters").select(*columns), run_key=str(moment))
    return table.read()


def visits_await_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in the table after a year of weekly runs, and how long they waited."""
    return load_when_person_known(job_warehouse(spark, "visits_await_person"), read_table(spark, data_dir, "visits"),
                                  read_table(spark, data_dir, "people_changes"), weekly_runs())


AWAIT_PERSON_SQL = """
WITH r AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2025-01-06', INTERVAL 7 DAY)) AS as_of),
     k AS (SELECT person_id, min(loaded_at) AS known FROM people_changes GROUP BY person_id),
     v AS (SELECT DISTINCT visit_id, batch_no, v.person_id, amount, loaded_at, CASE WHEN v.person_id IS NULL THEN loaded_at ELSE greatest(loaded_at, known) END AS ready
           FROM visits v LEFT JOIN k ON k.person_id = v.person_id WHERE v.person_id IS NULL OR known IS NOT NULL),
     e AS (SELECT v.*, (SELECT min(as_of) FROM r WHERE ready < as_of) AS entered_at, (SELECT min(as_of) FROM r WHERE loaded_at < as_of) AS first_run FROM v)
SELECT visit_id, batch_no, person_id, amount, entered_at, CAST(date_diff('day', first_run, entered_at) / 7 AS INTEGER) AS runs_waited
FROM e WHERE entered_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY batch_no DESC) = 1
"""
