"""Persons who left for good, erased from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.erasure import erase
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse, latest_per_key
from tablewright.plans.people import CURRENT_PEOPLE_SQL, current_people
from tablewright.plans.people_movement import CHANGE_HISTORY_SQL, history_of_changes
from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL, current_visits
from tablewright.sources import read_table


def gone_for_good(removals: DataFrame) -> DataFrame:
    """Persons whose last removal was never undone."""
    last = latest_per_key(removals, ["person_id"], [F.col("removed_at").desc(), F.col("removal_id").desc()])
    return last.where("restored_at is null").select("person_id")


def erase_everywhere(wh: Warehouse, persons: DataFrame) -> DataFrame:
    """Delete ``persons`` from the people tables; their visits stay, without
    person and notes, so that totals hold.  One row of counts per table."""
    report = [{"table_name": name, **erase(wh, name, "person_id", persons, blank)}
              for name, blank in (("people_current", None), ("people_history", None), ("visits_current", ["person_id", "notes"]))]
    return wh.spark.createDataFrame(report, "table_name string, n_persons bigint, n_rows bigint, n_left bigint")


def erase_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three tables, erase those who left for good, and report it."""
    wh = job_warehouse(spark, "erase_persons")
    changes = read_table(spark, data_dir, "people_changes")
    wh.publish("people_current", current_people(changes))
    wh.publish("people_history", history_of_changes(changes))
    wh.publish("visits_current", current_visits(read_table(spark, data_dir, "visits")))
    return erase_everywhere(wh, gone_for_good(read_table(spark, data_dir, "people_removals")))


ERASURE_SQL = f"""
WITH g AS (SELECT person_id FROM (SELECT * FROM people_removals QUALIFY row_number() OVER (
             PARTITION BY person_id ORDER BY removed_at DESC, removal_id DESC) = 1) WHERE restored_at IS NULL),
     t AS (SELECT 'people_current' AS table_name, person_id FROM ({CURRENT_PEOPLE_SQL})
           UNION ALL SELECT 'people_history', person_id FROM ({CHANGE_HISTORY_SQL})
           UNION ALL SELECT 'visits_current', person_id FROM ({LATEST_VISIT_PER_ID_SQL})),
     m AS (SELECT table_name, CASE WHEN person_id IN (SELECT person_id FROM g) THEN person_id END AS gone FROM t)
SELECT table_name, count(DISTINCT gone) AS n_persons, count(gone) AS n_rows,
       count(*) - CASE WHEN table_name = 'visits_current' THEN 0 ELSE count(gone) END AS n_left
FROM m GROUP BY table_name
"""
