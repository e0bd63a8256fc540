"""The complete history of people from the whole change feed, and who came and
left in each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.operators.models import materialize_table
from tablewright.plans.common import job_warehouse
from tablewright.plans.people import PEOPLE_COLUMNS
from tablewright.sources import read_table

VALUES = [c for c in PEOPLE_COLUMNS if c not in ("person_id", "updated_at")]


def history_of_changes(changes: DataFrame, keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Versions of each person (or of the ``keys``), in the order in which changes
    took effect.

    Of changes with effect at one moment the last to arrive counts.  One
    aggregate and one window per person build the history, with no run per week."""
    moment = F.coalesce("updated_at", "loaded_at").alias("valid_from")
    last = F.max_by(F.struct("op", F.struct(*VALUES).alias("v")), F.struct("loaded_at", "change_id"))
    rows = changes.groupBy(*keys, moment).agg(last.alias("row")).where("valid_from is not null")
    person = Window.partitionBy(*keys).orderBy("valid_from")
    upsert = F.col("row.op") != "delete"
    # A repeated upsert neither opens nor ends a version.
    marks = (rows.withColumn("same", F.lag("row").over(person).eqNullSafe(F.col("row")) & upsert).where("not same")
             .withColumn("valid_to", F.lead("valid_from").over(person)))
    return marks.where(upsert).select(*keys, "row.v.*", "valid_from", "valid_to")


def people_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 history of people, late changes put in their place."""
    return materialize_table(job_warehouse(spark, "people_history_backfill"), "people_history",
                             history_of_changes(read_table(spark, data_dir, "people_changes")))


def monthly_movement(history: DataFrame, year: int) -> DataFrame:
    """Persons present at the start and end of each month of ``year``, and how
    many joined, returned, left or changed in it.

    Each person is reduced to the version that holds at each month's start, so
    one aggregate per person and one over all persons give every month."""
    starts = [dt.date(year + m // 12, m % 12 + 1, 1) for m in range(13)]
    moments = [F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in starts]
    held = [F.max(F.when((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)), F.col("valid_from")))
            for t in moments]
    people = history.groupBy("person_id").agg(F.min("valid_from").alias("first"), *[v.alias(f"v{i}") for i, v in enumerate(held)])
    months = []
    for i in range(12):
        before, after, new = F.col(f"v{i}"), F.col(f"v{i + 1}"), F.col("first") >= moments[i]
        arrived = before.isNull() & after.isNotNull()
        months.append(F.struct(
            F.lit(starts[i]).alias("month"), F.count(before).alias("opening"), F.count_if(arrived & new).alias("joined"),
            F.count_if(arrived & ~new).alias("returned"), F.count_if(before.isNotNull() & after.isNull()).alias("departed"),
            F.count_if(before != after).alias("changed"), F.count(after).alias("closing")))
    return people.agg(F.array(*months).alias("months")).select(F.inline("months"))


def people_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined, returned, left or changed in each month of 2024."""
    return monthly_movement(people_history_backfill(spark, data_dir), 2024)


CHANGE_HISTORY_SQL = """
WITH r AS (SELECT *, coalesce(updated_at, loaded_at) AS moment FROM people_changes),
     o AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY person_id, moment ORDER BY loaded_at DESC, change_id DESC) = 1),
     s AS (SELECT *, row(first_name, last_name, email, gender, ip_address, full_name, is_active)::VARCHAR AS vals FROM o),
     p AS (SELECT *, lag(op) OVER w AS prev_op, lag(vals) OVER w AS prev_vals FROM s WINDOW w AS (PARTITION BY person_id ORDER BY moment)),
     m AS (SELECT *, op = 'delete' AS ends FROM p
           WHERE op = 'delete' OR prev_op IS NULL OR prev_op = 'delete' OR vals <> prev_vals)
SELECT person_id, first_name, last_name, email, gender, ip_address, full_name, is_active, moment AS valid_from, valid_to
FROM (SELECT *, lead(moment) OVER (PARTITION BY person_id ORDER BY moment) AS valid_to FROM m) WHERE NOT ends
"""

MONTHLY_MOVEMENT_SQL = "WITH h AS (" + CHANGE_HISTORY_SQL + """),
     m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS a),
     p AS (SELECT a, person_id, min(valid_from) < a AS known,
                  max(valid_from) FILTER (WHERE valid_from <= a AND (valid_to IS NULL OR valid_to > a)) AS o,
                  max(valid_from) FILTER (WHERE valid_from <= a + INTERVAL 1 MONTH
                                          AND (valid_to IS NULL OR valid_to > a + INTERVAL 1 MONTH)) AS c
           FROM m, h GROUP BY a, person_id)
SELECT CAST(a AS DATE) AS month, count(o) AS opening, count(*) FILTER (WHERE o IS NULL AND c IS NOT NULL AND NOT known) AS joined,
       count(*) FILTER (WHERE o IS NULL AND c IS NOT NULL AND known) AS returned,
       count(*) FILTER (WHERE o IS NOT NULL AND c IS NULL) AS departed, count(*) FILTER (WHERE o <> c) AS changed, count(c) AS closing
FROM p GROUP BY a
"""
