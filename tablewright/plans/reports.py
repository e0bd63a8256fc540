"""Checks, freshness, profiles and relational reports over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import key_candidates
from tablewright.operators.checks import (DataTest, accepted_values, foreign_key, not_null,
                                          run_tests, unique, unit_test_diff)
from tablewright.operators.freshness import grade_freshness, last_modified
from tablewright.operators.models import materialize_table
from tablewright.operators.profile import profile_columns, profile_distinct
from tablewright.plans.common import job_warehouse
from tablewright.plans.people import CURRENT_PEOPLE_SQL, current_people
from tablewright.plans.staged import staged_foreign_key_check
from tablewright.plans.visits import (ACCEPTED_CHANNELS, LATEST_VISIT_PER_ID_SQL,
                                      VISIT_COLUMNS, current_visits)
from tablewright.sources import read_table

RAW_TABLES = ["visits", "people_changes", "csv_lines", "staged_rows", "color_codes",
              "source_loads"]
LARGE_RAW_TABLES = ["visits", "people_changes", "csv_lines"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ relations
def visits_person_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors referenced by visits that never appear in the people feed,
    with the number of visits rows referring to each.  Visits are counted per
    person before the join, so a frequent visitor reaches it as one row."""
    per_person = _t(spark, data_dir, "visits").groupBy("person_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return foreign_key(per_person, _t(spark, data_dir, "people_changes"), "person_id")


PERSON_FK_SQL = """
SELECT person_id, count(*) AS n_rows FROM visits
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM people_changes)
GROUP BY person_id
"""


def visit_totals(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits and spend of each of ``people``, those without visits kept.

    Visits are aggregated per person before the join, so a person with a
    huge number of visits reaches the join as one row."""
    per_person = (visits.where(F.col("person_id").isNotNull())
                  .groupBy("person_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("amount").alias("total"),
                                            F.max("last_visit_date").alias("last_visit")))
    return people.select("person_id").join(per_person, "person_id", "left").select(
        "person_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_visits"),
        F.col("total").cast("decimal(28,2)").alias("total_amount"), "last_visit")


def people_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and spend per current person, people without visits kept."""
    return visit_totals(current_people(_t(spark, data_dir, "people_changes")), current_visits(_t(spark, data_dir, "visits")))


PEOPLE_VISIT_TOTALS_SQL = """
SELECT p.person_id, count(v.visit_id) AS n_visits,
       CAST(sum(v.amount) AS DECIMAL(28,2)) AS total_amount, max(v.last_visit_date) AS last_visit
FROM (""" + CURRENT_PEOPLE_SQL + """) p LEFT JOIN (""" + LATEST_VISIT_PER_ID_SQL + """) v
  ON p.person_id = v.person_id
GROUP BY p.person_id
"""


def people_without_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current people with no visit record at all."""
    people = current_people(_t(spark, data_dir, "people_changes")).select("person_id")
    visitors = _t(spark, data_dir, "visits").where(F.col("person_id").isNotNull()).select("person_id").distinct()
    return people.join(visitors, "person_id", "left_anti")


PEOPLE_WITHOUT_VISITS_SQL = ("SELECT person_id FROM (" + CURRENT_PEOPLE_SQL + ") WHERE person_id "
                             "NOT IN (SELECT person_id FROM visits WHERE person_id IS NOT NULL)")


def visits_with_known_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visit records whose visitor is a current person."""
    people = current_people(_t(spark, data_dir, "people_changes")).select("person_id")
    visits = current_visits(_t(spark, data_dir, "visits"))
    return (visits.join(people, "person_id", "left_semi")
            .select("visit_id", "person_id", "amount"))


KNOWN_PERSON_SQL = ("SELECT visit_id, person_id, amount FROM (" + LATEST_VISIT_PER_ID_SQL
                    + ") WHERE person_id IN (SELECT person_id FROM (" + CURRENT_PEOPLE_SQL + "))")


# ---------------------------------------------------------------- checks
def data_tests_store_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests, store each test's failing rows as a
    table and report a status per test."""
    wh = job_warehouse(spark, "data_tests")
    visits = _t(spark, data_dir, "visits")
    changes = _t(spark, data_dir, "people_changes")
    current = current_visits(visits)
    tests = [
        DataTest("unique_visit_current", lambda: unique(current, "visit_id")),
        DataTest("not_null_visit_person", lambda: not_null(visits, "person_id")),
        DataTest("accepted_channel",
                 lambda: accepted_values(visits, "channel", ACCEPTED_CHANNELS)),
        DataTest("fk_visit_person", lambda: visits_person_fk_check(spark, data_dir)),
        DataTest("fk_color_code", lambda: staged_foreign_key_check(spark, data_dir)),
        DataTest("not_null_people_updated_at", lambda: not_null(changes, "updated_at")),
    ]
    return run_tests(wh, tests)


DATA_TESTS_SQL = """
WITH cur AS (""" + LATEST_VISIT_PER_ID_SQL + """),
     r AS (
  SELECT 'unique_visit_current' AS test_name,
         (SELECT count(*) FROM (SELECT visit_id FROM cur GROUP BY visit_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_visit_person', (SELECT count(*) FROM visits WHERE person_id IS NULL)
  UNION ALL SELECT 'accepted_channel', (SELECT count(DISTINCT channel) FROM visits
        WHERE channel IS NOT NULL AND channel NOT IN ('web', 'app', 'store', 'phone', 'partner'))
  UNION ALL SELECT 'fk_visit_person', (SELECT count(DISTINCT person_id) FROM visits
        WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM people_changes))
  UNION ALL SELECT 'fk_color_code', (SELECT count(*) FROM staged_rows
        WHERE color_code IS NOT NULL AND color_code <> '' AND color_code NOT IN (SELECT code FROM color_codes))
  UNION ALL SELECT 'not_null_people_updated_at', (SELECT count(*) FROM people_changes WHERE updated_at IS NULL))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""


def visits_model_unit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit test of the current-visits model: fixture input rows (the feed)
    and expected rows (each visit's row from its last batch, found with an
    aggregate and a semi join), showing rows present on only one side.  A
    passing model returns no rows."""
    fixture = _t(spark, data_dir, "visits")
    actual = current_visits(fixture)
    last = fixture.groupBy("visit_id").agg(F.max("batch_no").alias("batch_no"))
    expected = fixture.join(last, ["visit_id", "batch_no"], "left_semi").distinct()
    return unit_test_diff(actual, expected, VISIT_COLUMNS)


# ------------------------------------------------------------- freshness
FRESHNESS_AS_OF = "2025-01-01 00:00:00"


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of every source table from its latest successful load:
    warn after 10 hours, error after a day, as of the start of 2025."""
    loads = _t(spark, data_dir, "source_loads")
    return grade_freshness(loads, ["source_name", "table_name"], "loaded_at",
                           success=F.col("status") == "success", as_of=FRESHNESS_AS_OF,
                           warn_after_seconds=10 * 3600, error_after_seconds=24 * 3600)


FRESHNESS_SQL = """
WITH m AS (SELECT source_name, table_name, max(loaded_at) FILTER (WHERE status = 'success') AS mx
           FROM source_loads GROUP BY source_name, table_name)
SELECT source_name, table_name, mx AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(mx)) / 1e6) AS BIGINT) AS age_seconds,
       CASE WHEN mx IS NULL OR epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(mx) > 86400e6 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(mx) > 36000e6 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""


def relation_last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current visits and people tables, then report each stored
    table's last write time (from its files) and the time of observation."""
    wh = job_warehouse(spark, "relation_last_modified")
    materialize_table(wh, "visits_current", current_visits(_t(spark, data_dir, "visits")))
    materialize_table(wh, "people_current",
                      current_people(_t(spark, data_dir, "people_changes")))
    return last_modified(wh, ["visits_current", "people_current"])


# --------------------------------------------------------------- profiles
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw tables with position, type, row count and
    NULL count (one aggregate per table)."""
    return profile_columns({t: _t(spark, data_dir, t) for t in RAW_TABLES})


def table_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per column of the large raw tables
    (HyperLogLog++, within about 1% typically)."""
    return profile_distinct({t: _t(spark, data_dir, t) for t in LARGE_RAW_TABLES})


# ----------------------------------------------------------------- models
def sql_model_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user SELECT over the tables run as a model and stored: per state,
    current visit records of current active people and their spend."""
    wh = job_warehouse(spark, "sql_model_passthrough")
    model = spark.sql(
        """
        WITH v AS (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY batch_no DESC) AS rn
                   FROM {visits}),
             p AS (SELECT person_id, is_active FROM {people})
        SELECT v.state, count(*) AS n_visits, sum(v.amount) AS total_amount
        FROM v JOIN p ON v.person_id = p.person_id
        WHERE v.rn = 1 AND p.is_active
        GROUP BY v.state
        """,
        visits=_t(spark, data_dir, "visits"),
        people=current_people(_t(spark, data_dir, "people_changes")))
    return materialize_table(wh, "active_visits_by_state", model)


SQL_MODEL_SQL = """
WITH v AS (""" + LATEST_VISIT_PER_ID_SQL + """), p AS (""" + CURRENT_PEOPLE_SQL + """)
SELECT v.state, count(*) AS n_visits, sum(v.amount) AS total_amount
FROM v JOIN p ON v.person_id = p.person_id WHERE p.is_active GROUP BY v.state
"""


def visits_bucketed_person_totals(spark: SparkSession, data_dir: str,
                                  num_buckets: int = 8) -> DataFrame:
    """Current visits and spend per current person who has visits, joined
    from visits and people tables both stored in ``num_buckets`` buckets by
    person_id: the join and the aggregation read co-located buckets, so
    neither side is shuffled however large the tables grow."""
    wh = job_warehouse(spark, "visits_bucketed_person_totals", catalog=True)
    wh.publish("visits_by_person", current_visits(_t(spark, data_dir, "visits")),
               bucket_by=["person_id"], num_buckets=num_buckets)
    wh.publish("people_by_person", current_people(_t(spark, data_dir, "people_changes")),
               bucket_by=["person_id"], num_buckets=num_buckets)
    v = wh.read("visits_by_person")
    p = wh.read("people_by_person").select("person_id")
    return (v.join(p, "person_id").groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


BUCKETED_PERSON_TOTALS_SQL = """
SELECT v.person_id, count(*) AS n_visits, CAST(sum(v.amount) AS DECIMAL(28,2)) AS total_amount
FROM (""" + LATEST_VISIT_PER_ID_SQL + """) v JOIN (""" + CURRENT_PEOPLE_SQL + """) p
  ON v.person_id = p.person_id
GROUP BY v.person_id
"""


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the warehouse's tables that could be declared as foreign keys."""
    tables = {name: _t(spark, data_dir, name) for name in ("staged_rows", "color_codes", "source_loads", "people_removals")}
    return key_candidates.foreign_key_candidates({
        "visits_current_table": current_visits(_t(spark, data_dir, "visits")),
        "people_current_table": current_people(_t(spark, data_dir, "people_changes")), **tables})
