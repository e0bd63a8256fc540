"""The visits models: current state, stored layouts and reports.

``visits`` is a weekly batch feed: batch 0 is the initial full load, then one
batch per week.  A visit record repeats when a later batch corrects it, and
rows repeated within one batch are identical.  The *current* state of the
feed is, per ``visit_id``, its row from the greatest ``batch_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.functions import bool_or, last_day, listagg
from tablewright.functions.scalar import add_months_date, date_trunc, dateadd
from tablewright.operators.models import materialize_table
from tablewright.plans.common import job_warehouse, latest_per_key
from tablewright.sources import empty_like, read_table

VISIT_COLUMNS = ["visit_id", "batch_no", "loaded_at", "state", "county", "city", "person_id",
                 "last_visit_date", "visit_count", "amount", "updated_at", "channel", "notes"]

# The channels a visit may come through.
ACCEPTED_CHANNELS = ["web", "app", "store", "phone", "partner"]


# ------------------------------------------------------------------ models
def current_visits(visits: DataFrame) -> DataFrame:
    """Per visit_id, its row from the greatest batch_no (repeats count once)."""
    return latest_per_key(visits, ["visit_id"], [F.col("batch_no").desc()]).select(*VISIT_COLUMNS)


LATEST_VISIT_PER_ID_SQL = """
SELECT visit_id, batch_no, loaded_at, state, county, city, person_id, last_visit_date,
       visit_count, amount, updated_at, channel, notes
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY batch_no DESC) AS rn
      FROM visits) WHERE rn = 1
"""


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits")


def visits_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the current visits table; replaces any earlier build."""
    wh = job_warehouse(spark, "visits_current_table")
    return materialize_table(wh, "visits_current", current_visits(_visits(spark, data_dir)))


def visits_partitioned_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits stored partitioned by state (NULL state in its own
    partition), so that a filter on state reads only that folder."""
    wh = job_warehouse(spark, "visits_partitioned_build")
    return materialize_table(wh, "visits_by_state", current_visits(_visits(spark, data_dir)),
                             partition_by=["state"])


def visits_bucketed_build(spark: SparkSession, data_dir: str, num_buckets: int = 8) -> DataFrame:
    """Current visits stored in ``num_buckets`` buckets by person_id, so joins
    on person_id with a table bucketed the same way plan no shuffle.  The
    bucket spec is kept with the catalog table."""
    wh = job_warehouse(spark, "visits_bucketed_build", catalog=True)
    return materialize_table(wh, "visits_by_person", current_visits(_visits(spark, data_dir)),
                             bucket_by=["person_id"], num_buckets=num_buckets)


def visits_empty_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: the current-visits model over a zero-row input of the same
    schema, stored as a typed empty table."""
    wh = job_warehouse(spark, "visits_empty_build")
    empty_input = empty_like(_visits(spark, data_dir))
    return materialize_table(wh, "visits_current_empty", current_visits(empty_input))


EMPTY_BUILD_SQL = "SELECT * FROM (" + LATEST_VISIT_PER_ID_SQL + ") WHERE false"


# ----------------------------------------------------------------- reports
def top_places_by_visits(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` places (state, county, city) with the most current visit
    records, ties by the place in binary order.  Aggregates first, so only
    one row per place reaches the top-k."""
    cur = current_visits(_visits(spark, data_dir))
    places = (cur.where(F.col("state").isNotNull() & F.col("county").isNotNull()
                        & F.col("city").isNotNull())
              .groupBy("state", "county", "city").agg(F.count(F.lit(1)).alias("n_visits")))
    top = places.orderBy(F.col("n_visits").desc(), "state", "county", "city").limit(n)
    w = Window.orderBy(F.col("n_visits").desc(), "state", "county", "city")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "state", "county", "city", "n_visits")


TOP_PLACES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_visits DESC, state, county, city) AS INTEGER) AS rank,
       state, county, city, n_visits
FROM (SELECT state, county, city, count(*) AS n_visits
      FROM (""" + LATEST_VISIT_PER_ID_SQL + """)
      WHERE state IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL
      GROUP BY state, county, city)
ORDER BY n_visits DESC, state, county, city LIMIT 20
"""


def visits_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` current visit records by visit_id (a top-k, not a sort
    of the whole table)."""
    return current_visits(_visits(spark, data_dir)).orderBy("visit_id").limit(n)


PREVIEW_SQL = "SELECT * FROM (" + LATEST_VISIT_PER_ID_SQL + ") ORDER BY visit_id LIMIT 10"


def visits_refund_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular data test: current records with a negative amount (the test
    fails when any row is returned)."""
    cur = current_visits(_visits(spark, data_dir))
    return cur.where(F.col("amount") < 0).select("visit_id", "batch_no", "amount")


REFUND_SQL = ("SELECT visit_id, batch_no, amount FROM (" + LATEST_VISIT_PER_ID_SQL
              + ") WHERE amount < 0")


def visits_channel_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel values outside the accepted list, with their row counts;
    NULL passes, '' and case or space variants do not."""
    v = _visits(spark, data_dir)
    return (v.where(F.col("channel").isNotNull() & ~F.col("channel").isin(ACCEPTED_CHANNELS))
            .groupBy("channel").agg(F.count(F.lit(1)).alias("n_rows")))


CHANNEL_SQL = """
SELECT channel, count(*) AS n_rows FROM visits
WHERE channel IS NOT NULL AND channel NOT IN ('web', 'app', 'store', 'phone', 'partner')
GROUP BY channel
"""


def state_amount_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per state (NULL its own group) in cents as a 36-digit
    integer; exact decimal arithmetic, NULL when no amount is known."""
    v = _visits(spark, data_dir)
    cents = (F.col("amount") * F.lit(100)).cast("decimal(36,0)")
    return v.groupBy("state").agg(F.sum(cents).cast("decimal(36,0)").alias("total_cents"))


STATE_CENTS_SQL = """
SELECT state, CAST(sum(CAST(amount * 100 AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_cents
FROM visits GROUP BY state
"""


def first_last_batch_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places of the initial load and of the last weekly batch
    (NULL parts compare equal for this distinctness)."""
    v = _visits(spark, data_dir)
    last = v.agg(F.max("batch_no")).scalar()
    return (v.where((F.col("batch_no") == 0) | (F.col("batch_no") == last))
            .select("state", "county", "city").distinct())


FIRST_LAST_PLACES_SQL = """
SELECT DISTINCT state, county, city FROM visits
WHERE batch_no = 0 OR batch_no = (SELECT max(batch_no) FROM visits)
"""


def visits_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the current records: row count, rows with a person, last
    update, a representative city (the smallest), a refund flag and total."""
    cur = current_visits(_visits(spark, data_dir))
    return cur.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("person_id").alias("n_with_person"),
        F.max("updated_at").alias("last_update"),
        F.min("city").alias("any_city"),
        bool_or(F.col("amount") < 0).alias("has_refund"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


STATE_SUMMARY_SQL = """
SELECT state, count(*) AS n_rows, count(person_id) AS n_with_person,
       max(updated_at) AS last_update, min(city) AS any_city,
       coalesce(bool_or(amount < 0), false) AS has_refund,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (""" + LATEST_VISIT_PER_ID_SQL + """) GROUP BY state
"""


def state_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, its distinct cities in binary order joined by ','.

    Reduced to distinct (state, city) pairs first, so the string built per
    state is bounded by that state's number of cities, however many rows a
    hot state holds."""
    cur = current_visits(_visits(spark, data_dir)).where(F.col("state").isNotNull())
    pairs = cur.select("state", "city").distinct()
    return pairs.groupBy("state").agg(
        listagg("city", ",", order_by="city").alias("cities"))


STATE_CITY_LIST_SQL = """
SELECT state, string_agg(city, ',' ORDER BY city) AS cities
FROM (SELECT DISTINCT state, city FROM (""" + LATEST_VISIT_PER_ID_SQL + """) WHERE state IS NOT NULL)
GROUP BY state
"""


def state_top_cities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per state, its ``k`` most visited cities (ties by city) joined by ','
    from most to least rows.  Counted per (state, city) first; the ranking
    window then sees one row per city."""
    cur = current_visits(_visits(spark, data_dir))
    counts = (cur.where(F.col("state").isNotNull() & F.col("city").isNotNull())
              .groupBy("state", "city").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("state").orderBy(F.col("n").desc(), F.col("city"))
    top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return top.groupBy("state").agg(listagg("city", ",", order_by="r").alias("top_cities"))


STATE_TOP_CITIES_SQL = """
SELECT state, string_agg(city, ',' ORDER BY r) AS top_cities
FROM (SELECT state, city, row_number() OVER (PARTITION BY state ORDER BY n DESC, city) AS r
      FROM (SELECT state, city, count(*) AS n FROM (""" + LATEST_VISIT_PER_ID_SQL + """)
            WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city))
WHERE r <= 3 GROUP BY state
"""


def visit_date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up dates for current visits: due in 3 calendar months, follow up
    after 36 hours, remind after a year (29 February going to 28 February)."""
    cur = current_visits(_visits(spark, data_dir))
    return cur.select(
        "visit_id",
        add_months_date("last_visit_date", 3).alias("due_date"),
        dateadd("hour", 36, "updated_at").alias("follow_up_at"),
        dateadd("year", 1, "updated_at").alias("reminder_at"))


DATE_ARITHMETIC_SQL = """
SELECT visit_id,
       CAST(last_visit_date + INTERVAL 3 MONTH AS DATE) AS due_date,
       updated_at + INTERVAL 36 HOUR AS follow_up_at,
       updated_at + INTERVAL 1 YEAR AS reminder_at
FROM (""" + LATEST_VISIT_PER_ID_SQL + """)
"""


def visit_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period starts of updated_at and period ends of last_visit_date."""
    cur = current_visits(_visits(spark, data_dir))
    d = F.col("last_visit_date")
    return cur.select(
        "visit_id",
        date_trunc("day", "updated_at").alias("day_start"),
        date_trunc("month", "updated_at").alias("month_start"),
        last_day(d, "month").alias("month_end"),
        last_day(d, "quarter").alias("quarter_end"),
        last_day(d, "year").alias("year_end"),
        last_day(d, "week").alias("week_end"))


PERIOD_BOUNDS_SQL = """
SELECT visit_id,
       CAST(date_trunc('day', updated_at) AS TIMESTAMP) AS day_start,
       CAST(date_trunc('month', updated_at) AS TIMESTAMP) AS month_start,
       CAST(date_trunc('month', last_visit_date) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
       CAST(date_trunc('quarter', last_visit_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       CAST(date_trunc('year', last_visit_date) + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS year_end,
       CAST(date_trunc('week', last_visit_date) + INTERVAL 6 DAY AS DATE) AS week_end
FROM (""" + LATEST_VISIT_PER_ID_SQL + """)
"""


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors present in both the initial load and the last weekly batch."""
    v = _visits(spark, data_dir).where(F.col("person_id").isNotNull())
    last = v.agg(F.max("batch_no")).scalar()
    first = v.where(F.col("batch_no") == 0).select("person_id")
    final = v.where(F.col("batch_no") == last).select("person_id")
    return first.distinct().join(final.distinct(), "person_id", "left_semi")


RETURNING_VISITORS_SQL = """
SELECT DISTINCT person_id FROM visits WHERE batch_no = 0 AND person_id IS NOT NULL
  AND person_id IN (SELECT person_id FROM visits
                    WHERE batch_no = (SELECT max(batch_no) FROM visits) AND person_id IS NOT NULL)
"""


def lapsed_visitors(spark: SparkSession, data_dir: str, second_half_from: int = 26) -> DataFrame:
    """Visitors of the initial load who appear in no batch of the second half
    of the year (batch ``second_half_from`` or later)."""
    v = _visits(spark, data_dir).where(F.col("person_id").isNotNull())
    first = v.where(F.col("batch_no") == 0).select("person_id").distinct()
    later = v.where(F.col("batch_no") >= second_half_from).select("person_id").distinct()
    return first.join(later, "person_id", "left_anti")


LAPSED_VISITORS_SQL = """
SELECT DISTINCT person_id FROM visits WHERE batch_no = 0 AND person_id IS NOT NULL
  AND person_id NOT IN (SELECT person_id FROM visits WHERE batch_no >= 26 AND person_id IS NOT NULL)
"""
