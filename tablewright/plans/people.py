"""The people models, built from the people change feed.

``people_changes`` delivers one row per version of a person.  Arrival order
defines the source state: per person_id the row with the greatest
``(loaded_at, change_id)`` wins, even when its ``updated_at`` is older than
the previous version's, and a winning ``delete`` means the person has left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import (after_first, bool_to_text, concat, length, md5_hex,
                                   position, replace, right)
from tablewright.functions.scalar import datediff
from tablewright.operators.checks import unique
from tablewright.operators.incremental import by_key
from tablewright.operators.models import IncrementalTable, materialize_table, materialize_view
from tablewright.operators.snapshots import VERSION_TIME_FORMAT, version_id
from tablewright.plans.common import job_warehouse, latest_per_key
from tablewright.sources import read_table, table_path

PEOPLE_COLUMNS = ["person_id", "first_name", "last_name", "email", "gender", "ip_address",
                  "full_name", "is_active", "updated_at"]

PEOPLE_COMMENTS = {
    "person_id": "natural key of the person",
    "first_name": "first name as delivered",
    "last_name": "last name as delivered; may be NULL",
    "email": "email address as delivered, not normalised",
    "gender": "gender as delivered",
    "ip_address": "IPv4 or IPv6 address text",
    "full_name": "full name, filled by the source from July 2024 on",
    "is_active": "whether the person is active",
    "updated_at": "the source's updated-at of this version",
}


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per person_id, the change row that arrived last (ties by change_id)."""
    return latest_per_key(changes, ["person_id"],
                          [F.col("loaded_at").desc(), F.col("change_id").desc()])


def current_people(changes: DataFrame) -> DataFrame:
    """The people source as of the latest arrival: deletes leave persons out."""
    return latest_changes(changes).where(F.col("op") != "delete").select(*PEOPLE_COLUMNS)


CURRENT_PEOPLE_SQL = """
SELECT person_id, first_name, last_name, email, gender, ip_address, full_name, is_active, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                   ORDER BY loaded_at DESC, change_id DESC) AS rn
      FROM people_changes) WHERE rn = 1 AND op <> 'delete'
"""


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_changes")


def people_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the stored ``people_current`` table, with table and
    column comments in the catalog."""
    wh = job_warehouse(spark, "people_current_table", catalog=True)
    return materialize_table(wh, "people_current", current_people(_changes(spark, data_dir)),
                             comment="current state of every person from the change feed",
                             column_comments=PEOPLE_COMMENTS, register=True)


def people_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current people state as a catalog view over the feed;
    nothing is stored and each read sees the feed as it is then."""
    wh = job_warehouse(spark, "people_current_view", catalog=True)
    sql = CURRENT_PEOPLE_SQL.replace(
        "FROM people_changes", f"FROM parquet.`{table_path(data_dir, 'people_changes')}`")
    return materialize_view(wh, "people_current", sql,
                            comment="current state of every person, computed at read time")


def people_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current people per first name.  The current-people model is inlined
    (composed lazily, never stored); the counts are stored and published
    through a view."""
    wh = job_warehouse(spark, "people_name_counts", catalog=True)
    counts = (_changes(spark, data_dir).transform(current_people)
              .groupBy("first_name").agg(F.count(F.lit(1)).alias("ct")))
    materialize_table(wh, "people_name_counts", counts)
    return materialize_view(wh, "people_name_counts_v", wh.source_sql("people_name_counts"))


NAME_COUNTS_SQL = ("SELECT first_name, count(*) AS ct FROM (" + CURRENT_PEOPLE_SQL
                   + ") GROUP BY first_name")


def people_email_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses (compared exactly) shared by several current people."""
    return unique(current_people(_changes(spark, data_dir)), "email", "n_records")


EMAIL_UNIQUE_SQL = ("SELECT email, count(*) AS n_records FROM (" + CURRENT_PEOPLE_SQL
                    + ") WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1")


def people_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of current people under the warehouse's rule that an
    empty string is NULL."""
    p = current_people(_changes(spark, data_dir))
    return p.select(
        "person_id",
        concat("first_name", F.lit(" "), "last_name").alias("display_name"),
        length("email").alias("email_length"),
        position("@", "email").alias("at_position"),
        after_first("email", "@").alias("email_domain"),
        replace("email", "@example.com", None).alias("email_local"),
        right("ip_address", 3).alias("ip_tail"),
        md5_hex("email").alias("email_hash"),
        bool_to_text("is_active").alias("active_text"))


TEXT_FUNCTIONS_SQL = """
WITH p AS (SELECT person_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
                  nullif(email, '') AS email, nullif(ip_address, '') AS ip_address, is_active
           FROM (""" + CURRENT_PEOPLE_SQL + """))
SELECT person_id,
       nullif(concat_ws('', first_name, CASE WHEN first_name IS NULL AND last_name IS NULL
                                             THEN NULL ELSE ' ' END, last_name), '') AS display_name,
       CAST(length(email) AS INTEGER) AS email_length,
       CAST(strpos(email, '@') AS INTEGER) AS at_position,
       nullif(CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END, '')
         AS email_domain,
       nullif(replace(email, '@example.com', ''), '') AS email_local,
       nullif(right(ip_address, 3), '') AS ip_tail,
       md5(email) AS email_hash,
       upper(CAST(is_active AS VARCHAR)) AS active_text
FROM p
"""


def load_delay_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a change's updated_at to its arrival in six units, each
    rounded up (see :func:`tablewright.functions.datediff`)."""
    c = _changes(spark, data_dir).dropDuplicates(["change_id"])
    a, b = F.col("updated_at"), F.col("loaded_at")
    return c.select("change_id", *[datediff(a, b, u).alias(f"diff_{u}")
                                   for u in ("second", "minute", "hour", "day", "month", "year")])


LOAD_DELAY_SQL = """
WITH c AS (SELECT DISTINCT change_id, updated_at AS a, loaded_at AS b FROM people_changes),
     m AS (SELECT change_id, a, b,
                  epoch_us(b) - epoch_us(a) AS us,
                  CAST(a AS DATE) AS da, CAST(b AS DATE) AS db FROM c),
     f AS (SELECT *,
                  (year(db) - year(da)) * 12 + month(db) - month(da) AS whole,
                  (day(db) = day(da)) OR (db = last_day(db) AND da = last_day(da)) AS aligned
           FROM m)
SELECT change_id,
       CAST(ceil(us / 1e6) AS BIGINT) AS diff_second,
       CAST(ceil(us / 6e7) AS BIGINT) AS diff_minute,
       CAST(ceil(us / 3.6e9) AS BIGINT) AS diff_hour,
       CAST(db - da AS BIGINT) AS diff_day,
       CAST(ceil(CASE WHEN aligned THEN whole ELSE whole + (day(db) - day(da)) / 31.0 END) AS BIGINT)
         AS diff_month,
       CAST(ceil(CASE WHEN aligned THEN whole ELSE whole + (day(db) - day(da)) / 31.0 END / 12.0)
            AS BIGINT) AS diff_year
FROM f
"""


def snapshot_version_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version id the people history gives each delivered change row:
    MD5 of person_id and updated_at (``yyyy-MM-ddTHH:mm:ss.SSSSSS``)."""
    c = _changes(spark, data_dir).dropDuplicates(["change_id"])
    return c.select("change_id", "person_id",
                    version_id(F.col("person_id").cast("string"),
                               F.date_format("updated_at", VERSION_TIME_FORMAT)).alias("version_id"))


VERSION_ID_SQL = """
SELECT DISTINCT change_id, person_id,
       md5(CAST(person_id AS VARCHAR) || '|' ||
           coalesce(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f'), '')) AS version_id
FROM people_changes
"""


# -------------------------------------------------------- daily changes
@by_key
def apply_person_changes(target: DataFrame | None, batch: DataFrame, unique_key=None,
                         predicates=None, **_) -> DataFrame:
    """Change-feed strategy: per person the last arrived row of the batch
    decides; ``delete`` removes the person, anything else replaces or
    inserts it."""
    last = latest_changes(batch)
    upserts = last.where(F.col("op") != "delete").select(*PEOPLE_COLUMNS)
    if target is None:
        return upserts
    kept = target.join(last.select("person_id"), "person_id", "left_anti")
    return kept.unionByName(upserts)


def people_current_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep ``people_current`` up to date by applying each calendar day's
    changes in day order; a rerun of an applied day changes nothing."""
    wh = job_warehouse(spark, "people_current_incremental")
    changes = _changes(spark, data_dir).withColumn("load_day", F.to_date("loaded_at"))
    from tablewright.plans.common import stage_batches
    days = stage_batches(wh, changes, "load_day", "people_feed")
    table = IncrementalTable(wh, "people_current", strategy=apply_person_changes,
                             unique_key="person_id", on_schema_change=None)
    for key, batch in days:
        table.apply(batch.drop("load_day"), key)
    last_key, last_batch = days[-1]
    assert not table.apply(last_batch.drop("load_day"), last_key).applied
    return table.read()
