"""Visit records and persons as both were at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.plans.people_history import VISIT_RECORD_HISTORY_SQL
from tablewright.plans.people_movement import CHANGE_HISTORY_SQL


def unbroken(history: DataFrame, key: str) -> DataFrame:
    """``history`` (versions with ``valid_from`` and ``valid_to``) and a row for
    each period of a known key without a version, whose other columns are NULL.
    A NULL ``starts`` or ``ends`` has no bound."""
    line = Window.partitionBy(key).orderBy("valid_from")
    placed = history.select(key, F.struct("*").alias("version"), "valid_from", "valid_to", F.lead("valid_from").over(line).alias("after"),
                            F.lag("valid_from").over(line).alias("before"))
    nobody = F.lit(None).cast(placed.schema["version"].dataType)
    period = lambda version, starts, ends: F.struct(version.alias("version"), starts.alias("starts"), ends.alias("ends"))
    periods = F.array(
        F.when(F.col("before").isNull(), period(nobody, F.lit(None).cast("timestamp_ntz"), F.col("valid_from"))),
        period(F.col("version"), F.col("valid_from"), F.col("valid_to")),
        F.when(F.col("valid_to").isNotNull() & (F.col("after").isNull() | (F.col("after") > F.col("valid_to"))), period(nobody, F.col("valid_to"), F.col("after"))))
    return placed.select(key, F.explode(F.array_compact(periods)).alias("p")).select(key, "p.*")


def with_person_versions(records: DataFrame, people: DataFrame) -> DataFrame:
    """Each version in ``records``, cut where the version of its person changes.

    The persons' periods cover all time, so one equality join with a condition on
    the bounds gives every piece once, those without a person too.  A person has
    few versions; one with very many records is split by adaptive execution."""
    persons = unbroken(people, "person_id").withColumnRenamed("person_id", "of")
    meets = ((F.col("of") == F.col("person_id")) & (F.col("starts").isNull() | F.col("valid_to").isNull() | (F.col("starts") < F.col("valid_to")))
             & (F.col("ends").isNull() | (F.col("ends") > F.col("valid_from"))))
    return records.join(persons, meets, "left").select(
        "scd_id", "visit_id", "person_id", "state", F.col("amount").cast("decimal(20,4)").alias("amount"),
        F.col("version.valid_from").alias("person_from"), "version.email", "version.is_active",
        F.greatest("valid_from", "starts").alias("valid_from"), F.least("valid_to", "ends").alias("valid_to"))


# Each record version cut at every bound of its person's versions; a piece then
# looks up the version that holds at its start.
VISIT_PERSON_HISTORY_SQL = f"""
WITH v AS ({VISIT_RECORD_HISTORY_SQL}), p AS ({CHANGE_HISTORY_SQL}),
     bounds AS (SELECT person_id, valid_from AS cut FROM p UNION SELECT person_id, valid_to FROM p WHERE valid_to IS NOT NULL),
     cuts AS (SELECT scd_id, valid_from AS cut FROM v
              UNION SELECT scd_id, cut FROM v JOIN bounds USING (person_id) WHERE cut > valid_from AND (valid_to IS NULL OR cut < valid_to)),
     pieces AS (SELECT v.* EXCLUDE (valid_from, valid_to), cut AS a,
                       coalesce(lead(cut) OVER (PARTITION BY scd_id ORDER BY cut), v.valid_to) AS b FROM cuts JOIN v USING (scd_id))
SELECT scd_id, visit_id, pieces.person_id, state, CAST(amount AS DECIMAL(20,4)) AS amount, p.valid_from AS person_from, email, is_active,
       a AS valid_from, b AS valid_to
FROM pieces LEFT JOIN p ON p.person_id = pieces.person_id AND p.valid_from <= a AND (p.valid_to IS NULL OR p.valid_to > a)
"""
