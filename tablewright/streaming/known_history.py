"""The history of people, and what was known of it at any earlier moment.

Late changes alter the past: a version may end earlier than was thought, or one
may turn up between two others.  Each version is kept with the period in which
it was known in this form, so that a report can be repeated as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.operators.key_filter import with_keys_of
from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.plans.people_movement import VALUES, history_of_changes
from tablewright.streaming.loads import run_key

HISTORY = ["person_id", *VALUES, "valid_from", "valid_to", "known_from", "known_to"]

# Each change counts once for every later moment of its person and is sorted several
# times, so a task takes few of them.
CHANGES_PER_TASK = 50_000


def history_as_known(changes: DataFrame) -> DataFrame:
    """Versions of people with the periods in which they were known.

    What was known of a person changes only when one of their changes is loaded.
    For each of these moments the history is built from the changes so far, so
    the work grows with the square of one person's changes and in proportion to
    the persons.  Equal rows of successive moments then join to one period."""
    moments = (changes.select("person_id", F.col("loaded_at").alias("known")).distinct()
               .withColumn("until", F.lead("known").over(Window.partitionBy("person_id").orderBy("known"))))
    so_far = moments.join(changes, "person_id").where("loaded_at <= known")
    versions = history_of_changes(so_far, ("person_id", "known", "until"))
    form = F.struct(*VALUES, "valid_to")
    one = Window.partitionBy("person_id", "valid_from").orderBy("known")
    goes_on = F.lag("until").over(one).eqNullSafe(F.col("known")) & F.lag(form).over(one).eqNullSafe(form)
    periods = versions.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(one))
    return (periods.groupBy("person_id", "valid_from", "period", *VALUES, "valid_to")
            .agg(F.min("known").alias("known_from"), F.max_by("until", "known").alias("known_to")).select(*HISTORY))


def known_history_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Keep table ``known_history`` from a stream of changes: all that has
    arrived since the last call.

    A portion is stored first; then the persons in it get their rows anew, from
    all their stored changes.  So it does not matter how the stream is cut, and a
    portion that is sent again after a stop changes nothing."""
    landed = IncrementalTable(wh, "changes", strategy="append")
    history = IncrementalTable(wh, "known_history", strategy="delete+insert", unique_key="person_id")

    def take(portion: DataFrame, number: int) -> None:
        key = run_key(checkpoint, number)
        landed.apply(portion, key)
        stored = landed.read()
        # Persons stay together, so this is the only shuffle of their changes.
        changes = with_keys_of(stored, portion, ["person_id"]).repartition(stored.count() // CHANGES_PER_TASK + 1, "person_id")
        history.apply(history_as_known(changes), key)

    (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# The history of each moment in full, by (person, moment), and its periods.
KNOWN_HISTORY_SQL = """
WITH k AS (SELECT person_id, known, lead(known) OVER (PARTITION BY person_id ORDER BY known) AS until
           FROM (SELECT DISTINCT person_id, loaded_at AS known FROM people_changes)),
     r AS (SELECT k.known, k.until, c.*, coalesce(updated_at, loaded_at) AS moment FROM k JOIN people_changes c USING (person_id) WHERE loaded_at <= known),
     o AS (SELECT *, row(first_name, last_name, email, gender, ip_address, full_name, is_active)::VARCHAR AS vals FROM r
           QUALIFY row_number() OVER (PARTITION BY person_id, known, moment ORDER BY loaded_at DESC, change_id DESC) = 1),
     p AS (SELECT *, lag(op) OVER w AS prev_op, lag(vals) OVER w AS prev_vals FROM o WINDOW w AS (PARTITION BY person_id, known ORDER BY moment)),
     m AS (SELECT *, lead(moment) OVER (PARTITION BY person_id, known ORDER BY moment) AS valid_to FROM p
           WHERE op = 'delete' OR prev_op IS NULL OR prev_op = 'delete' OR vals <> prev_vals),
     h AS (SELECT *, vals || coalesce(valid_to::VARCHAR, '-') AS form FROM m WHERE op <> 'delete'),
     g AS (SELECT *, lag(until) OVER w IS NOT DISTINCT FROM known AND lag(form) OVER w = form AS goes_on FROM h WINDOW w AS (PARTITION BY person_id, moment ORDER BY known)),
     n AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY person_id, moment ORDER BY known) AS period FROM g)
SELECT person_id, first_name, last_name, email, gender, ip_address, full_name, is_active, moment AS valid_from, valid_to,
       min(known) AS known_from, CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS known_to
FROM n GROUP BY person_id, first_name, last_name, email, gender, ip_address, full_name, is_active, moment, valid_to, period
"""
