"""Events with their properties as typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.json_columns import json_fields, with_json_columns
from tablewright.operators.models import materialize_table
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse
from tablewright.sources import read_table


def store_event_columns(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Store table ``events`` with the fields of ``props`` as columns, and table
    ``events_unreadable`` with the props that are no JSON object."""
    unreadable = F.col("props").isNotNull() & json_fields(F.col("props")).isNull()
    materialize_table(wh, "events_unreadable", events.where(unreadable).select("event_id", "props"))
    return materialize_table(wh, "events", with_json_columns(events, "props"))


def events_props_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events, with one typed column for each property that occurs."""
    events = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type", "value", "props")
    return store_event_columns(job_warehouse(spark, "events_props_columns"), events)


# For events whose only property is k, a whole number.
EVENTS_WITH_K_SQL = """
SELECT event_id, ts, user_id, event_type, value, CASE WHEN json_valid(props) THEN CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k FROM events
"""
