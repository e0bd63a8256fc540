"""The spend of all visits in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.running import running_totals
from tablewright.plans.common import job_warehouse
from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL, current_visits
from tablewright.sources import read_table


def visits_spend_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current visit record with its place in order of time, and the total
    spend reached with it."""
    visits = current_visits(read_table(spark, data_dir, "visits")).select("visit_id", "updated_at", "amount")
    return running_totals(job_warehouse(spark, "visits_spend_ledger"), "ranges", visits, ["updated_at", "visit_id"], "amount")


SPEND_LEDGER_SQL = f"""
SELECT visit_id, updated_at, amount, row_number() OVER w AS position, CAST(coalesce(sum(amount) OVER w, 0) AS DECIMAL(28,2)) AS running_amount
FROM ({LATEST_VISIT_PER_ID_SQL}) WINDOW w AS (ORDER BY updated_at, visit_id ROWS UNBOUNDED PRECEDING)
"""
