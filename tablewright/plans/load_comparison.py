"""What different ways of loading the visits leave behind."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.compare import differences
from tablewright.plans import visits_runs
from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL, VISIT_COLUMNS, current_visits, visits_current_table

LOADS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "visits_high_water_load": visits_runs.visits_high_water_load,
    "visits_late_lookback": visits_runs.visits_late_lookback,
    "visits_merge_update_columns": visits_runs.visits_merge_update_columns,
}


def load_targets_compare(spark: SparkSession, data_dir: str, loads: dict[str, Callable[[SparkSession, str], DataFrame]] | None = None) -> DataFrame:
    """Every record that a load lost or left stale, against a full rebuild.

    The loads write tables of their own, so they run side by side.  Of several
    rows of a record the one of the last batch counts."""
    loads = loads or LOADS
    with ThreadPoolExecutor(len(loads)) as pool:
        targets = dict(zip(loads, pool.map(lambda load: load(spark, data_dir), loads.values())))
    return differences(visits_current_table(spark, data_dir), {name: current_visits(rows) for name, rows in targets.items()}, "visit_id")


def _against_rebuild(name: str, target_sql: str) -> str:
    changed = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in VISIT_COLUMNS)
    return f"""SELECT '{name}' AS target, coalesce(a.visit_id, b.visit_id) AS visit_id,
       CASE WHEN b.visit_id IS NULL THEN 'missing' WHEN a.visit_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       CASE WHEN a.visit_id = b.visit_id THEN concat_ws(',', {changed}) END AS differing_columns
FROM ({LATEST_VISIT_PER_ID_SQL}) a
FULL JOIN (SELECT * FROM ({target_sql}) QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY batch_no DESC) = 1) b ON a.visit_id = b.visit_id
WHERE a.visit_id IS NULL OR b.visit_id IS NULL OR concat_ws(',', {changed}) <> ''"""


LOAD_DIFFERENCES_SQL = " UNION ALL ".join(_against_rebuild(name, sql) for name, sql in (
    ("visits_high_water_load", visits_runs.HIGH_WATER_ROWS_SQL), ("visits_late_lookback", visits_runs.LATE_LOOKBACK_ROWS_SQL),
    ("visits_merge_update_columns", visits_runs.MERGE_UPDATE_COLUMNS_SQL)))
