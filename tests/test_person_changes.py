"""Daily changes of people write the changed persons alone."""

from __future__ import annotations

from tablewright.operators.models import IncrementalTable
from tablewright.plans.common import job_warehouse
from tablewright.plans.people import PEOPLE_COLUMNS, apply_person_changes


def changes(spark, rows):
    """Made-up changes ``(change_id, person_id, op, first_name)``."""
    others = [f"cast(null as {'boolean' if c == 'is_active' else 'timestamp_ntz' if c == 'updated_at' else 'string'}) {c}"
              for c in PEOPLE_COLUMNS if c not in ("person_id", "first_name")]
    return spark.createDataFrame(rows, "change_id bigint, person_id bigint, op string, first_name string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' loaded_at", *others)


def test_a_day_writes_only_the_persons_that_it_changes(spark):
    table = IncrementalTable(job_warehouse(spark, "person_changes"), "people", strategy=apply_person_changes, unique_key="person_id", on_schema_change=None)
    table.apply(changes(spark, [(i, i, "upsert", "a") for i in range(200)]), "1")
    first = set(table.read().inputFiles())
    days = [[(300, 1, "upsert", "b"), (301, 2, "delete", "a"), (302, 500, "upsert", "new")], [(400, 2, "upsert", "back"), (401, 1, "delete", "b"), (402, 999, "delete", "x")]]
    for day, rows in enumerate(days, 2):
        assert table.apply(changes(spark, rows), str(day)).rows_written <= 2
    found = {r["person_id"]: r["first_name"] for r in table.read().collect()}
    assert found == {i: "a" for i in range(200) if i != 1} | {2: "back", 500: "new"}
    assert first <= set(table.read().inputFiles())
