"""Rules that stop a write and leave the table as it was."""

from __future__ import annotations

import pytest

from tablewright.operators.constraints import ConstraintError, Constraints, ForeignKey
from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.session import new_run_dir

SCHEMA = "id bigint, color string"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_dir(spark, "test_constraints"))


def test_broken_rules_leave_the_old_table(spark, warehouse):
    colors = spark.createDataFrame([("red",), ("blue",)], "name string")
    rules = Constraints(not_null=["color"], primary_key=["id"], foreign_keys=[ForeignKey("color", colors, "name")])
    warehouse.publish("t", spark.createDataFrame([(1, "red"), (2, "blue")], SCHEMA), constraints=rules)
    bad = spark.createDataFrame([(3, "red"), (3, "pink"), (None, "red"), (None, None)], SCHEMA)
    with pytest.raises(ConstraintError) as broken:
        warehouse.publish("t", bad, constraints=rules)
    assert broken.value.violations == {"not null color": 1, "not null id": 2, "primary key id": 2, "foreign key color": 1}
    assert sorted(tuple(r) for r in warehouse.read("t").collect()) == [(1, "red"), (2, "blue")]
    folders = [n for n in warehouse.fs.list_names(f"{warehouse.root}/t") if not n.startswith("_")]
    assert len(folders) == 1


def test_an_appended_row_may_not_repeat_a_stored_key(spark, warehouse):
    table = IncrementalTable(warehouse, "t", strategy="append", constraints=Constraints(primary_key=["id"]))
    table.apply(spark.createDataFrame([(1, "red")], SCHEMA), "first")
    with pytest.raises(ConstraintError):
        table.apply(spark.createDataFrame([(1, "blue")], SCHEMA), "second")
    assert not table.applied("second")
    table.apply(spark.createDataFrame([(2, "blue")], SCHEMA), "second")
    assert table.read().count() == 2


def test_partitioned_and_empty_tables(spark, warehouse):
    rules = Constraints(not_null=["color"], primary_key=["id"])
    warehouse.publish("p", spark.createDataFrame([(1, "red"), (2, "red")], SCHEMA), partition_by=["color"], constraints=rules)
    with pytest.raises(ConstraintError):
        warehouse.publish("p", spark.createDataFrame([(1, None)], SCHEMA), partition_by=["color"], constraints=rules)
    assert warehouse.read("p").count() == 2
    warehouse.publish("p", spark.createDataFrame([], SCHEMA), constraints=rules)
    assert warehouse.read("p").count() == 0
