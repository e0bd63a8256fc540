"""Partition-scoped rewrites keep untouched partitions' files; snapshot runs
never rewrite closed history."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse
from tablewright.plans.visits_runs import run_daily_rollup

SCHEMA = "k bigint, state string, v int"


def files_of(warehouse, name: str) -> dict[str, list[str]]:
    """The published files of each partition."""
    files = {}
    for path in warehouse.read(name).inputFiles():
        files.setdefault(path.split("/")[-2], []).append(path)
    return {part: sorted(paths) for part, paths in files.items()}


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.select("k", "state", "v").collect()), key=str)


@pytest.mark.parametrize("strategy", ["merge", "delete+insert"])
def test_only_touched_partitions_are_rewritten(spark, strategy):
    wh = job_warehouse(spark, "test_partition_scope", catalog=True)
    table = IncrementalTable(wh, "t", strategy=strategy, unique_key="k", partition_by=["state"])
    table.apply(spark.createDataFrame([(1, "CA", 1), (2, "NY", 2), (3, "T/X", 3), (4, None, 4)], SCHEMA), "1")
    before = files_of(wh, "t")
    name = wh.register_table("t")
    # Key 2 moves from NY to CA: NY is left empty and must disappear, T/X is untouched.
    run = table.apply(spark.createDataFrame([(2, "CA", 20)], SCHEMA), "2")
    expected = [(1, "CA", 1), (2, "CA", 20), (3, "T/X", 3), (4, None, 4)]
    assert sorted(run.partitions) == ["CA", "NY"]
    after = files_of(wh, "t")
    assert after.keys() == before.keys() - {"state=NY"} and after["state=CA"] != before["state=CA"]
    assert all(after[p] == before[p] for p in after.keys() - {"state=CA"})
    assert rows_of(table.read()) == rows_of(spark.table(name)) == expected
    # The NULL partition is left empty.
    table.apply(spark.createDataFrame([(4, "CA", 40)], SCHEMA), "3")
    assert rows_of(Warehouse(spark, wh.root).read("t")) == expected[:3] + [(4, "CA", 40)]
    assert rows_of(spark.table(name)) == expected[:3] + [(4, "CA", 40)]


def test_stopped_run_leaves_partitioned_table_readable(spark, monkeypatch):
    wh = job_warehouse(spark, "stopped_scope")
    table = IncrementalTable(wh, "t", strategy="merge", unique_key="k", partition_by=["state"])
    table.apply(spark.createDataFrame([(1, "CA", 1), (2, "NY", 2)], SCHEMA), "1")

    def stop(*_):
        raise RuntimeError("stopped before the manifest")

    batch = spark.createDataFrame([(2, "CA", 20)], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(wh, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.apply(batch, "2")
    resumed = Warehouse(spark, wh.root)
    assert rows_of(resumed.read("t")) == [(1, "CA", 1), (2, "NY", 2)]
    again = IncrementalTable(resumed, "t", strategy="merge", unique_key="k", partition_by=["state"])
    assert again.apply(batch, "2").applied and rows_of(again.read()) == [(1, "CA", 1), (2, "CA", 20)]


def test_daily_totals_follow_each_batch(spark, monkeypatch):
    schema = "visit_id bigint, last_visit_date date, state string, amount decimal(18,2), visit_count int"
    day = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    batches = [("1", spark.createDataFrame([(1, day[0], "CA", Decimal(5), 1), (2, day[1], "CA", Decimal(7), 2), (3, None, None, None, None),
                                            (4, day[3], "TX", None, 8)], schema)),
               ("2", spark.createDataFrame([(2, day[2], "CA", Decimal(9), 2), (3, day[0], "CA", Decimal(1), None)], schema))]
    wh = job_warehouse(spark, "daily")
    run_daily_rollup(wh, batches[:1])
    files = lambda: {r[0] for r in wh.read("visits_daily").where("state = 'TX'").select(F.input_file_name()).collect()}
    untouched, publish = files(), wh.publish

    def stop(name, *args, **more):
        if name == "visits_daily":
            raise RuntimeError("stopped between the two writes of a run")
        return publish(name, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "publish", stop)
        with pytest.raises(RuntimeError):
            run_daily_rollup(wh, batches)
    got = {(r[0], r[1]): (r[2], r[3] and int(r[3]), r[4]) for r in run_daily_rollup(wh, batches).collect()}
    assert got == {(day[0], "CA"): (2, 6, 1), (day[2], "CA"): (1, 9, 2), (day[3], "TX"): (1, None, 8)}
    assert files() == untouched
