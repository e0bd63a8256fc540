"""Runs on a table kept by key write the rows of the batch's keys alone."""

from __future__ import annotations

import pytest

from tablewright.operators.incremental import by_key, delete_insert, merge
from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse

SCHEMA = "k bigint, state string, v int"
FIRST = [(i, "CA", i) for i in range(1, 1001)] + [(None, "NY", 0)]
BATCHES = [[(2, "TX", 20), (1001, "TX", 7), (None, "TX", 1)], [(2, "NV", 21), (900, "NV", 5)], [(1001, "CA", 8), (1002, "CA", 9)]]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("k", "state", "v").collect()), key=str)


@by_key
def drop_or_replace(target, batch, **_):
    kept = batch.where("v <> 5")
    return kept if target is None else target.join(batch, "k", "left_anti").unionByName(kept)


OPTIONS = {
    "merge": {"strategy": "merge"},
    "some columns": {"strategy": "merge", "update_columns": ["v"]},
    "merge, narrowed": {"strategy": "merge", "predicates": ["target.v < 20"]},
    "merge, newer only": {"strategy": "merge", "update_when": "source.v > target.v"},
    "delete+insert": {"strategy": "delete+insert"},
    "delete+insert, narrowed": {"strategy": "delete+insert", "predicates": ["target.v >= 20"]},
    "own": {"strategy": drop_or_replace},
}


@pytest.mark.parametrize("options", OPTIONS.values(), ids=OPTIONS)
def test_a_run_writes_only_the_rows_of_its_keys(spark, options):
    wh = job_warehouse(spark, "keys_scope", catalog=True)
    table = IncrementalTable(wh, "t", unique_key="k", **options)
    step = {"merge": merge, "delete+insert": delete_insert}.get(options["strategy"], drop_or_replace)
    expected = spark.createDataFrame(FIRST, SCHEMA)
    table.apply(expected, "0")
    expected = step(None, expected, unique_key="k")
    first = set(table.read().inputFiles())
    name = wh.register_table("t", as_view=True)
    more = {k: v for k, v in options.items() if k != "strategy"}
    for i, batch in enumerate(BATCHES, 1):
        batch = spark.createDataFrame(batch, SCHEMA)
        expected = step(expected, batch, unique_key="k", **more)
        assert table.apply(batch, str(i)).rows_written <= 6
        expected = spark.createDataFrame(expected.collect(), SCHEMA)
        assert rows(table.read()) == rows(spark.table(name)) == rows(expected)
    assert first <= set(table.read().inputFiles())
    table.compact()
    assert rows(Warehouse(spark, wh.root).read("t")) == rows(expected)
    assert len(wh.manifest("t").segments) == 1 and table.applied("3")
