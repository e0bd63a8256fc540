"""Runs on large tables look up the rows of a batch's keys without moving the others."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.operators.key_filter import with_keys_of
from tablewright.operators.models import IncrementalTable
from tablewright.plans.common import job_warehouse


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be sent to all tasks."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("keys", [["k"], ["k", "name"]])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_finds_what_a_plain_join_finds(spark, keys, key_type):
    rows = spark.range(20_000).selectExpr("if(id % 7 = 0, null, id - 500) k", "concat('n', id % 3) name", "id v")
    touched = spark.range(0, 40_000, 11).selectExpr(f"cast(id - 900 as {key_type}) k", "'n1' name").union(spark.sql("select null, 'n1'"))
    found = sorted(with_keys_of(rows, touched, keys).collect())
    assert found and found == sorted(rows.join(touched, keys, "left_semi").select("k", "name", "v").collect())


def test_a_merge_moves_few_stored_rows(spark, no_small_tables):
    wh = job_warehouse(spark, "key_filter")
    table = IncrementalTable(wh, "t", strategy="merge", unique_key="k", update_columns=["v"])
    table.apply(spark.range(50_000).selectExpr("id k", "'old' v", "uuid() other"), "1")
    batch = spark.createDataFrame([(5, "new", ""), (-1, "new", "")], "k bigint, v string, other string")
    found = wh.read_keys("t", batch, few=True)
    assert found.count() == 1
    above = found._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")[0]
    assert "BroadcastHashJoin" in above.split("Exchange hashpartitioning(k")[-1]
    run = table.apply(batch, "2")
    assert (run.rows_inserted, run.rows_updated, table.read().where("v = 'new'").count(), table.read().count()) == (1, 1, 2, 50_001)


def test_the_greatest_value_is_found_among_few_rows(spark, no_small_tables):
    wh = job_warehouse(spark, "greatest")
    table = IncrementalTable(wh, "t", strategy="merge", unique_key="k")
    table.apply(spark.range(1_000).selectExpr("id k", "id v"), "1")
    # The greatest value is taken back, then a run without values, then a new greatest one.
    for run, (rows, greatest, most) in enumerate([([(999, 5), (3, 990)], 998, 20), ([(998, None)], 997, 1_000), ([(7, 2_000)], 2_000, 1)], 2):
        table.apply(spark.createDataFrame(rows, "k bigint, v bigint"), str(run))
        found = [r["v"] for r in wh.read_greatest("t", "v").collect()]
        assert max(v for v in found if v is not None) == greatest and len(found) <= most


def test_a_partitioned_merge_joins_few_stored_rows(spark, no_small_tables, monkeypatch):
    wh = job_warehouse(spark, "partitioned")
    written, publish = [], wh.publish
    monkeypatch.setattr(wh, "publish", lambda name, df, **more: written.append(df) or publish(name, df, **more))
    table = IncrementalTable(wh, "t", strategy="merge", unique_key="k", partition_by=["p"])
    table.apply(spark.range(10_000).selectExpr("if(id = 7, null, id) k", "'old' v", "id % 3 p"), "1")
    run = table.apply(spark.createDataFrame([(5, "new", 0), (-1, "new", 1), (None, "new", 2)], "k bigint, v string, p bigint"), "2")
    assert (run.rows_inserted, run.rows_updated, run.rows_written) == (2, 1, 10_002)
    assert sorted(map(tuple, table.read().where("v = 'new' or k is null").collect()), key=str) == sorted(
        [(5, "new", 0), (-1, "new", 1), (None, "new", 2), (None, "old", 1)], key=str)
    # Stored rows meet a set of keys that is sent to all tasks before any other join.
    joins = [line for line in written[-1]._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert sum("BroadcastHashJoin" in x for x in joins) == 2 and len(joins) == 3
