"""Rules that keep rows and values from getting lost without an error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators.contracts import convert_text
from tablewright.operators.incremental import MergeConflictError
from tablewright.operators.models import IncrementalTable
from tablewright.operators.schema import SchemaChangeError
from tablewright.plans.common import job_warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_registered_name_follows_appends_and_replacements(spark):
    wh = job_warehouse(spark, "registered", catalog=True)
    table = IncrementalTable(wh, "orders", strategy="append")
    table.apply(spark.createDataFrame([(1, "a")], "id int, v string"), "1")
    name = wh.register_table("orders", comment="all orders")
    assert rows(spark.table(name)) == [(1, "a")]
    table.apply(spark.createDataFrame([(2, "b")], "id int, v string"), "2")
    table.apply(spark.createDataFrame([(3, "c")], "id int, v string"), "3")
    assert rows(spark.table(name)) == [(1, "a"), (2, "b"), (3, "c")]
    wh.publish("orders", spark.createDataFrame([(9, "z")], "id int, v string"))
    assert rows(spark.table(name)) == [(9, "z")]


def test_full_refresh_starts_a_new_run_log(spark):
    table = IncrementalTable(job_warehouse(spark, "refresh"), "t", strategy="append")
    one = spark.createDataFrame([(1,)], "id int")
    table.apply(one, "1")
    table.apply(spark.createDataFrame([(2,)], "id int"), "2")
    table.full_refresh(one, "1")
    assert table.apply(spark.createDataFrame([(2,)], "id int"), "2").applied
    assert rows(table.read()) == [(1,), (2,)]


def test_different_rows_of_one_key_stop_a_merge(spark):
    clash = spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string")
    table = IncrementalTable(job_warehouse(spark, "clash"), "t", strategy="merge", unique_key="id")
    with pytest.raises(MergeConflictError):
        table.apply(clash, "1")
    table.apply(clash.limit(1), "2")
    with pytest.raises(MergeConflictError):
        table.apply(clash, "3")


def test_merged_numbers_keep_their_digits(spark):
    table = IncrementalTable(job_warehouse(spark, "digits"), "t", strategy="merge", unique_key="id")
    table.apply(spark.sql("select 1 id, cast(1.25 as decimal(18,2)) v, 5L n"), "1")
    table.apply(spark.sql("select 2 id, cast(1.2345 as decimal(10,4)) v, 6L n"), "2")
    assert [str(r["v"]) for r in table.read().orderBy("id").collect()] == ["1.2500", "1.2345"]
    with pytest.raises(SchemaChangeError):
        table.apply(spark.sql("select 3 id, cast(1 as decimal(10,4)) v, 1.9D n"), "3")


def test_partition_values_come_back_as_written(spark):
    wh = job_warehouse(spark, "partitions")
    values = ["", None, "TX", "\x01", "a/b=c %", " ", "__HIVE_DEFAULT_PARTITION__x"]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, state string")
    wh.publish("t", rows, partition_by=["state"])
    assert [r["state"] for r in wh.read("t").orderBy("k").collect()] == values
    assert [r["k"] for r in wh.read("t").where("state = ''").collect()] == [0]
    wh.publish("t", rows.where("k = 0").selectExpr("9 as k", "state"), partition_by=["state"], replace_partitions=[""])
    assert sorted((r["k"], r["state"]) for r in wh.read("t").where("k = 9 or state is null").collect()) == [(1, None), (9, "")]


def test_a_query_planned_before_a_rebuild_still_finishes(spark):
    wh = job_warehouse(spark, "readers")
    wh.publish("t", spark.range(5))
    planned = wh.read("t")
    wh.publish("t", spark.range(7))
    assert planned.count() == 5 and wh.read("t").count() == 7
    folders = [n for n in wh.fs.list_names(f"{wh.root}/t") if n.startswith("v")]
    wh.publish("t", spark.range(9))
    assert len(folders) == 2 and folders[0] not in wh.fs.list_names(f"{wh.root}/t")
    wh.forget_earlier_states("t")
    assert [n for n in wh.fs.list_names(f"{wh.root}/t") if n.startswith("v")] == [wh.manifest("t").segments[0].rsplit("/", 1)[1]]


def test_whole_range_of_integers_converts(spark):
    df = spark.createDataFrame([("2147483647", "9223372036854775807", "2147483648")], "a string, b string, c string")
    assert rows(df.select(convert_text(F.col("a"), "int"), convert_text(F.col("b"), "bigint"), convert_text(F.col("c"), "int"))) == [
        (2147483647, 9223372036854775807, None)]
