"""Incremental strategies, schema policies and publishing, on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import incremental as inc
from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.operators.schema import SchemaChangeError, apply_change
from tablewright.plans import visits_runs
from tablewright.plans.visits import current_visits
from tablewright.session import new_run_dir
from tablewright.sources import read_table

SCHEMA = "k bigint, state string, v int, note string"


def sorted_rows(values):
    return sorted(values, key=lambda r: tuple((x is None, x) for x in r))


def rows(df):
    return sorted_rows([tuple(r) for r in df.collect()])


@pytest.fixture()
def target(spark):
    return spark.createDataFrame(
        [(1, "CA", 10, "a"), (2, "CA", 20, "b"), (3, "NY", 30, "c"), (None, "TX", 40, "d")], SCHEMA)


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame(
        [(2, "NY", 21, "b2"), (2, "NY", 21, "b2"), (4, "WA", 41, "e"), (None, "TX", 42, "f")], SCHEMA)


def test_merge_updates_inserts_and_never_matches_null_keys(target, batch):
    out = inc.merge(target, batch, "k")
    assert sorted_rows([tuple(r) for r in out.collect()]) == sorted_rows([
        (1, "CA", 10, "a"), (2, "NY", 21, "b2"), (3, "NY", 30, "c"), (None, "TX", 40, "d"),
        (4, "WA", 41, "e"), (None, "TX", 42, "f")])


def test_merge_with_non_null_keys_is_idempotent(target, batch):
    # A NULL key never matches, so only batches with non-NULL keys replay
    # without change.
    batch = batch.where("k IS NOT NULL")
    once = inc.merge(target, batch, "k")
    twice = inc.merge(once, batch, "k")
    assert sorted_rows([tuple(r) for r in once.collect()]) == sorted_rows(
        [tuple(r) for r in twice.collect()])


def test_merge_update_and_exclude_columns(target, batch):
    upd = {r["k"]: r for r in inc.merge(target, batch, "k", update_columns=["v"]).collect()
           if r["k"] is not None}
    assert upd[2]["v"] == 21 and upd[2]["state"] == "CA" and upd[2]["note"] == "b"
    exc = {r["k"]: r for r in inc.merge(target, batch, ["K"], exclude_columns=["NOTE"]).collect()
           if r["k"] is not None}
    assert exc[2]["v"] == 21 and exc[2]["state"] == "NY" and exc[2]["note"] == "b"
    with pytest.raises(ValueError):
        inc.merge(target, batch, "k", update_columns=["v"], exclude_columns=["note"])


def test_merge_predicate_protects_rows_and_duplicates_keys(target, batch):
    out = inc.merge(target, batch, "k", predicates=["target.state = 'NY'"])
    keys = sorted(r["k"] for r in out.collect() if r["k"] is not None)
    assert keys == [1, 2, 2, 3, 4]


def test_merge_conflicting_batch_rows_raise(spark, target):
    clash = spark.createDataFrame([(2, "NY", 1, "x"), (2, "NY", 2, "y")], SCHEMA)
    with pytest.raises(inc.MergeConflictError):
        inc.assert_unique_batch_keys(clash, "k")


def test_delete_insert_replaces_groups_and_keeps_null_keys(target, batch):
    out = inc.delete_insert(target, batch, "state")
    states = sorted((r["state"], r["v"]) for r in out.collect())
    assert states == [("CA", 10), ("CA", 20), ("NY", 21), ("NY", 21), ("TX", 42), ("WA", 41)]


def test_delete_insert_with_predicate_keeps_protected_rows(target, batch):
    out = inc.delete_insert(target, batch, "k", predicates=["target.v >= 25"])
    assert sorted(r["v"] for r in out.collect()) == [10, 20, 21, 21, 30, 40, 41, 42]


def test_keyless_strategies_append(target, batch):
    assert inc.normalize_key([]) == [] and inc.normalize_key("") == []
    assert inc.normalize_key(["k", "K", "state"]) == ["k", "state"]
    assert inc.delete_insert(target, batch, []).count() == 8
    assert inc.merge(target, batch, "").count() == 7


def test_high_water_filter_empty_target_loads_everything(spark, batch):
    empty = batch.limit(0)
    assert inc.high_water_filter(batch, empty, "v").count() == 4
    t = batch.where("v <= 41")
    assert sorted(r["v"] for r in inc.high_water_filter(batch, t, "v").collect()) == [42]


def test_schema_policies(spark, target):
    wider = spark.createDataFrame([(5, "OR", 50, "g", "web")], SCHEMA + ", channel string")
    t, b, ch = apply_change(target, wider, "ignore")
    assert b.columns == target.columns and not ch.add
    t, b, ch = apply_change(target, wider, "append_new_columns")
    assert t.columns == target.columns + ["channel"] and [f.name for f in ch.add] == ["channel"]
    narrower = spark.createDataFrame([(5, "OR", "g")], "k bigint, state string, note string")
    t, b, ch = apply_change(target, narrower, "sync_all_columns")
    assert t.columns == ["k", "state", "note"]
    with pytest.raises(SchemaChangeError):
        apply_change(target, wider, "fail")
    with pytest.raises(SchemaChangeError):
        apply_change(target, narrower, "ignore")
    grown = spark.createDataFrame([(5, "OR", 50, "g")], "k bigint, state string, v bigint, note string")
    t, b, ch = apply_change(target, grown, "ignore")
    assert dict(t.dtypes)["v"] == "bigint" and ch.widen


def test_run_log_makes_reruns_harmless(spark, target, batch):
    wh = Warehouse(spark, new_run_dir(spark, "test_run_log"))
    table = IncrementalTable(wh, "t", strategy="append")
    assert table.apply(target, "run=1").applied
    assert table.apply(batch, "run=2").applied
    assert not table.apply(batch, "run=2").applied
    assert table.read().count() == 8
    reopened = IncrementalTable(Warehouse(spark, wh.root), "t", strategy="append")
    assert not reopened.apply(batch, "run=2").applied


def test_interrupted_write_is_never_published(spark, target, batch):
    wh = Warehouse(spark, new_run_dir(spark, "test_interrupted"))
    wh.publish("t", target)
    # A folder written without its manifest, as a job stopped mid-write leaves it.
    batch.write.parquet(f"{wh.root}/t/v000002-interrupted")
    fresh = Warehouse(spark, wh.root)
    assert rows(fresh.read("t")) == rows(target)
    fresh.publish("t", inc.merge(fresh.read("t"), batch, "k"))
    assert fresh.read("t").count() == 6


def test_partitioned_publish_reads_one_partition(spark, target):
    wh = Warehouse(spark, new_run_dir(spark, "test_partitioned"))
    wh.publish("t", target, partition_by=["state"])
    df = wh.read("t").where(F.col("state") == "CA")
    assert df.count() == 2
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan
    assert wh.read("t").where(F.col("state").isNull()).count() == 0


def test_append_folders_are_compacted(spark, target, batch):
    wh = Warehouse(spark, new_run_dir(spark, "test_compact"))
    table = IncrementalTable(wh, "t", strategy="append", compact_after=3)
    for i in range(5):
        table.apply(batch if i else target, f"run={i}")
    m = wh.manifest("t")
    assert len(m.segments) <= 3
    assert table.read().count() == 4 + 4 * 4
    assert not table.apply(batch, "run=2").applied


def test_a_reconciliation_compares_the_tables_once(spark, small_dir, monkeypatch):
    visits = read_table(spark, small_dir, "visits")
    monkeypatch.setattr(visits_runs, "visits_merge_upsert", lambda spark, data_dir: current_visits(visits))
    found = visits_runs.visits_reconcile(spark, small_dir)
    assert found.count() == 0 and "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(visits_runs, "visits_merge_upsert", lambda spark, data_dir: current_visits(visits).where("visit_id % 7 > 0"))
    with pytest.raises(AssertionError):
        visits_runs.visits_reconcile(spark, small_dir)
