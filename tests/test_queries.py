"""Queries compared with SQL that states their result, run by DuckDB over the
same tables; the plain and the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql
from tablewright.plans import (
                               reports, visits, visits_runs)


RUNS = [
    (visits_runs.visits_merge_upsert, visits.LATEST_VISIT_PER_ID_SQL),
    (visits_runs.visits_delete_insert_recent, visits_runs.DELETE_INSERT_RECENT_ROWS_SQL),
    (visits_runs.visits_merge_exclude_columns, visits_runs.MERGE_EXCLUDE_COLUMNS_SQL),
    (visits_runs.visits_late_lookback, visits_runs.LATE_LOOKBACK_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", RUNS, ids=[q.__name__ for q, _ in RUNS])
def test_weekly_jobs_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_empty_build_keeps_the_schema(spark, small_dir):
    df = visits.visits_empty_build(spark, small_dir)
    assert df.count() == 0
    assert df.columns == visits.VISIT_COLUMNS
    assert dict(df.dtypes)["amount"] == "decimal(18,2)"


def test_profiles(spark, small_dir):
    prof = {(r["table_name"], r["column_name"]): r for r in reports.table_profile(spark, small_dir).collect()}
    v = spark.read.parquet(f"{small_dir}/visits.parquet")
    assert prof[("visits", "notes")]["null_count"] == v.where("notes IS NULL").count()
    assert prof[("visits", "amount")]["data_type"] == "decimal(18,2)"
    assert prof[("visits", "visit_id")]["position"] == 1
    assert prof[("visits", "visit_id")]["row_count"] == v.count()
    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"]
              for r in reports.table_profile_distinct(spark, small_dir).collect()}
    exact = v.select("city").where("city IS NOT NULL").distinct().count()
    assert abs(approx[("visits", "city")] - exact) <= max(1, 0.05 * exact)


def test_merge_metrics_counts(spark, small_dir):
    from oracle import duckdb_rows
    got = {r["batch_no"]: (r["rows_inserted"], r["rows_updated"])
           for r in visits_runs.visits_merge_metrics(spark, small_dir).collect()}
    _, expected = duckdb_rows(small_dir, visits_runs.MERGE_METRICS_COUNTS_SQL)
    assert got == {b: (i, u) for b, i, u in expected}
