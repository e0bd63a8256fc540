"""Physical plans: no Python in the hot path, pruned scans, partial work
before shuffles, partition pruning and shuffle-free bucketed joins."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.operators.incremental import merge
from tablewright.operators.publish import Warehouse
from tablewright.plans import people, reports, staged, visits
from tablewright.plans.common import job_warehouse, stage_batches
from tablewright.session import new_run_dir
from tablewright.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, small_dir):
    for q in (visits.top_places_by_visits, visits.state_top_cities, visits.visit_date_arithmetic,
              people.people_text_functions, people.load_delay_units, staged.staged_safe_cast,
              reports.people_visit_totals, reports.table_profile):
        p = plan(q(spark, small_dir))
        assert "PythonUDF" not in p and "EvalPython" not in p, q.__name__


def test_latest_row_per_key_limits_before_the_shuffle(spark, small_dir):
    p = plan(visits.current_visits(read_table(spark, small_dir, "visits")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(visits.top_places_by_visits(spark, small_dir))
    assert "notes" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_filter_on_partition_column_prunes(spark, small_dir):
    df = visits.visits_partitioned_build(spark, small_dir).where(F.col("state") == "CA")
    assert "PartitionFilters: [isnotnull(state" in plan(df)


def test_bucketed_tables_join_without_shuffle(spark, small_dir):
    wh = job_warehouse(spark, "test_buckets", catalog=True)
    v = visits.current_visits(read_table(spark, small_dir, "visits"))
    p = people.current_people(read_table(spark, small_dir, "people_changes"))
    wh.publish("v", v, bucket_by=["person_id"], num_buckets=8)
    wh.publish("p", p, bucket_by=["person_id"], num_buckets=8)
    with_broadcast_off = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.read("v").join(wh.read("p"), "person_id")
        physical = joined._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in physical and "Exchange" not in physical
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcast_off)


def test_bucketed_table_survives_a_new_catalog_entry(spark, small_dir):
    wh = job_warehouse(spark, "test_buckets_again", catalog=True)
    v = visits.current_visits(read_table(spark, small_dir, "visits"))
    m = wh.publish("v", v, bucket_by=["person_id"], num_buckets=4)
    spark.sql(f"DROP TABLE {m.catalog_table}")
    again = Warehouse(spark, wh.root, wh.database)
    assert again.read("v").count() == v.count()


def test_workspace_is_the_checkpoint_folder(spark):
    root = new_run_dir(spark, "x")
    assert root.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))


def test_small_merge_shuffles_no_other_target_rows(spark, tmp_path):
    # A plan's text cuts long paths short otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.range(1_000_000).selectExpr("id as k", "uuid() as v").write.parquet(f"{tmp_path}/target")
    spark.createDataFrame([(5, "new"), (-1, "new")], "k bigint, v string").write.parquet(f"{tmp_path}/batch")
    merged = merge(spark.read.parquet(f"{tmp_path}/target"), spark.read.parquet(f"{tmp_path}/batch"), "k", check_keys=True)
    assert merged.count() == 1_000_001 and merged.where("v = 'new'").count() == 2
    above: list[tuple[int, str]] = []
    met = []
    for line in plan(merged).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [x for x in above if x[0] < depth] + [(depth, line)]
        if "FileScan" in line and "/target]" in line:
            met.append(next(x for _, x in reversed(above) if "Join" in x or "Exchange" in x))
    assert len(met) == 2 and all("BroadcastHashJoin" in x for x in met)


def test_a_feed_of_few_batches_lands_without_a_sort(spark, monkeypatch):
    feed = spark.range(3_000).selectExpr("id", "CAST(id % 150 AS INT) AS batch_no")
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        writer._df.createOrReplaceTempView("landed_feed")
        plans.append(spark.sql("EXPLAIN INSERT INTO landing_place SELECT id, batch_no FROM landed_feed").first()[0])
        write(writer, path, *args, **options)

    spark.sql("CREATE TABLE landing_place (id BIGINT, batch_no INT) USING parquet PARTITIONED BY (batch_no)")
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    batches = stage_batches(job_warehouse(spark, "feed_lands"), feed, "batch_no", "feed", gather=False)
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    # More batches than files that a task keeps open.
    assert len(batches) == 150 and all(batch.count() == 20 for _, batch in batches[::30])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
