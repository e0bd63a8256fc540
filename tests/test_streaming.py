"""Streams apply each micro-batch once across restarts and replays."""

from __future__ import annotations

from tablewright.operators.models import IncrementalTable
from tablewright.plans.common import job_warehouse
from tablewright.streaming.loads import append_stream, merge_stream, read_stream, run_key

SCHEMA = "visit_id bigint, batch_no int, v string"


def test_append_and_merge_streams_survive_restarts(spark):
    wh = job_warehouse(spark, "test_streams")
    landing = f"{wh.root}/landing"
    first = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (2, 0, "b")], SCHEMA)
    later = spark.createDataFrame([(1, 3, "a3"), (3, 1, "c"), (2, 0, "b")], SCHEMA)
    late_and_old = spark.createDataFrame([(1, 2, "a2")], SCHEMA)
    first.repartition(2).write.mode("append").parquet(landing)
    for start in (append_stream, merge_stream):
        name = start.__name__
        start(read_stream(spark, landing, first.schema), wh, name,
              f"{wh.root}/ck_{name}").awaitTermination()
    later.repartition(2).write.mode("append").parquet(landing)
    late_and_old.write.mode("append").parquet(landing)
    for start in (append_stream, merge_stream):
        name = start.__name__
        start(read_stream(spark, landing, first.schema), wh, name,
              f"{wh.root}/ck_{name}").awaitTermination()
    appended = sorted(tuple(r) for r in wh.read("append_stream").collect())
    assert appended == sorted([(1, 0, "a"), (2, 0, "b"), (2, 0, "b"), (1, 3, "a3"), (3, 1, "c"),
                               (2, 0, "b"), (1, 2, "a2")])
    merged = sorted(tuple(r) for r in wh.read("merge_stream").collect())
    assert merged == [(1, 3, "a3"), (2, 0, "b"), (3, 1, "c")]
    # A micro-batch replayed after a failure carries an applied run key.
    table = IncrementalTable(wh, "append_stream", strategy="append")
    assert not table.apply(first, run_key(f"{wh.root}/ck_append_stream", 0)).applied
