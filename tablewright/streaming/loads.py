"""Streaming loads of visits and of CSV seed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.operators.incremental import by_key
from tablewright.operators.models import IncrementalTable
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import latest_per_key
from tablewright.plans.seeds import load_members


def read_stream(spark: SparkSession, source_dir: str, schema: StructType,
                files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_key(checkpoint: str, batch_id: int) -> str:
    """A micro-batch's key in the run log.  Batch numbers begin again with each
    checkpoint, so the key names that as well."""
    return f"{checkpoint}#micro_batch={batch_id}"


def append_stream(stream: DataFrame, wh: Warehouse, name: str, checkpoint: str, *,
                  available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch to ``name`` (exact repeats kept)."""
    table = IncrementalTable(wh, name, strategy="append")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, run_key(checkpoint, batch_id))

    return _run(stream, handle, checkpoint, available_now)


@by_key
def latest_batch_wins(target: DataFrame | None, batch: DataFrame, unique_key=None,
                      predicates=None, **_) -> DataFrame:
    """Upsert where, per key, the row of the greatest ``batch_no`` wins and a
    row never replaces one of a greater ``batch_no`` (rows may arrive in any
    order).  Only target rows whose key is in the batch are reconsidered."""
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    newest = latest_per_key(batch.dropDuplicates(), keys, [F.col("batch_no").desc()])
    if target is None:
        return newest
    touched = target.join(newest.select(*keys), keys, "left_semi")
    untouched = target.join(newest.select(*keys), keys, "left_anti")
    contest = latest_per_key(touched.unionByName(newest.select(*target.columns)), keys,
                             [F.col("batch_no").desc()])
    return untouched.unionByName(contest)


def merge_stream(stream: DataFrame, wh: Warehouse, name: str, checkpoint: str, *,
                 key: str = "visit_id", available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the latest-state table ``name``."""
    table = IncrementalTable(wh, name, strategy=latest_batch_wins, unique_key=key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, run_key(checkpoint, batch_id))

    return _run(stream, handle, checkpoint, available_now)


def members_seed_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Load members seed lines as they arrive.

    Each micro-batch appends its raw lines to ``members_lines`` (once per
    micro-batch id); then every file touched by the micro-batch is parsed
    again from all its landed lines, since a header may arrive after its
    data lines, and the parsed rows and rejects replace that file's rows in
    ``members`` and ``members_rejects``.  A line therefore appears at most
    once however often a micro-batch or the job is rerun."""
    lines = IncrementalTable(wh, "members_lines", strategy="append")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = run_key(checkpoint, batch_id)
        batch = batch.where(F.col("file_name").startswith("members_"))
        lines.apply(batch, key)
        touched = batch.select("file_name").distinct()
        landed = lines.read().join(touched, "file_name", "left_semi")
        # Files whose header has not arrived yet wait for a later micro-batch.
        ready = landed.where(F.col("line_no") == 1).select("file_name").distinct()
        rows, rejects = load_members(landed.join(ready, "file_name", "left_semi"))
        for name, part in (("members", rows), ("members_rejects", rejects)):
            table = IncrementalTable(wh, name, strategy=replace_files(ready),
                                     unique_key="file_name", on_schema_change=None)
            table.apply(part, key)

    return _run(stream, handle, checkpoint, available_now)


def replace_files(files: DataFrame):
    """Strategy that replaces every target row of ``files`` by the batch's
    rows (the batch holds all rows of those files, possibly none)."""
    def strategy(target: DataFrame | None, batch: DataFrame, unique_key=None,
                 predicates=None, **_) -> DataFrame:
        if target is None:
            return batch
        return target.join(files, "file_name", "left_anti").unionByName(batch)
    return strategy
