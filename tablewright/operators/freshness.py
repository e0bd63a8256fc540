"""Freshness of sources and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse


def grade_freshness(loads: DataFrame, keys: Sequence[str], loaded_at: str, *,
                    success: Column | None, as_of: str, warn_after_seconds: int,
                    error_after_seconds: int) -> DataFrame:
    """Per source: the latest successful load time, its age at ``as_of`` in
    whole seconds (truncated), and a status: ``error`` when the age exceeds
    the error limit or nothing loaded, ``warn`` when it exceeds the warn
    limit, else ``pass``.  Exactly at a limit does not exceed it; limits are
    compared at microsecond precision."""
    ok = F.col(loaded_at) if success is None else F.when(success, F.col(loaded_at))
    latest = loads.groupBy(*keys).agg(F.max(ok).alias("max_loaded_at"))
    at = F.lit(as_of).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), at)
    status = (F.when(F.col("max_loaded_at").isNull() | (micros > F.lit(error_after_seconds * 1_000_000)),
                     F.lit("error"))
              .when(micros > F.lit(warn_after_seconds * 1_000_000), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return latest.select(*keys, "max_loaded_at",
                         F.timestamp_diff("SECOND", F.col("max_loaded_at"), at)
                         .cast("bigint").alias("age_seconds"),
                         status.alias("status"))


def last_modified(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Each stored table's last write time, read from its files' metadata or,
    for a table without rows, from its commit; and the time of observation (the
    session's current time)."""
    parts = []
    for name in names:
        df = warehouse.read(name)
        commit = F.timestamp_micros(F.lit(int(warehouse.manifest(name).committed_at * 1_000_000)))
        parts.append(df.select(F.coalesce(F.max(F.col("_metadata.file_modification_time")), commit).alias("t"))
                     .select(F.lit(name).alias("table_name"),
                             F.col("t").cast("timestamp_ntz").alias("last_modified")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("observed_at", F.localtimestamp())
