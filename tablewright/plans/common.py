"""Shared pieces of the warehouse jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.operators.publish import Warehouse
from tablewright.session import new_run_dir


def job_warehouse(spark: SparkSession, job: str, *, catalog: bool = False,
                  root: str | None = None) -> Warehouse:
    """A warehouse for one run of ``job``: a fresh folder under the shared
    workspace (or ``root`` to resume a job), and optionally its own catalog
    database so that names never clash with other jobs."""
    folder = root or new_run_dir(spark, job)
    database = f"tw_{job}_{uuid.uuid4().hex[:8]}" if catalog else None
    return Warehouse(spark, folder, database)


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per key under ``order`` (a list of sort Columns).

    Planned as a window with ``row_number() = 1``, which Spark turns into a
    per-partition group limit before the shuffle, so at most one row per key
    and input partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


def stage_batches(wh: Warehouse, df: DataFrame, column: str, name: str, gather: bool = True
                  ) -> list[tuple[str, DataFrame]]:
    """Land a feed once, partitioned by its batch column, and return one
    ``(run_key, batch)`` per batch value in ascending order.

    Each batch then reads only its own partition, as a weekly delivery
    would, instead of scanning the whole feed once per run.  Only the
    distinct batch values (one per run) reach the driver.  A large feed of few
    batches is landed without a shuffle if ``gather`` is off.
    """
    # A feed delivered as one folder per batch needs no landing at all.
    wh.publish(name, df, partition_by=[column], gather=gather)
    staged = wh.read(name)
    values = sorted(r[0] for r in staged.select(column).distinct().collect())
    return [(f"{column}={v}", staged.where(F.col(column) == F.lit(v))) for v in values]
