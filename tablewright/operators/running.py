"""Positions and running totals over a whole table, in one order.

A window without partitions would put all rows into one task.  Here the rows are
cut into ranges of the order; each range is numbered and summed by itself, and
what the ranges before it hold is added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse


def running_totals(warehouse: Warehouse, name: str, rows: DataFrame, order: list[str], amount: str, ranges: int | None = None) -> DataFrame:
    """``rows`` with ``position``, counted from 1, and ``running_amount``, the sum
    of the non-NULL ``amount`` up to and including the row.

    ``order`` must tell all rows apart.  The ranges are stored as table ``name``:
    their borders come from a sample, so they must not be drawn twice."""
    n = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    warehouse.publish(name, rows.repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()))
    stored = warehouse.read(name)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(28,2)")
    # One row for each range, however many rows these hold.
    before = (stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"))
              .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("total").over(earlier), zero).alias("amount_before")))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = stored.withColumn("own_position", F.count(F.lit(1)).over(so_far)).withColumn("own_amount", F.coalesce(F.sum(amount).over(so_far), zero))
    return own.join(F.broadcast(before), "range").select(
        *rows.columns, (F.col("rows_before") + F.col("own_position")).alias("position"),
        (F.col("amount_before") + F.col("own_amount")).cast("decimal(28,2)").alias("running_amount"))
