"""Erasing persons from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse


def erase(warehouse: Warehouse, table: str, key: str, erased: DataFrame, blank: list[str] | None = None) -> dict[str, int]:
    """Publish ``table`` without the rows whose ``key`` is in ``erased`` or, with
    ``blank``, with these columns of theirs set to NULL.

    ``erased`` has one row per key.  The table's earlier states are removed, so no
    file keeps the data.
    Returns the keys found (``n_persons``), the rows deleted or changed (``n_rows``)
    and the rows in the table afterwards (``n_left``)."""
    rows = warehouse.read(table)
    marked = rows.join(erased.select(F.col(key).alias("erased_key")), F.col(key) == F.col("erased_key"), "left")
    hit = F.col("erased_key").isNotNull()
    found = rows.join(erased.select(key), key, "left_semi").agg(F.count_distinct(key).alias("n_persons"), F.count(F.lit(1)).alias("n_rows")).first()
    if blank:
        kept = marked.select(*[F.when(~hit, F.col(c)).alias(c) if c in blank else F.col(c) for c in rows.columns])
    else:
        kept = marked.where(~hit).select(*rows.columns)
    published = warehouse.publish(table, kept)
    warehouse.forget_earlier_states(table)
    return {"n_persons": found["n_persons"], "n_rows": found["n_rows"], "n_left": published.rows_written}
