"""Data checks: each returns the violating rows as a DataFrame.

A check passes when it returns no rows.  Grouped checks (unique, primary
key) aggregate with partial aggregation before the shuffle, so a hot key
costs one row per input partition, not one per record.  Nothing is
collected except the failure counts of a report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence,
                    count_name: str = "n_rows") -> DataFrame:
    """Values outside ``values`` (compared exactly; NULL passes), with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def foreign_key(child: DataFrame, parent: DataFrame, keys: Sequence[str] | str,
                parent_keys: Sequence[str] | str | None = None) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key (plain
    equality).  The parent is reduced to its distinct keys first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    pkeys = keys if parent_keys is None else (
        [parent_keys] if isinstance(parent_keys, str) else list(parent_keys))
    cond = None
    for c, p in zip(keys, pkeys):
        eq = F.col(f"c.`{c}`") == F.col(f"p.`__pk_{p}`")
        cond = eq if cond is None else cond & eq
    present = child
    for c in keys:
        present = present.where(F.col(c).isNotNull())
    parents = parent.select(*[F.col(p).alias(f"__pk_{p}") for p in pkeys]).distinct()
    return present.alias("c").join(parents.alias("p"), cond, "left_anti")


def primary_key(df: DataFrame, keys: Sequence[str] | str, count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, plus the rows with a NULL key
    part grouped as one NULL key, with row counts."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = df.select(*[F.when(~any_null, F.col(k)).alias(k) for k in keys], any_null.alias("__null"))
    counts = grouped.groupBy(*keys, "__null").agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col("__null") | (F.col(count_name) > 1)).drop("__null")


def relations_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``, compared
    on all columns with NULL equal to NULL: the row, ``side`` (``a_only`` or
    ``b_only`` for the side with more copies) and ``n``, the difference.
    One aggregation over the tagged union of both tables."""
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionByName(b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    counts = tagged.groupBy(*cols).agg(F.sum("__a").alias("__na"), F.sum("__b").alias("__nb"))
    return (counts.where(F.col("__na") != F.col("__nb"))
            .select(*cols,
                    F.when(F.col("__na") > F.col("__nb"), F.lit("a_only"))
                    .otherwise(F.lit("b_only")).alias("side"),
                    F.abs(F.col("__na") - F.col("__nb")).cast("bigint").alias("n")))


def assert_relations_equal(a: DataFrame, b: DataFrame) -> None:
    if relations_diff(a, b).limit(1).count():
        raise AssertionError("relations differ")


def unit_test_diff(actual: DataFrame, expected: DataFrame,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Model unit test: actual and expected rows projected to the expected
    columns, rows present on only one side (as multisets) with the side
    (``actual`` or ``expected``) and the count difference."""
    cols = list(columns or expected.columns)
    diff = relations_diff(actual.select(*cols), expected.select(*cols))
    return diff.withColumn("side", F.when(F.col("side") == "a_only", F.lit("actual"))
                           .otherwise(F.lit("expected")))


@dataclass
class DataTest:
    """A named check: a function returning its failing rows."""

    name: str
    failing_rows: Callable[[], DataFrame]


def run_tests(warehouse: Warehouse, tests: Sequence[DataTest], *,
              store_failures: bool = True) -> DataFrame:
    """Run checks, give each a status and store each check's failing rows.

    Each failing-row set is written once as a table named after the test;
    its row count is observed during that write, so every check costs one
    job.  Returns ``test_name, failures, status`` (``pass`` when no rows)."""
    report = []
    for t in tests:
        rows = t.failing_rows()
        if store_failures:
            m = warehouse.publish(f"failures_{t.name}", rows)
            n = int(m.rows_written or 0)
        else:
            n = rows.count()
        report.append((t.name, n, "pass" if n == 0 else "fail"))
    spark = warehouse.spark
    out = spark.createDataFrame(report, "test_name string, failures bigint, status string")
    warehouse.publish("test_results", out)
    return warehouse.read("test_results")
