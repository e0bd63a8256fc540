"""Column profiles of tables: the catalog view of a table plus counts.

Each table is profiled with one aggregate (all columns at once, with
partial aggregation), unpivoted to one row per column and joined with its
schema.  Only the schema (names, positions, types) comes from the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse


def _schema_rows(spark, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "data_type string")


def _unpivot(name: str, agg: DataFrame, columns: list[str], value: str, *ids: str) -> DataFrame:
    return agg.unpivot(list(ids), [f"__{i}" for i in range(len(columns))], "__col", value).select(
        F.lit(name).alias("table_name"),
        F.element_at(F.array(*[F.lit(c) for c in columns]),
                     (F.regexp_extract("__col", r"__(\d+)", 1).cast("int") + 1)).alias("column_name"),
        *ids, value)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, position, data_type, row_count,
    null_count`` for every column (empty strings are not NULL here)."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__{i}")
                       for i, c in enumerate(cols)])
        parts.append(_unpivot(name, agg, cols, "null_count", "row_count"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (_schema_rows(spark, tables).join(counts, ["table_name", "column_name"])
            .select("table_name", "column_name", "position", "data_type",
                    F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint")))


def profile_distinct(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """``table_name, column_name, approx_distinct``: estimated distinct
    non-NULL values per column (HyperLogLog++ with relative standard
    deviation ``rsd``; fixed memory per column however large the table)."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"__{i}")
                       for i, c in enumerate(cols)])
        parts.append(_unpivot(name, agg, cols, "approx_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("approx_distinct").cast("bigint"))


def catalog_columns(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Every column of the named tables and views as the catalog has it: schema,
    kind, comments, place and type.  A comment that was not set is NULL."""
    catalog = warehouse.spark.catalog
    rows = []
    for name in names:
        table = catalog.getTable(f"{warehouse.database}.{name}")
        kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
        rows += [(warehouse.database, name, kind, table.description or None, c.name, i, c.dataType.lower(), c.description or None)
                 for i, c in enumerate(catalog.listColumns(f"{warehouse.database}.{name}"), 1)]
    return warehouse.spark.createDataFrame(
        rows, "table_schema string, table_name string, table_type string, table_comment string, column_name string, column_index int, "
              "column_type string, column_comment string")
