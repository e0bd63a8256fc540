"""Columns that could be declared as foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``type, column, value, n``: how often each value occurs in each column of
    ``tables``; ``column`` names the table too.  Values of one type compare by
    their text."""
    parts = []
    for table, rows in tables.items():
        cells = [F.struct(F.lit(f.dataType.simpleString()).alias("type"), F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("name")).alias("column"),
                          F.col(f"`{f.name}`").cast("string").alias("value")) for f in rows.schema.fields]
        parts.append(rows.select(F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, parts).groupBy("type", "column", "value").agg(F.count(F.lit(1)).alias("n"))


def foreign_key_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """Each pair of a column and a possible key of another table, of the same type,
    that share a value: distinct values of the column, how many of them are keys,
    and how many rows have others.

    All columns are compared at once: the rows meet by value, so the work grows
    with the values and not with the number of pairs of columns."""
    values = column_values(tables)
    stats = values.groupBy("column").agg(F.max("n").alias("most"), F.count_if(F.col("value").isNull()).alias("nulls"), F.count("value").alias("n_values"),
                                         F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("rows")).collect()  # one row a column
    keys = [F.struct(F.lit(r["column"]["table"]).alias("table"), F.lit(r["column"]["name"]).alias("name")) for r in stats if r["most"] == 1 and not r["nulls"]]
    spark = values.sparkSession
    totals = spark.createDataFrame([(r["column"]["table"], r["column"]["name"], r["n_values"], r["rows"]) for r in stats],
                                   "child_table string, child_column string, n_values bigint, total_rows bigint")
    # A value is held by as many columns as the tables have, at most.
    held = values.where("value is not null").groupBy("type", "value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    parents = F.filter(F.col("held.column"), lambda c: F.array_contains(F.array(*keys), c)) if keys else F.array().cast("array<struct<table:string,name:string>>")
    pairs = (held.withColumn("parent", F.explode(parents)).withColumn("child", F.explode("held"))
             .where("parent.table <> child.column.table")
             .groupBy(F.col("child.column.table").alias("child_table"), F.col("child.column.name").alias("child_column"),
                      F.col("parent.table").alias("parent_table"), F.col("parent.name").alias("parent_column"))
             .agg(F.count(F.lit(1)).alias("n_found"), F.sum("child.n").alias("rows_found")))
    return pairs.join(F.broadcast(totals), ["child_table", "child_column"]).select(
        "child_table", "child_column", "parent_table", "parent_column", "n_values", "n_found", (F.col("total_rows") - F.col("rows_found")).alias("n_orphans"))
