"""Reading the warehouse's raw tables.

Tables are Parquet; Spark prunes columns and pushes filters into the scan.
Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_like(df: DataFrame) -> DataFrame:
    """Zero rows with the schema of ``df``; nothing beyond the schema is read."""
    return df.sparkSession.createDataFrame([], df.schema)
