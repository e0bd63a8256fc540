"""Written tables that cut the lineage of multi-step text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import FileSystem, new_run_dir


class Scratch:
    """Intermediate tables of one run, below the session's shared checkpoint
    folder, so that the loss of an executor costs only the current step."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = new_run_dir(spark, job)
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and return a reader of it."""
        path = f"{self._root}/{len(self._made):03d}-{name}"
        df.write.parquet(path)
        self._made[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer reads."""
        path = self._made.get(name)
        if path:
            FileSystem(self._spark, path).delete(path)
            self._made[name] = ""
