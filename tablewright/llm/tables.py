"""Reading the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(id_column: str, modulus: int):
    """The fold of a row: CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col(id_column).cast("string")) % modulus


def unique_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, found in their exact spelling even where another
    column differs from them in letter case alone."""
    picked = []
    for name in names:
        position = df.columns.index(name) if name in df.columns else \
            [c.lower() for c in df.columns].index(name.lower())
        picked.append(position)
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"c{i}").alias(n) for i, n in zip(picked, names)])
