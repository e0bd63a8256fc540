"""Comparing large tables with a reference table.

Most of two equal tables need not be joined.  Each table is first reduced to one
checksum for each range of hashed keys, which does not depend on the order of the
rows; only rows in ranges whose checksums differ are then compared one by one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def _range(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(RANGES))


def checksums(rows: DataFrame, key: str) -> DataFrame:
    """``range, n, checksum`` of ``rows``: their number and the sum of their hashes."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # Hashing skips NULLs, so their places are hashed too.
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return rows.groupBy(_range(key).alias("range")).agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("checksum"))


def differences(reference: DataFrame, targets: dict[str, DataFrame], key: str) -> DataFrame:
    """``target``, the key, ``difference`` and ``differing_columns`` for every key on
    which a target and the ``reference`` differ.

    A key is ``missing`` in the target, ``extra``, or ``changed``, and then the
    columns that differ are named in the order of the table.  NULL equals NULL.
    Keys must be unique in every table."""
    columns, found = reference.columns, []
    expected = checksums(reference, key).collect()  # at most RANGES rows a table
    for name, target in targets.items():
        target = target.select(*columns)
        ranges = sorted({r["range"] for r in set(expected) ^ set(checksums(target, key).collect())})
        side = lambda rows, alias: rows.where(_range(key).isin(ranges)).select(F.col(key).alias(f"{alias}_key"), F.struct(*columns).alias(alias))
        both = side(reference, "a").join(side(target, "b"), F.col("a_key") == F.col("b_key"), "full")
        names = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
        kind = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.size(names) > 0, "changed")
        found.append(both.select(F.lit(name).alias("target"), F.coalesce("a_key", "b_key").alias(key), kind.alias("difference"),
                                 F.when(kind == "changed", F.array_join(names, ",")).alias("differing_columns")).where("difference is not null"))
    return reduce(DataFrame.unionByName, found)
