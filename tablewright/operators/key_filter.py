"""Finding the rows of a large table that share a key with a small one.

A join by key moves all rows of the large table once the small one has too many
keys to be sent to every task.  So the keys are first reduced to a set of bits,
which is small enough to be sent however many they are.  It lets through every row
that has one of the keys and few others, and only these rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bits are kept in at most this many words of 64; each key sets three bits of one
# word.  Three million keys let about one in 200 other rows through.
WORDS = 1 << 20

# Types whose equal values always have equal hashes.
HASHED_ALIKE = {"byte", "short", "integer", "long", "decimal", "string", "date", "timestamp", "timestamp_ntz", "boolean"}


def _set_of_keys(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column] | None:
    """The bits of the keys in ``touched``, and what a row must meet to have one of
    them; None if the keys' types don't allow it."""
    names = [f"`{k}`" for k in keys]
    wanted, stored = touched.select(*names), rows.select(*names)
    if [f.dataType for f in wanted.schema] == [f.dataType for f in stored.schema] and all(
            f.dataType.typeName() in HASHED_ALIKE for f in stored.schema):
        key_hash = f"xxhash64({', '.join(names)})"
        word = F.expr(f"shiftrightunsigned({key_hash}, 18) % {WORDS}")
        bits = F.expr(" | ".join(f"shiftleft(1L, CAST(shiftrightunsigned({key_hash}, {i}) & 63 AS INT))" for i in (0, 6, 12)))
        sets = wanted.groupBy(word.alias("__tw_word")).agg(F.bit_or(bits).alias("__tw_bits"))
        return F.broadcast(sets), (word == F.col("__tw_word")) & (F.col("__tw_bits").bitwiseAND(bits) == bits)
    return None


def with_keys_of(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose ``keys`` occur in ``touched``; a NULL matches nothing."""
    found = _set_of_keys(rows, touched, keys)
    if found:
        rows = rows.join(*found, "left_semi")
    return rows.join(touched.select(*[f"`{k}`" for k in keys]), list(keys), "left_semi")


def split_by_keys(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` in two parts: those that may share ``keys`` with ``touched``, and
    those that certainly don't (None if that can't be told without a join)."""
    found = _set_of_keys(rows, touched, keys)
    return (rows.join(*found, "left_semi"), rows.join(*found, "left_anti")) if found else (rows, None)
