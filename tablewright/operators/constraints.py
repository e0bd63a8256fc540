"""Constraints that a table's rows must meet before they are published.

The rows are checked after they are written and before any reader looks at
them, so a query is not computed twice and what was checked is what is
published.  A broken rule stops the write; the table stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(RuntimeError):
    """Rows that break a rule; ``violations`` counts them for each rule."""

    def __init__(self, table: str, violations: dict[str, int]):
        super().__init__(f"table {table} was not written: " + ", ".join(f"{n} rows break {r}" for r, n in violations.items()))
        self.violations = violations


@dataclass(frozen=True)
class ForeignKey:
    """Values of ``column`` must be among those of ``parent_column``; NULL passes."""

    column: str
    parent: DataFrame
    parent_column: str


@dataclass(frozen=True)
class Constraints:
    """Rules of one table.  A primary key has no NULL and no repeated value."""

    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    def violations(self, added: DataFrame, table: DataFrame) -> dict[str, int]:
        """Rows that break each rule: those of ``added``, and for repeated keys
        those of the whole ``table`` that it becomes part of."""
        found: dict[str, int] = {}
        required = list(dict.fromkeys([*self.not_null, *self.primary_key]))
        if required:
            nulls = added.agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in required]).first()
            found |= {f"not null {c}": n for c, n in zip(required, nulls)}
        if self.primary_key:
            per_key = table.dropna(subset=list(self.primary_key)).groupBy(*self.primary_key).agg(F.count(F.lit(1)).alias("__rows"))
            found[f"primary key {', '.join(self.primary_key)}"] = (
                per_key.where("__rows > 1").agg(F.coalesce(F.sum("__rows"), F.lit(0))).first()[0])
        for key in self.foreign_keys:
            # Counted per value first, so a frequent value is one row of the join.
            values = added.groupBy(F.col(f"`{key.column}`").alias("value")).agg(F.count(F.lit(1)).alias("__rows")).dropna()
            parents = key.parent.select(F.col(f"`{key.parent_column}`").alias("value")).distinct()
            found[f"foreign key {key.column}"] = (
                values.join(parents, "value", "left_anti").agg(F.coalesce(F.sum("__rows"), F.lit(0))).first()[0])
        return {rule: int(n) for rule, n in found.items() if n}
