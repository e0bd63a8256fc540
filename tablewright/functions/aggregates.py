"""Aggregate functions with the warehouse's rules.

All are Spark's own aggregates, so they run with partial (map-side)
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_value(col) -> Column:
    """One value per group: always the minimum, so results are deterministic
    (Spark's ``any_value`` is not)."""
    return F.min(col)


def bool_or(col) -> Column:
    """True if any row is true; false and NULL rows give false."""
    return F.coalesce(F.bool_or(col), F.lit(False))


def listagg(col: str, delimiter: str = ",", order_by: str | None = None,
            descending: bool = False, distinct: bool = False) -> Column:
    """Join a group's non-NULL strings with ``delimiter`` (default a comma),
    optionally ordered and/or distinct.

    Builds one string per group, so use it on groups of bounded size: reduce
    first (for instance ``distinct`` pairs or a top-k) when groups can be
    large.  With ``distinct`` the order must be the value itself.
    """
    if distinct and order_by not in (None, col):
        raise ValueError("a distinct listagg can only be ordered by its own value")
    d = delimiter.replace("'", "''")
    inner = f"{'DISTINCT ' if distinct else ''}`{col}`, '{d}'"
    expr = f"listagg({inner})"
    if order_by:
        expr += f" WITHIN GROUP (ORDER BY `{order_by}`{' DESC' if descending else ''})"
    return F.expr(expr)
