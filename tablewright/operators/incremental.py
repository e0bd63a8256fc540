"""Incremental strategies: the next state of a target from a batch.

Each strategy is a pure function ``(target, batch, ...) -> DataFrame`` made of
joins and unions, so Catalyst plans it as a whole and picks broadcast or
shuffle joins from the actual sizes (with AQE at run time).  Nothing is
collected to the driver.

Rules shared by all strategies:

* keys use plain equality, so a NULL key never matches: the old row stays and
  the new one is added;
* ``predicates`` are SQL conditions over the aliases ``target`` and
  ``source``; they narrow which target rows may be deleted or matched, and
  never filter what is inserted;
* delete+insert replaces whole key groups and so does not need unique keys;
* merge updates a matched target row from its one batch row; a batch that
  holds two different rows for one key is an error, since a join would
  silently multiply target rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


KEY_CONFLICT = "different batch rows for one merge key"


class MergeConflictError(ValueError):
    """Several different batch rows share one merge key."""


def normalize_key(unique_key) -> list[str]:
    """A key given as a name, a list, ``''`` or ``[]``; repeated names collapse."""
    if unique_key is None or unique_key == "" or unique_key == []:
        return []
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    out: list[str] = []
    for k in keys:
        if k and k.lower() not in {o.lower() for o in out}:
            out.append(k)
    return out


def _resolve(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name} not found among {df.columns}")


def _match_condition(keys: Sequence[str], predicates: Sequence[str] | None) -> Column:
    cond = None
    for k in keys:
        eq = F.col(f"target.`{k}`") == F.col(f"source.`{k}`")
        cond = eq if cond is None else cond & eq
    for p in predicates or []:
        cond = F.expr(p) if cond is None else cond & F.expr(p)
    return cond


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Every batch row is inserted; nothing is changed or removed."""
    if target is None:
        return batch
    return target.unionByName(batch.select(*target.columns))


def high_water_filter(source: DataFrame, target: DataFrame | None, column: str,
                      lookback=None) -> DataFrame:
    """Rows of ``source`` strictly above the target's greatest ``column``.

    An empty (or missing) target passes everything.  ``lookback`` (a SQL
    interval such as ``"INTERVAL 7 DAYS"``) lowers the mark so that late rows
    within that window are taken again; pair it with a keyed strategy.
    The mark is one aggregate over a single column of the target, planned as
    a scalar subquery that is evaluated once.
    """
    if target is None:
        return source
    top = F.max(column)
    if lookback:
        top = top - F.expr(lookback)
    mark = target.agg(top.alias("mark")).scalar()
    return source.where(mark.isNull() | (F.col(column) > mark))


def delete_insert(target: DataFrame | None, batch: DataFrame, unique_key,
                  predicates: Sequence[str] | None = None) -> DataFrame:
    """Delete target rows whose key occurs in the batch (and that meet every
    predicate), then insert all batch rows.  Without a key this is append."""
    keys = normalize_key(unique_key)
    if target is None:
        return batch
    batch = batch.select(*target.columns)
    if not keys:
        return append(target, batch)
    keys = [_resolve(target, k) for k in keys]
    pred_cols = _columns_used(predicates, "source")
    src_cols = list(dict.fromkeys(keys + [_resolve(batch, c) for c in pred_cols]))
    probe = batch.select(*src_cols)
    if not predicates:
        probe = probe.dropDuplicates(keys)
    kept = target.alias("target").join(probe.alias("source"),
                                       _match_condition(keys, predicates), "left_anti")
    return kept.unionByName(batch)


def merge(target: DataFrame | None, batch: DataFrame, unique_key,
          update_columns: Sequence[str] | None = None,
          exclude_columns: Sequence[str] | None = None,
          predicates: Sequence[str] | None = None, with_action: bool = False,
          update_when: str | None = None, check_keys: bool = False, touched_only: bool = False,
          one_pass: bool = False) -> DataFrame:
    """Upsert: a target row matching a batch row (equal key and every
    predicate) takes that row's values in the update columns; batch rows that
    match nothing are inserted with all columns.  Exact repeated batch rows
    count once.

    ``update_when`` (SQL over ``target`` and ``source``) lets a matched row
    take the batch values only when it holds.  ``update_columns`` limits the
    update; ``exclude_columns`` updates all but the listed ones (matched
    without case).  Giving both is an error.  Key
    columns are never updated; a table made only of key columns is insert-only.
    With ``check_keys`` the job fails with ``KEY_CONFLICT`` in its message if two
    different batch rows share a key.  With ``touched_only`` the target holds no
    rows but those of the batch's keys, and is read once.  So it is with
    ``one_pass``, for a target that holds few other rows; these stay.
    """
    if update_columns and exclude_columns:
        raise ValueError("give either update_columns or exclude_columns, not both")
    keys = normalize_key(unique_key)
    if target is None:
        return batch.dropDuplicates()
    batch = batch.select(*target.columns)
    if not keys:
        batch = batch.dropDuplicates()
        out = append(target, batch)
        return out.withColumn("__tw_action", F.lit(None).cast("string")) if with_action else out
    keys = [_resolve(target, k) for k in keys]
    batch = one_row_per_key(batch, keys) if check_keys else batch.dropDuplicates()
    key_set = {k.lower() for k in keys}
    if update_columns:
        wanted = {c.lower() for c in update_columns}
        updates = [c for c in target.columns if c.lower() in wanted and c.lower() not in key_set]
    else:
        excluded = {c.lower() for c in (exclude_columns or [])}
        updates = [c for c in target.columns
                   if c.lower() not in key_set and c.lower() not in excluded]
    cond = _match_sql(keys, predicates)
    hit = "source.__tw_src IS NOT NULL"
    if update_when:
        # A matched row whose batch row fails this condition keeps its values
        # (and the batch row is not inserted either).
        hit = f"({hit} AND COALESCE(({update_when}), false))"
    upd = {c.lower() for c in updates}
    if touched_only or one_pass:
        # Without predicates every target row meets its batch row, so only batch
        # rows remain, and columns that they replace are not read.
        plain = not predicates and not update_when and not one_pass
        new = "target.__tw_tgt IS NULL"
        projection = ", ".join(
            (f"source.`{c}`" if plain and c.lower() in upd else
             f"CASE WHEN {new}{f' OR {hit}' if c.lower() in upd else ''} THEN source.`{c}` ELSE target.`{c}` END AS `{c}`") for c in target.columns)
        action = f", CASE WHEN {new} THEN 'insert' WHEN {hit} THEN 'update' END AS __tw_action" if with_action else ""
        return target.sparkSession.sql(
            f"""
            SELECT {projection}{action}
            FROM (SELECT *, true AS __tw_tgt FROM {{target}}) AS target
            {"FULL" if predicates or one_pass else "RIGHT"} JOIN (SELECT *, true AS __tw_src FROM {{batch}}) AS source ON {cond}
            """, target=target, batch=batch)
    projection = ", ".join(
        (f"CASE WHEN {hit} THEN source.`{c}` ELSE target.`{c}` END AS `{c}`"
         if c.lower() in upd else f"target.`{c}` AS `{c}`") for c in target.columns)
    tgt_cols = list(dict.fromkeys(keys + [_resolve(target, c)
                                          for c in _columns_used(predicates, "target")]))
    action_u = f", CASE WHEN {hit} THEN 'update' END AS __tw_action" if with_action else ""
    action_i = ", 'insert' AS __tw_action" if with_action else ""
    # One statement: matched target rows take the batch values, and batch
    # rows that match nothing are added.  For these the target is first cut to
    # the batch's keys, so that a small batch shuffles none of its other rows.
    same_key = " AND ".join(f"t.`{k}` = b.`{k}`" for k in keys)
    return target.sparkSession.sql(
        f"""
        SELECT {projection}{action_u}
        FROM {{target}} AS target
        LEFT JOIN (SELECT *, true AS __tw_src FROM {{batch}}) AS source ON {cond}
        UNION ALL
        SELECT source.*{action_i}
        FROM {{batch}} AS source
        LEFT ANTI JOIN (SELECT {", ".join(f"t.`{c}`" for c in tgt_cols)} FROM {{target}} AS t
                        LEFT SEMI JOIN {{batch}} AS b ON {same_key}) AS target
          ON {cond}
        """, target=target, batch=batch)


def _match_sql(keys: Sequence[str], predicates: Sequence[str] | None) -> str:
    parts = [f"target.`{k}` = source.`{k}`" for k in keys]
    parts += [f"({p})" for p in predicates or []]
    return " AND ".join(parts)


def one_row_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``batch`` without repeated rows; its job fails with ``KEY_CONFLICT`` in the
    message if two different rows share a key.  A NULL in a key is a key as well."""
    names = [f"`{k}`" for k in keys]
    same = F.count(F.lit(1)).over(Window.partitionBy(*names))
    # One shuffle serves all steps, and also a join by key: a filter leaves the keys as they are.
    return batch.repartition(*names).dropDuplicates().withColumn("__tw_same", same).where(
        F.when(F.col("__tw_same") > 1, F.raise_error(F.lit(KEY_CONFLICT)).cast("boolean")).otherwise(F.lit(True))).drop("__tw_same")


def assert_unique_batch_keys(batch: DataFrame, unique_key) -> None:
    """Raise when two different rows of ``batch`` share a key (exact repeats
    are fine).  Runs one aggregate over the batch only."""
    keys = normalize_key(unique_key)
    if not keys:
        return
    clash = (batch.dropDuplicates().groupBy(*keys).count()
             .where(F.col("count") > 1).limit(1).count())
    if clash:
        raise MergeConflictError(f"batch holds different rows for one key {keys}")


def _columns_used(predicates: Sequence[str] | None, alias: str) -> list[str]:
    """Column names a predicate reads through ``alias`` (``target.x``)."""
    import re
    found: list[str] = []
    for p in predicates or []:
        for m in re.finditer(rf"\b{alias}\.`?([A-Za-z_][A-Za-z0-9_]*)`?", p):
            if m.group(1) not in found:
                found.append(m.group(1))
    return found


Strategy = Callable[..., DataFrame]


def by_key(strategy: Strategy) -> Strategy:
    """Mark a user strategy that only looks at target rows whose key is in the
    batch.  It then gets these alone, and all others keep their files."""
    strategy.by_key = True
    return strategy


STRATEGIES: dict[str, Strategy] = {
    "append": lambda target, batch, unique_key=None, predicates=None, **_: append(target, batch),
    "delete+insert": lambda target, batch, unique_key=None, predicates=None, **_:
        delete_insert(target, batch, unique_key, predicates),
    "merge": lambda target, batch, unique_key=None, predicates=None, **kw:
        merge(target, batch, unique_key, kw.get("update_columns"),
              kw.get("exclude_columns"), predicates),
}


def resolve_strategy(strategy, unique_key) -> Strategy:
    """A strategy by name or a user function ``(target, batch, unique_key,
    predicates, **options) -> DataFrame``.  Without a name, a key selects
    delete+insert and no key selects append."""
    if callable(strategy):
        return strategy
    if strategy is None:
        strategy = "delete+insert" if normalize_key(unique_key) else "append"
    try:
        return STRATEGIES[strategy]
    except KeyError:
        raise ValueError(f"unknown incremental strategy {strategy!r}") from None
