"""Materializing models: tables, views, inlined models and incremental tables.

A *model* is a DataFrame plus how it is kept:

* ``table``: rebuilt in full and published (:meth:`Warehouse.publish`);
* ``view``: a catalog view, computed at read time, nothing stored;
* ``ephemeral``: not stored at all; consumers compose it lazily
  (``df.transform(model)``), so Catalyst inlines it;
* ``incremental``: :class:`IncrementalTable` applies batches to the stored
  state with a strategy, a schema policy and a run log.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.operators import incremental as inc
from tablewright.operators.constraints import Constraints
from tablewright.operators.key_filter import split_by_keys, with_keys_of
from tablewright.operators.publish import Manifest, Warehouse
from tablewright.operators.schema import apply_change


@dataclass
class RunResult:
    """What one incremental run did."""

    run_key: str
    applied: bool
    rows_written: int = 0
    rows_inserted: int | None = None
    rows_updated: int | None = None
    elapsed_ms: int = 0
    schema_change: object = None
    partitions: list[str | None] | None = None


class IncrementalTable:
    """A stored table kept up to date one batch at a time.

    Each run: read the published state, reconcile schemas under
    ``on_schema_change`` (``None`` leaves both as they are, for strategies
    that read extra batch columns), compute the next state with the strategy, publish it
    and record the run key.  A run whose key was already recorded is skipped,
    so a job can be restarted at any point and rerun from its first batch.
    Appends write only the batch's rows.  Merges and delete+insert on a table
    with ``partition_by`` rewrite only the partitions (of its first column) that
    hold batch rows or the rows they replace, as long as the schema stays; the
    run's manifest names them in ``info["partitions"]``.  Without partitions they,
    and strategies marked :func:`~tablewright.operators.incremental.by_key`, write only
    the rows of the batch's keys.  All else, and every change of the schema, writes
    the next state to a new folder (see :class:`Warehouse`).  More than
    ``compact_after`` folders are rewritten as one.  A run whose rows break
    ``constraints`` raises an error and is not recorded.
    """

    def __init__(self, warehouse: Warehouse, name: str, *, unique_key=None,
                 strategy=None, predicates=None, on_schema_change: str = "ignore",
                 update_columns=None, exclude_columns=None, partition_by=None,
                 check_batch_keys: bool = True, update_when: str | None = None,
                 compact_after: int = 64, constraints: Constraints | None = None):
        if update_columns and exclude_columns:
            raise ValueError("give either update_columns or exclude_columns, not both")
        self.wh = warehouse
        self.name = name
        self.unique_key = inc.normalize_key(unique_key)
        self.strategy_name = strategy if isinstance(strategy, str) or strategy is None else "custom"
        self.strategy = inc.resolve_strategy(strategy, unique_key)
        self.predicates = list(predicates or [])
        self.on_schema_change = on_schema_change
        self.update_columns = update_columns
        self.exclude_columns = exclude_columns
        self.partition_by = partition_by
        self.check_batch_keys = check_batch_keys
        self.update_when = update_when
        self.compact_after = compact_after
        self.constraints = constraints
        named = self.strategy_name in ("merge", "delete+insert", None)
        self.kept_by = self.unique_key if not partition_by and (named or getattr(strategy, "by_key", False)) else []

    def exists(self) -> bool:
        return self.wh.exists(self.name)

    def read(self) -> DataFrame:
        return self.wh.read(self.name)

    def applied(self, run_key: str) -> bool:
        return run_key in self.wh.applied_runs(self.name)

    def full_refresh(self, df: DataFrame, run_key: str | None = None) -> Manifest:
        """Discard the stored state and its run log and publish ``df``; the old
        state is not read."""
        if self.strategy_name == "merge":
            df = inc.one_row_per_key(df, self.unique_key) if self.check_batch_keys and self.unique_key else df.dropDuplicates()
        return self._publish(df, run_key=run_key, new_run_log=True, partition_by=self.partition_by,
                             constraints=self.constraints, keys=self.kept_by)

    def _publish(self, df: DataFrame, **write) -> Manifest:
        try:
            return self.wh.publish(self.name, df, **write)
        except Exception as error:
            if inc.KEY_CONFLICT in str(error):
                raise inc.MergeConflictError(f"batch holds different rows for one key {self.unique_key}") from error
            raise

    def _touched_partitions(self, target: DataFrame, batch: DataFrame) -> list[str | None]:
        """Partitions with batch rows or target rows of the same key.  The target
        is searched, by key alone, only if a key can move between partitions."""
        part = self.partition_by[0]
        found = batch.select(F.col(part).cast("string"))
        if part.lower() not in {k.lower() for k in self.unique_key}:
            found = found.union(with_keys_of(target, batch, self.unique_key).select(F.col(part).cast("string")))
        return [r[0] for r in found.distinct().collect()]

    def apply(self, batch: DataFrame, run_key: str, info: dict | None = None) -> RunResult:
        """Apply one batch; ``info`` is kept with the run in the table's manifest
        (not by appends and the first run)."""
        started = time.monotonic()
        if self.applied(run_key):
            return RunResult(run_key, applied=False)
        if not self.exists():
            first = batch
            if self.strategy_name not in ("append", "delete+insert", "merge", None):
                first = self.strategy(None, batch, unique_key=self.unique_key,
                                      predicates=self.predicates)
            m = self.full_refresh(first, run_key=run_key)
            return RunResult(run_key, True, rows_written=m.rows_written or 0,
                             rows_inserted=m.rows_written, rows_updated=0,
                             elapsed_ms=int((time.monotonic() - started) * 1000))
        if self.on_schema_change is None:
            target, change = self.read(), None
        else:
            target, batch, change = apply_change(self.read(), batch, self.on_schema_change)
        if self.strategy_name == "append":
            aligned = batch.select(*target.columns)
            if change is None or change.empty:
                m = self.wh.publish(self.name, aligned, mode="append", run_key=run_key, constraints=self.constraints)
                self._compact_if_scattered(m)
            else:
                m = self.wh.publish(self.name, target.unionByName(aligned), run_key=run_key, constraints=self.constraints)
            return RunResult(run_key, True, rows_written=m.rows_written or 0,
                             rows_inserted=m.rows_written, rows_updated=0,
                             elapsed_ms=int((time.monotonic() - started) * 1000),
                             schema_change=change)

        touched = None
        same_schema = target.schema.simpleString() == self.wh.manifest(self.name).schema.simpleString()
        scoped = bool(self.kept_by) and same_schema and self.wh.manifest(self.name).keys == self.kept_by
        if (self.partition_by and self.unique_key and self.strategy_name in ("merge", "delete+insert", None) and same_schema):
            touched = self._touched_partitions(target, batch)
            target = self.wh.read(self.name, partitions=touched)
        write = {"run_key": run_key, "partition_by": self.partition_by, "constraints": self.constraints,
                 "replace_partitions": touched, "info": {"partitions": touched, **(info or {})},
                 "keys": self.kept_by, "mode": "keys" if scoped else "replace"}
        if scoped:
            target = self.wh.read_keys(self.name, batch, few=self.strategy_name in ("merge", "custom"))

        kwargs = {"update_columns": self.update_columns, "exclude_columns": self.exclude_columns}
        if self.strategy_name == "merge" and self.unique_key:
            # Rows that no batch row can match are written again as they are, without a join.
            target, others = split_by_keys(target, batch, self.unique_key) if touched is not None else (target, None)
            nxt = inc.merge(target, batch, self.unique_key, self.update_columns,
                            self.exclude_columns, self.predicates, with_action=True,
                            update_when=self.update_when, check_keys=self.check_batch_keys, touched_only=scoped, one_pass=others is not None)
            obs_cols = [F.count_if(F.col("__tw_action") == "update").alias("updated"),
                        F.count_if(F.col("__tw_action") == "insert").alias("inserted")]
            if others is not None:
                nxt = nxt.unionByName(others, allowMissingColumns=True)
            obs = Observation(f"merge_{self.name}_{abs(hash(run_key))}")
            nxt = nxt.observe(obs, *obs_cols).drop("__tw_action")
            m = self._publish(nxt, **write)
            self._compact_if_scattered(m)
            stats = obs.get
            return RunResult(run_key, True, rows_written=m.rows_written or 0,
                             rows_inserted=int(stats["inserted"]), rows_updated=int(stats["updated"]),
                             elapsed_ms=int((time.monotonic() - started) * 1000),
                             schema_change=change, partitions=touched)
        if scoped and self.strategy_name != "custom" and not self.predicates:
            nxt = batch.select(*target.columns)  # all stored rows of its keys go
        else:
            nxt = self.strategy(target, batch, unique_key=self.unique_key,
                                predicates=self.predicates, **kwargs)
        if scoped and self.strategy_name == "custom":
            if nxt.schema.simpleString() == target.schema.simpleString():
                write["emptied"] = batch
            else:
                nxt = self.strategy(self.read(), batch, unique_key=self.unique_key, predicates=self.predicates, **kwargs)
                write["mode"] = "replace"
        m = self.wh.publish(self.name, nxt, **write)
        self._compact_if_scattered(m)
        return RunResult(run_key, True, rows_written=m.rows_written or 0,
                         elapsed_ms=int((time.monotonic() - started) * 1000),
                         schema_change=change, partitions=touched)

    def _compact_if_scattered(self, m: Manifest) -> None:
        if m.partitions is None and len(m.segments) > self.compact_after:
            self.compact()

    def compact(self) -> Manifest:
        """Rewrite the folders of a table as one (rows unchanged, run log and
        information kept), so that reads stay cheap however many runs added some."""
        return self.wh.publish(self.name, self.read(), partition_by=self.partition_by, keys=self.kept_by,
                               info=self.wh.manifest(self.name).info)

    def apply_all(self, batches: Iterable[tuple[str, DataFrame]]) -> list[RunResult]:
        """Apply ``(run_key, batch)`` pairs in order, skipping applied runs."""
        return [self.apply(b, k) for k, b in batches]


def materialize_table(warehouse: Warehouse, name: str, df: DataFrame, *,
                      partition_by=None, bucket_by=None, num_buckets=None,
                      comment: str | None = None, column_comments: dict | None = None,
                      register: bool = False) -> DataFrame:
    """Create or replace table ``name`` from ``df`` and return its stored rows.

    With ``register``, the table is also created in the warehouse's catalog
    database with its table and column comments."""
    warehouse.publish(name, df, partition_by=partition_by, bucket_by=bucket_by,
                      num_buckets=num_buckets,
                      info={"comment": comment, "column_comments": column_comments})
    if register:
        table = warehouse.register_table(name, comment=comment, column_comments=column_comments)
        return warehouse.spark.table(table)
    return warehouse.read(name)


def materialize_view(warehouse: Warehouse, name: str, sql: str, *, comment: str | None = None,
                     column_comments: dict | None = None) -> DataFrame:
    """Create or replace view ``name`` over ``sql``; nothing is stored."""
    view = warehouse.publish_view(name, sql, comment=comment, column_comments=column_comments)
    return warehouse.spark.table(view)
