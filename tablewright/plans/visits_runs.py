"""Incremental maintenance of visits: one run per weekly batch.

Every job lands the feed once, partitioned by ``batch_no`` (so a run reads
only its own batch), then applies the batches in ``batch_no`` order to a
target kept by :class:`IncrementalTable`.  Each run publishes the target's
next state atomically and records its run key, so a stopped job resumes at
the first batch not yet applied and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.checks import relations_diff
from tablewright.operators.incremental import by_key, high_water_filter
from tablewright.operators.models import IncrementalTable, materialize_view
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse, latest_per_key, stage_batches
from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL, VISIT_COLUMNS, current_visits
from tablewright.sources import read_table

MARCH_2024 = "2024-03-01 00:00:00"
JULY_2024 = "2024-07-01 00:00:00"

# Tables that are read whole after each run are kept in no more folders than this.
READ_EACH_RUN = 8


def _feed(spark: SparkSession, data_dir: str, wh: Warehouse) -> list[tuple[str, DataFrame]]:
    visits = read_table(spark, data_dir, "visits").select(*VISIT_COLUMNS)
    return stage_batches(wh, visits, "batch_no", "visits_feed", gather=False)


def run_batches(spark: SparkSession, data_dir: str, job: str, *, root: str | None = None,
                max_runs: int | None = None, **table_options) -> IncrementalTable:
    """Apply the visits batches in order to the target ``job`` under ``root``
    (a fresh folder when not given), at most ``max_runs`` new ones."""
    wh = job_warehouse(spark, job, root=root)
    batches = _feed(spark, data_dir, wh) if not wh.exists("visits_feed") else _restage(wh)
    table = IncrementalTable(wh, job, **table_options)
    done = 0
    for key, batch in batches:
        if table.applied(key):
            continue
        if max_runs is not None and done >= max_runs:
            break
        table.apply(batch, key)
        done += 1
    return table


def _restage(wh: Warehouse) -> list[tuple[str, DataFrame]]:
    staged = wh.read("visits_feed")
    values = sorted(r[0] for r in staged.select("batch_no").distinct().collect())
    return [(f"batch_no={v}", staged.where(F.col("batch_no") == F.lit(v))) for v in values]


# ------------------------------------------------------------- strategies
def visits_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of every delivered row: each batch appended as it arrives.
    A rerun of an applied batch appends nothing (its run key is recorded)."""
    table = run_batches(spark, data_dir, "visits_history", strategy="append")
    last_key = table.wh.applied_runs(table.name)[-1]
    rerun = table.apply(table.wh.read("visits_feed").limit(0), last_key)
    assert not rerun.applied
    return table.read()


def visits_high_water_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run r sees all rows delivered up to batch r and appends those with an
    updated_at strictly above the target's greatest updated_at.  Rows at or
    below the mark are skipped for good: that is the rule of this load."""
    wh = job_warehouse(spark, "visits_high_water")
    batches = _feed(spark, data_dir, wh)
    feed = wh.read("visits_feed")
    table = IncrementalTable(wh, "visits_high_water", strategy="append")
    for key, _ in batches:
        upto = int(key.split("=")[1])
        seen = feed.where(F.col("batch_no") <= upto)
        target = table.read() if table.exists() else None
        table.apply(high_water_filter(seen, target, "updated_at"), key)
    return table.read()


def visits_delete_insert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch replaces all target rows of every state it contains."""
    return run_batches(spark, data_dir, "visits_by_state_di", strategy="delete+insert",
                       unique_key="state").read()


def visits_delete_insert_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch replaces target rows of every place (state, county, city) it
    contains; a place with a NULL part never matches."""
    return run_batches(spark, data_dir, "visits_by_place_di", strategy="delete+insert",
                       unique_key=["state", "county", "city"]).read()


def visits_delete_insert_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete+insert on visit_id where only target rows updated since March
    2024 may be deleted; older rows are protected, so a key may repeat."""
    return run_batches(spark, data_dir, "visits_recent_di", strategy="delete+insert",
                       unique_key="visit_id",
                       predicates=[f"target.updated_at >= TIMESTAMP_NTZ'{MARCH_2024}'"]).read()


def visits_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each weekly batch by visit_id."""
    return run_batches(spark, data_dir, "visits_merged", strategy="merge",
                       unique_key="visit_id", check_batch_keys=True).read()


def visits_merge_update_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by visit_id, updating only amount, visit_count and updated_at."""
    return run_batches(spark, data_dir, "visits_measures", strategy="merge",
                       unique_key="visit_id",
                       update_columns=["amount", "visit_count", "updated_at"]).read()


def visits_merge_exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by visit_id, updating every column except the listed ones
    (matched without case)."""
    return run_batches(spark, data_dir, "visits_excluding", strategy="merge",
                       unique_key="visit_id",
                       exclude_columns=["LOADED_AT", "Batch_No", "notes"]).read()


def visits_merge_recent_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by visit_id where only target rows updated since July 2024 may
    match; other batch rows are inserted, so keys may repeat."""
    return run_batches(spark, data_dir, "visits_recent_merge", strategy="merge",
                       unique_key="visit_id",
                       predicates=[f"target.updated_at >= TIMESTAMP_NTZ'{JULY_2024}'"]).read()


def visits_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard an accumulated target and rebuild it from the full query; the
    next incremental run continues from the rebuilt state."""
    table = run_batches(spark, data_dir, "visits_refreshed", strategy="merge",
                        unique_key="visit_id", max_runs=3)
    visits = read_table(spark, data_dir, "visits").select(*VISIT_COLUMNS)
    table.full_refresh(current_visits(visits), run_key="full_refresh")
    last_key, last_batch = _restage(table.wh)[-1]
    table.apply(last_batch, f"{last_key}/after_refresh")
    return table.read()


def visits_materialization_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits model, first published as a catalog view, becomes an
    incremental table: the view is dropped, the table is built in full from
    the feed as first delivered and every later batch is merged in order.
    The table is then registered in the catalog under the view's name."""
    wh = job_warehouse(spark, "visits_switch", catalog=True)
    batches = _feed(spark, data_dir, wh)
    feed_sql = wh.source_sql("visits_feed")
    model_sql = LATEST_VISIT_PER_ID_SQL.replace("FROM visits", f"FROM ({feed_sql})")
    materialize_view(wh, "visits_model", model_sql)
    view = f"`{wh.database}`.`visits_model`"
    is_view = any(t.name == "visits_model" and t.tableType == "VIEW"
                  for t in spark.catalog.listTables(wh.database))
    table = IncrementalTable(wh, "visits_model", strategy="merge", unique_key="visit_id")
    first_key, first_batch = batches[0]
    if is_view:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        table.full_refresh(current_visits(first_batch), run_key=first_key)
    for key, batch in batches:
        table.apply(batch, key)
    table.compact()
    registered = wh.register_table("visits_model", comment="current visit records")
    return spark.table(registered)


def visits_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted and updated, and wall time, of each batch of the merge.

    The counts are observed on the write itself, so they cost no extra job."""
    wh = job_warehouse(spark, "visits_merge_metrics")
    table = IncrementalTable(wh, "visits_merged", strategy="merge", unique_key="visit_id")
    rows = []
    for key, batch in _feed(spark, data_dir, wh):
        r = table.apply(batch, key)
        rows.append((int(key.split("=")[1]), r.rows_inserted, r.rows_updated, r.elapsed_ms))
    schema = "batch_no int, rows_inserted bigint, rows_updated bigint, elapsed_ms bigint"
    return spark.createDataFrame(rows, schema)


MERGE_METRICS_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT batch_no, visit_id FROM visits),
     f AS (SELECT visit_id, min(batch_no) AS first_batch FROM visits GROUP BY visit_id)
SELECT b.batch_no,
       count(*) FILTER (WHERE f.first_batch = b.batch_no) AS rows_inserted,
       count(*) FILTER (WHERE f.first_batch < b.batch_no) AS rows_updated
FROM b JOIN f USING (visit_id) GROUP BY b.batch_no
"""


def run_visits_merge(spark: SparkSession, data_dir: str, root: str,
                     max_runs: int | None = None) -> IncrementalTable:
    """The restartable weekly merge kept under ``root``: applies at most
    ``max_runs`` batches not yet applied, continuing where the last completed
    run stopped.  Safe to call any number of times."""
    return run_batches(spark, data_dir, "visits_merged", root=root, strategy="merge",
                       unique_key="visit_id", max_runs=max_runs)


def visits_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly merge stopped after a few runs, restarted, stopped again and
    finished, with a replay of an applied batch in between."""
    from tablewright.session import new_run_dir
    root = new_run_dir(spark, "visits_merge_restart")
    first = run_visits_merge(spark, data_dir, root, max_runs=5)
    replay_key, replay_batch = _restage(first.wh)[2]
    assert not first.apply(replay_batch, replay_key).applied
    run_visits_merge(spark, data_dir, root, max_runs=20)
    return run_visits_merge(spark, data_dir, root).read()


def state_totals_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers of a view of state totals see after each weekly merge.

    The merged table keeps one name through all runs, and the view on it is
    defined once; each run's reading is added to a table of its own."""
    wh = job_warehouse(spark, "state_totals_by_run", catalog=True)
    table = IncrementalTable(wh, "visits_merged", strategy="merge", unique_key="visit_id", compact_after=READ_EACH_RUN)
    view = None
    for key, batch in _feed(spark, data_dir, wh):
        table.apply(batch, key)
        if view is None:
            current = wh.register_table("visits_merged", as_view=True)
            view = wh.publish_view("state_totals", f"SELECT state, count(*) AS n_visits, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount "
                                                   f"FROM {current} GROUP BY state")
        seen = spark.table(view).select(F.lit(int(key.split("=")[1])).alias("batch_no"), "*")
        wh.publish("totals_seen", seen.coalesce(1), mode="append", run_key=key)
    return wh.read("totals_seen")


STATE_TOTALS_BY_RUN_SQL = """
WITH s AS (SELECT r.run, v.*, row_number() OVER (PARTITION BY r.run, v.visit_id ORDER BY v.batch_no DESC) AS rn
           FROM (SELECT DISTINCT batch_no AS run FROM visits) r JOIN visits v ON v.batch_no <= r.run)
SELECT run AS batch_no, state, count(*) AS n_visits, sum(amount) AS total_amount FROM s WHERE rn = 1 GROUP BY run, state
"""


def visits_late_lookback(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Run r sees all rows delivered up to batch r and merges, by visit_id,
    those updated after the target's greatest updated_at minus ``days``; among
    the taken rows of one visit the greatest batch wins."""
    wh = job_warehouse(spark, "visits_late_lookback")
    batches = _feed(spark, data_dir, wh)
    feed = wh.read("visits_feed")
    table = IncrementalTable(wh, "visits_lookback", strategy="merge", unique_key="visit_id")
    for key, _ in batches:
        upto = int(key.split("=")[1])
        seen = feed.where(F.col("batch_no") <= upto)
        target = None
        if table.exists():
            # The batch is read several times, so the mark is worked out before.
            mark = wh.read_greatest("visits_lookback", "updated_at").agg(F.max("updated_at").cast("string")).first()[0]
            target = spark.range(1).select(F.lit(mark).cast("timestamp_ntz").alias("updated_at"))
        taken = high_water_filter(seen, target, "updated_at", lookback=f"INTERVAL {days} DAYS")
        table.apply(current_visits(taken), key)
    return table.read()


def visits_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between the merged target and a full rebuild, with
    the side that holds more copies and the difference.  Raises when any row
    differs, after computing the difference."""
    merged = visits_merge_upsert(spark, data_dir)
    rebuilt = current_visits(read_table(spark, data_dir, "visits"))
    # Stored, so that both tables are read and compared once.
    wh = job_warehouse(spark, "visits_reconcile")
    if wh.publish("differences", relations_diff(merged, rebuilt)).rows_written:
        raise AssertionError("the merged visits differ from a full rebuild")
    return wh.read("differences")


# ------------------------------------------------------- partition scoped
def visits_partitioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly upsert into a target partitioned by state that rewrites only
    the partitions holding batch rows or the target rows they replace (a
    correction may move a visit to another state).  Other partitions keep
    their files; a partition left empty is dropped."""
    return run_batches(spark, data_dir, "visits_by_state", strategy="merge", unique_key="visit_id",
                       partition_by=["state"]).read()


def run_daily_rollup(wh: Warehouse, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Apply batches of visits to the current records and then recompute the
    totals of the dates that changed.

    Only the totals are partitioned by date.  The records' manifest names the dates
    that their last run touched, so a job stopped between the two writes goes on
    from there.
    """
    current = IncrementalTable(wh, "visits_current", strategy="merge", unique_key="visit_id", compact_after=READ_EACH_RUN)
    date = F.col("last_visit_date").cast("string")
    for key, batch in batches:
        if key in wh.applied_runs("visits_daily"):
            continue
        if current.exists() and not current.applied(key):
            replaced = wh.read_keys("visits_current", batch, few=True)
            dates = [r[0] for r in batch.select(date).union(replaced.select(date)).distinct().collect()]
            current.apply(batch, key, info={"dates": dates})
        else:
            current.apply(batch, key)
        dates = wh.manifest("visits_current").info.get("dates")
        rows = current.read()
        if dates is not None:
            rows = rows.where(date.isin([d for d in dates if d]) | (date.isNull() if None in dates else F.lit(False)))
        wh.publish("visits_daily", daily_totals(rows), run_key=key, partition_by=["last_visit_date"], replace_partitions=dates)
    return wh.read("visits_daily")


def visits_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visit totals per state over the current visit records.  Each batch
    rewrites only the dates that hold its rows or the rows it replaces, so the
    result always equals a full recomputation."""
    wh = job_warehouse(spark, "visits_daily_rollup")
    return run_daily_rollup(wh, _feed(spark, data_dir, wh))


def daily_totals(visits: DataFrame) -> DataFrame:
    """Rows, summed amount and summed visit_count per (date, state)."""
    return visits.groupBy("last_visit_date", "state").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("visit_count").cast("bigint").alias("total_count"))


DAILY_ROLLUP_SQL = """
SELECT last_visit_date, state, count(*) AS n_visits,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(visit_count) AS BIGINT) AS total_count
FROM (""" + LATEST_VISIT_PER_ID_SQL + """) GROUP BY last_visit_date, state
"""


# ---------------------------------------------------------------- custom
@by_key
def keep_newest(target: DataFrame | None, batch: DataFrame, unique_key=None,
                predicates=None, **_) -> DataFrame:
    """A user strategy: upsert that never lets an older version (by
    updated_at, then batch_no) replace a newer one; batch rows failing the
    predicates are ignored."""
    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key)
    if predicates:
        for p in predicates:
            batch = batch.alias("source").where(F.expr(p)).select(*batch.columns)
    rows = batch if target is None else target.unionByName(batch.select(*target.columns))
    return latest_per_key(rows.dropDuplicates(), keys,
                          [F.col("updated_at").desc_nulls_last(), F.col("batch_no").desc()])


def custom_incremental_strategy(spark: SparkSession, data_dir: str,
                                strategy: Callable = keep_newest) -> DataFrame:
    """Visits batches applied with a user-supplied strategy function of
    target, batch, key and predicates (by default :func:`keep_newest`, with a
    predicate that ignores rows without an updated_at)."""
    return run_batches(spark, data_dir, "visits_custom", strategy=strategy,
                       unique_key="visit_id",
                       predicates=["source.updated_at IS NOT NULL"]).read()


# --------------------------------------------------- results in closed form
# DuckDB SQL over the raw tables that states what each job leaves behind.

ALL_VISIT_ROWS_SQL = "SELECT * FROM visits"

RECONCILE_DIFFERENCES_SQL = ("SELECT *, 'a_only' AS side, CAST(0 AS BIGINT) AS n FROM visits "
                             "WHERE false")

HIGH_WATER_ROWS_SQL = """
WITH m AS (SELECT batch_no, max(updated_at) AS mx FROM visits GROUP BY batch_no),
     c AS (SELECT batch_no, max(mx) OVER (ORDER BY batch_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM m)
SELECT v.* FROM visits v JOIN c USING (batch_no)
WHERE c.prev IS NULL OR v.updated_at > c.prev
"""

DELETE_INSERT_STATE_ROWS_SQL = """
SELECT v.* FROM visits v
JOIN (SELECT state, max(batch_no) AS b FROM visits WHERE state IS NOT NULL GROUP BY state) g
  ON v.state = g.state AND v.batch_no = g.b
UNION ALL SELECT * FROM visits WHERE state IS NULL
"""

DELETE_INSERT_PLACE_ROWS_SQL = """
SELECT v.* FROM visits v
JOIN (SELECT state, county, city, max(batch_no) AS b FROM visits
      WHERE state IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL
      GROUP BY state, county, city) g
  ON v.state = g.state AND v.county = g.county AND v.city = g.city AND v.batch_no = g.b
UNION ALL SELECT * FROM visits WHERE state IS NULL OR county IS NULL OR city IS NULL
"""

DELETE_INSERT_RECENT_ROWS_SQL = """
SELECT v.* FROM visits v
JOIN (SELECT visit_id, max(batch_no) AS b FROM visits GROUP BY visit_id) g USING (visit_id)
WHERE v.batch_no = g.b OR v.updated_at < TIMESTAMP '2024-03-01 00:00:00'
"""

MERGE_UPDATE_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits),
     lo AS (SELECT * FROM d WHERE (visit_id, batch_no) IN
            (SELECT visit_id, min(batch_no) FROM d GROUP BY visit_id)),
     hi AS (SELECT * FROM d WHERE (visit_id, batch_no) IN
            (SELECT visit_id, max(batch_no) FROM d GROUP BY visit_id))
SELECT lo.visit_id, lo.batch_no, lo.loaded_at, lo.state, lo.county, lo.city, lo.person_id,
       lo.last_visit_date, hi.visit_count, hi.amount, hi.updated_at, lo.channel, lo.notes
FROM lo JOIN hi USING (visit_id)
"""

MERGE_EXCLUDE_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits),
     lo AS (SELECT * FROM d WHERE (visit_id, batch_no) IN
            (SELECT visit_id, min(batch_no) FROM d GROUP BY visit_id)),
     hi AS (SELECT * FROM d WHERE (visit_id, batch_no) IN
            (SELECT visit_id, max(batch_no) FROM d GROUP BY visit_id))
SELECT hi.visit_id, lo.batch_no, lo.loaded_at, hi.state, hi.county, hi.city, hi.person_id,
       hi.last_visit_date, hi.visit_count, hi.amount, hi.updated_at, hi.channel, lo.notes
FROM lo JOIN hi USING (visit_id)
"""

LATE_LOOKBACK_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits),
     m AS (SELECT batch_no, max(updated_at) AS mx FROM d GROUP BY batch_no),
     runs AS (SELECT batch_no AS r,
                     max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 7 DAY AS threshold
              FROM m),
     taken AS (SELECT d.visit_id, d.batch_no, runs.r FROM d JOIN runs ON d.batch_no <= runs.r
               WHERE runs.threshold IS NULL OR d.updated_at > runs.threshold),
     last_run AS (SELECT visit_id, max(r) AS r FROM taken GROUP BY visit_id),
     pick AS (SELECT t.visit_id, max(t.batch_no) AS batch_no FROM taken t
              JOIN last_run l ON t.visit_id = l.visit_id AND t.r = l.r GROUP BY t.visit_id)
SELECT d.* FROM d JOIN pick USING (visit_id, batch_no)
"""


# ------------------------------------------------------- schema evolution
def merge_evolving_batches(spark: SparkSession, batches: list[tuple[str, DataFrame]], job: str,
                           on_schema_change: str = "ignore", *,
                           wh: Warehouse | None = None) -> IncrementalTable:
    """Upsert ``(run_key, batch)`` pairs by visit_id in order while the
    batches' schema changes, under ``on_schema_change``.  With ``fail`` the
    first changed batch raises :class:`SchemaChangeError` before anything is
    written, leaving the table as the last completed run published it."""
    table = IncrementalTable(wh or job_warehouse(spark, job), job, strategy="merge",
                             unique_key="visit_id", on_schema_change=on_schema_change)
    for key, batch in batches:
        table.apply(batch, key)
    return table
