"""Sessions of users from a stream of events.

Two streams share the work.  The first sets late events aside: those at or
before the newest event of all earlier portions less ``patience``.  The second
builds sessions from the others with Spark's session windows; its watermark has
the same patience, so it drops none of them.  A session that the watermark has
passed is written and leaves the stream's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.publish import Warehouse
from tablewright.streaming.loads import append_stream, run_key

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
EVENT = ["user_id", "event_id", "ts"]


def as_instant(local: Column) -> Column:
    """A time without zone as a timestamp, the same in every session's zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), local))


def as_local(instant: Column) -> Column:
    """The reverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH))


class UserSessions:
    """Tables ``sessions`` and ``late_events`` in ``warehouse``, fed from streams
    of ``user_id, event_id, ts``.

    Events of a user belong together as long as each comes at most ``gap`` after
    the one before.  Repeated events count once; those without a user or a time
    belong to no session.
    """

    def __init__(self, warehouse: Warehouse, gap: dt.timedelta, patience: dt.timedelta | None = None):
        self._warehouse = warehouse
        self._gap, self._patience = gap, gap if patience is None else patience

    def _newest(self) -> dt.datetime | None:
        state = self._warehouse.manifest("timely_events")
        return dt.datetime.fromisoformat(state.info["newest"]) if state and state.info.get("newest") else None

    def _sort_out(self, events: DataFrame, key: str) -> None:
        """Append a portion's events to ``timely_events`` or ``late_events``."""
        newest = self._newest()
        events = events.select(*EVENT).where("user_id is not null and ts is not null")
        late = F.lit(False) if newest is None else F.col("ts") <= F.lit(newest - self._patience).cast("timestamp_ntz")
        # The late ones first: the other table's state says what is late.
        if key not in self._warehouse.applied_runs("late_events"):
            self._warehouse.publish("late_events", events.where(late), mode="append", run_key=key)
        if key not in self._warehouse.applied_runs("timely_events"):
            last = max((t for t in (events.agg(F.max("ts")).first()[0], newest) if t), default=None)
            self._warehouse.publish("timely_events", events.where(~late), mode="append", run_key=key,
                                    info={"newest": last.isoformat() if last else None})

    def _close_sessions(self) -> None:
        events = self._warehouse.read_stream("timely_events").withColumn("ts", as_instant(F.col("ts")))
        seconds = lambda span: f"{int(span.total_seconds())} seconds"
        sessions = (events.withWatermark("ts", seconds(self._patience)).dropDuplicates(EVENT)
                    .groupBy("user_id", F.session_window("ts", seconds(self._gap)).alias("session")).agg(F.max("ts").alias("last"), F.count(F.lit(1)).alias("n_events")))
        append_stream(sessions.select("user_id", as_local(F.col("session.start")).alias("session_start"), as_local(F.col("last")).alias("session_end"), "n_events"),
                      self._warehouse, "sessions", f"{self._warehouse.root}/_sessions_checkpoint").awaitTermination()

    def process(self, events: DataFrame, checkpoint: str) -> None:
        """Take in all that has arrived in the stream ``events`` since the last
        call, and write the sessions that are finished."""
        (events.writeStream.foreachBatch(lambda rows, number: self._sort_out(rows, run_key(checkpoint, number)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
        self._close_sessions()

    def finish(self) -> None:
        """Write the sessions still open, for a stream that has ended.  A last row
        of no user moves the watermark past them all."""
        newest = self._newest()
        if newest is None or "end" in self._warehouse.applied_runs("timely_events"):
            return
        after = newest + 2 * self._gap + self._patience + dt.timedelta(seconds=1)
        end = self._warehouse.read("timely_events").limit(0)
        row = self._warehouse.spark.range(1).select(*[F.lit(after if c == "ts" else None).cast(end.schema[c].dataType).alias(c) for c in EVENT])
        self._warehouse.publish("timely_events", row, mode="append", run_key="end", info={"newest": newest.isoformat()})
        self._close_sessions()

    def late_events(self) -> DataFrame:
        return self._warehouse.read("late_events")

    def sessions(self) -> DataFrame:
        return self._warehouse.read("sessions")


# A row for each session of events that lie at most six hours apart.
USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     b AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR, true) AS begins FROM e),
     s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM s GROUP BY user_id, session
"""
