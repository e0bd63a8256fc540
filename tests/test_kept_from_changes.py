"""Tables kept from changes: totals of a join, history as it was known, sessions,
and versions of two tables side by side."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from oracle import assert_matches_sql
from tablewright.operators.publish import Warehouse
from tablewright.plans.people import current_people
from tablewright.plans.visit_person_history import with_person_versions
from tablewright.plans.visits import current_visits
from tablewright.streaming import known_history
from tablewright.streaming.known_history import KNOWN_HISTORY_SQL, history_as_known, known_history_stream
from tablewright.streaming.loads import read_stream
from tablewright.streaming.sessions import UserSessions

WEEK = dt.timedelta(weeks=1)
START = dt.datetime(2024, 1, 1)


def feeds(spark):
    """Four weeks of a made-up feed: records that move between persons, lower
    their amount or turn up without one, and persons who leave and return."""
    rng = random.Random(6)
    visits, changes, number = [], [], 0
    for week in range(4):
        loaded = START + week * WEEK
        for visit in rng.sample(range(30), 12):
            visits.append((visit, week, loaded, "TX", None, "A", rng.choice([None, 1, 2, 3, 4, 5, 99]), loaded.date(), 1,
                           rng.choice([None, 5, -2, 7]), loaded, "web", None))
        for person in rng.sample(range(1, 7), 3):
            number += 1
            changes.append((number, person, "A", None, None, None, "::1", None, True, loaded, loaded, rng.choice(["upsert", "upsert", "delete"])))
    # Person 50 becomes known two weeks after their visit.
    visits.append((100, 0, START, "TX", None, "A", 50, START.date(), 1, 9, START, "web", None))
    changes.append((99, 50, "A", None, None, None, "::1", None, True, START, START + 2 * WEEK, "upsert"))
    return (spark.createDataFrame(visits + visits[:5], "visit_id bigint, batch_no int, loaded_at timestamp_ntz, state string, county string, city string, "
                                  "person_id bigint, last_visit_date date, visit_count int, amount int, updated_at timestamp_ntz, channel string, notes string")
            .selectExpr("* except (amount)", "cast(amount as decimal(18,2)) amount"),
            spark.createDataFrame(changes, "change_id bigint, person_id bigint, first_name string, last_name string, email string, gender string, ip_address string, "
                                  "full_name string, is_active boolean, updated_at timestamp_ntz, loaded_at timestamp_ntz, op string"))


def test_known_history_on_odd_rows(spark, odd_dir):
    assert_matches_sql(history_as_known(spark.read.parquet(f"{odd_dir}/people_changes.parquet")), odd_dir, KNOWN_HISTORY_SQL)


def test_known_history_does_not_depend_on_how_the_stream_is_cut(spark, small_dir, tmp_path):
    changes = spark.read.parquet(f"{small_dir}/people_changes.parquet").where("person_id % 5 = 0")
    wh, landing = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/landing"
    for part in (2, 0, 1):  # later changes may arrive first
        changes.where(f"change_id % 3 = {part}").coalesce(1).write.mode("append").parquet(landing)
        known_history_stream(read_stream(spark, landing, changes.schema), wh, f"{tmp_path}/checkpoint")
    assert sorted(map(str, wh.read("known_history").collect())) == sorted(map(str, history_as_known(changes).collect()))


def test_more_changes_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    # People made up for the test, each with four changes.
    day = "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(CAST(id AS INT))"
    changes = spark.range(200).selectExpr(
        "id AS change_id", "id % 50 AS person_id", "'Ann' AS first_name", "concat('L', id) AS last_name", "concat('a', id, '@example.com') AS email",
        "'F' AS gender", "'10.0.0.1' AS ip_address", "concat('Ann L', id) AS full_name", "true AS is_active", f"{day} AS updated_at",
        f"{day} AS loaded_at", "'upsert' AS op")
    landing, tasks = f"{tmp_path}/landing", []
    changes.coalesce(1).write.parquet(landing)

    def noted(portion):
        tasks.append(portion.rdd.getNumPartitions())
        return history_as_known(portion)

    monkeypatch.setattr(known_history, "history_as_known", noted)
    monkeypatch.setattr(known_history, "CHANGES_PER_TASK", 20)
    wh = Warehouse(spark, f"{tmp_path}/wh")
    known_history_stream(read_stream(spark, landing, changes.schema), wh, f"{tmp_path}/checkpoint")
    assert tasks == [11]
    assert sorted(map(str, wh.read("known_history").collect())) == sorted(map(str, history_as_known(changes).collect()))


def test_sessions_close_late_events_are_set_aside_and_a_restart_loses_nothing(spark, tmp_path):
    hour = lambda h: dt.datetime(2024, 5, 1) + dt.timedelta(hours=h)
    wh, landing, schema = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/landing", "user_id bigint, event_id bigint, ts timestamp_ntz"
    deliveries = [
        [(1, 1, hour(0)), (1, 2, hour(6)), (1, 2, hour(6)), (2, 3, hour(1)), (None, 4, hour(2)), (2, 5, None)],
        [(1, 6, hour(12.5)), (3, 7, hour(40))],
        [(1, 8, hour(13)), (3, 9, hour(36)), (3, 10, hour(46))],  # the first of them comes 27 hours late
    ]
    closed = []
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        # A new object each time, as after a restart.
        sessions = UserSessions(Warehouse(spark, f"{tmp_path}/wh"), dt.timedelta(hours=6))
        stream = spark.readStream.schema(schema).parquet(landing)
        sessions.process(stream, f"{tmp_path}/checkpoint")
        closed.append(sorted(tuple(r) for r in sessions.sessions().collect()))
    old = [(1, hour(0), hour(6), 2), (1, hour(12.5), hour(12.5), 1), (2, hour(1), hour(1), 1)]
    assert closed[0] == [] and closed[1] == old  # they leave the state while the last one stays open
    assert [r["event_id"] for r in sessions.late_events().collect()] == [8]
    sessions.finish()
    sessions.finish()
    assert sorted(tuple(r) for r in sessions.sessions().collect()) == [*old, (3, hour(36), hour(46), 3)]


def test_versions_are_cut_where_the_person_changes(spark):
    day = lambda d: dt.datetime(2024, 3, d)
    records = spark.createDataFrame(
        [("a", 1, 7, day(1), day(20)), ("b", 1, 7, day(20), None), ("c", 2, None, day(1), None), ("d", 3, 8, day(2), day(3))],
        "scd_id string, visit_id bigint, person_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz").selectExpr("*", "'TX' state", "1 amount")
    people = spark.createDataFrame([(7, "x", day(5), day(10)), (7, "y", day(10), day(15)), (7, "z", day(20), None)],
                                   "person_id bigint, email string, valid_from timestamp_ntz, valid_to timestamp_ntz").selectExpr("*", "true is_active")
    rows = [(r["scd_id"], r["email"], r["valid_from"], r["valid_to"]) for r in with_person_versions(records, people).collect()]
    assert sorted(rows, key=lambda r: r[::2]) == [
        ("a", None, day(1), day(5)), ("a", "x", day(5), day(10)), ("a", "y", day(10), day(15)), ("a", None, day(15), day(20)),
        ("b", "z", day(20), None), ("c", None, day(1), None), ("d", None, day(2), day(3))]
