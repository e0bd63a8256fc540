"""Warehouse functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablewright import functions as tf


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_datediff_rounds_fractions_up(spark):
    rows = [
        ("2018-01-01 00:00:00", "2018-01-01 01:00:01", "hour", 2),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "second", 1),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "minute", 1),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "hour", 1),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "day", 1),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "month", 1),
        ("2018-12-31 23:59:59.999999", "2019-01-01 00:00:00", "year", 1),
        ("2018-01-01 00:00:00", "2018-02-01 00:00:00", "month", 1),
        ("2018-01-31 00:00:00", "2018-02-28 00:00:00", "month", 1),
        ("2018-01-15 00:00:00", "2018-03-16 00:00:00", "month", 3),
        ("2019-03-01 00:00:00", "2018-01-01 00:00:00", "month", -14),
        ("2018-01-01 00:00:00", "2020-01-01 00:00:00", "year", 2),
        ("2018-01-01 00:00:10", "2018-01-01 00:00:00", "second", -10),
        ("2018-01-01 00:00:00", "2018-01-01 00:00:00.5", "second", 1),
        (None, "2018-01-01 00:00:00", "day", None),
    ]
    df = spark.createDataFrame([(ts(a), ts(b), u, e) for a, b, u, e in rows],
                               "a timestamp_ntz, b timestamp_ntz, unit string, expected bigint")
    for unit in {r[2] for r in rows}:
        got = (df.where(F.col("unit") == unit)
               .select(tf.datediff("a", "b", unit).alias("got"), "expected").collect())
        for r in got:
            assert r["got"] == r["expected"], (unit, r)


def test_dateadd_keeps_time_and_clamps_month_ends(spark):
    df = spark.createDataFrame([(ts("2024-02-29 10:30:00"),), (ts("2024-11-30 00:00:01"),), (None,)],
                               "t timestamp_ntz")
    out = df.select(tf.dateadd("year", 1, "t").alias("y"), tf.dateadd("month", 3, "t").alias("m"),
                    tf.dateadd("hour", 36, "t").alias("h")).collect()
    assert out[0]["y"] == ts("2025-02-28 10:30:00")
    assert out[1]["m"] == ts("2025-02-28 00:00:01")
    assert out[0]["h"] == ts("2024-03-01 22:30:00")
    assert out[2]["y"] is None


def test_last_day_and_truncation(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 15), ts("2024-05-15 13:14:15.5")), (None, None)],
                               "d date, t timestamp_ntz")
    r = df.select(tf.last_day("d", "month").alias("m"), tf.last_day("d", "quarter").alias("q"),
                  tf.last_day("d", "year").alias("y"), tf.last_day("d", "week").alias("w"),
                  tf.date_trunc("day", "t").alias("ds"), tf.date_trunc("month", "t").alias("ms"),
                  tf.date_trunc("hour", "t").alias("hs")).collect()
    assert r[0]["m"] == dt.date(2024, 5, 31)
    assert r[0]["q"] == dt.date(2024, 6, 30)
    assert r[0]["y"] == dt.date(2024, 12, 31)
    assert r[0]["w"] == dt.date(2024, 5, 19)
    assert r[0]["ds"] == ts("2024-05-15 00:00:00")
    assert r[0]["ms"] == ts("2024-05-01 00:00:00")
    assert r[0]["hs"] == ts("2024-05-15 13:00:00")
    assert all(v is None for v in r[1])
    assert dict(df.select(tf.date_trunc("day", "t").alias("x")).dtypes)["x"] == "timestamp_ntz"


def test_string_functions_treat_empty_as_null(spark):
    df = spark.createDataFrame([("ab", "c"), (None, "c"), ("", None), (None, None), ("ñé", "")],
                               "a string, b string")
    got = df.select(tf.concat("a", "b").alias("c"), tf.length("a").alias("n"),
                    tf.md5_hex("a").alias("h"), tf.right("a", 1).alias("r"),
                    tf.right("a", 0).alias("r0")).collect()
    assert [r["c"] for r in got] == ["abc", "c", None, None, "ñé"]
    assert [r["n"] for r in got] == [2, None, None, None, 2]
    assert got[0]["h"] == "187ef4436122d1cc2f40dc2b92f0eba0"
    assert got[2]["h"] is None
    assert got[0]["r"] == "b" and got[0]["r0"] is None


def test_position_replace_and_after_first(spark):
    df = spark.createDataFrame([("a@example.com",), ("no-at",), (None,), ("x@",)], "e string")
    got = df.select(tf.position("@", "e").alias("p"), tf.after_first("e", "@").alias("d"),
                    tf.replace("e", "@example.com", None).alias("l")).collect()
    assert [r["p"] for r in got] == [2, 0, None, 2]
    assert [r["d"] for r in got] == ["example.com", None, None, None]
    assert [r["l"] for r in got] == ["a", "no-at", None, "x@"]


def test_bool_text_and_safe_cast(spark):
    df = spark.createDataFrame([(True, "12"), (False, "x"), (None, None)], "b boolean, s string")
    got = df.select(tf.bool_to_text("b").alias("t"), tf.safe_cast("s", "int").alias("i")).collect()
    assert [r["t"] for r in got] == ["TRUE", "FALSE", None]
    assert [r["i"] for r in got] == [12, None, None]
    wide = spark.createDataFrame([("9" * 36,)], "s string").select(
        tf.type_cast("s", "bigint").alias("v")).first()["v"]
    assert wide == decimal.Decimal("9" * 36)


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("a", True, "x", 2), ("a", False, "y", 1), ("b", False, None, 1), ("b", None, "z", 2),
         ("c", None, None, 1), ("a", True, "x", 3)],
        "k string, flag boolean, s string, o int")
    got = {r["k"]: r for r in df.groupBy("k").agg(
        tf.bool_or("flag").alias("any"), tf.any_value("s").alias("v"),
        tf.listagg("s", ",", order_by="o").alias("ordered"),
        tf.listagg("s", distinct=True, order_by="s").alias("dist")).collect()}
    assert got["a"]["any"] is True and got["b"]["any"] is False and got["c"]["any"] is False
    assert got["a"]["v"] == "x"
    assert got["a"]["ordered"] == "y,x,x"
    assert got["a"]["dist"] == "x,y"
    assert got["c"]["ordered"] is None or got["c"]["ordered"] == ""


def test_empty_as_null_keeps_spaces(spark):
    df = spark.createDataFrame([("", " ", 1), ("a", None, 2)], "a string, b string, n int")
    got = tf.empty_as_null(df).collect()
    assert got[0]["a"] is None and got[0]["b"] == " " and got[1]["a"] == "a"
