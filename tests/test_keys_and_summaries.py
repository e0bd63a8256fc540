"""Foreign key candidates, weekly summaries, erasure and the catalog."""

from __future__ import annotations

from oracle import duckdb_rows
from tablewright.operators.compare import checksums, differences
from tablewright.operators.key_candidates import foreign_key_candidates
from tablewright.operators.publish import Warehouse
from tablewright.plans import week_ranges
from tablewright.plans.person_erasure import erase_everywhere
from tablewright.plans.project_docs import project_catalog


def test_foreign_key_candidates(spark):
    parent = spark.createDataFrame([(1, "a", 1.0), (2, "A", None), (3, "", 2.0)], "id int, code string, x double")
    child = spark.createDataFrame([(1, "a", 7), (1, None, 7), (9, "", 8), (None, "b", 8)], "ref int, code string, n bigint")
    found = sorted(tuple(r) for r in foreign_key_candidates({"p": parent, "c": child, "empty": child.limit(0)}).collect())
    assert found == [("c", "code", "p", "code", 3, 2, 1), ("c", "ref", "p", "id", 2, 1, 1)]


def test_ranges_of_weeks_come_near_exact_figures(spark, small_dir, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    visits = spark.read.parquet(f"{small_dir}/visits.parquet")
    week_ranges.store_summaries(wh, visits.where("batch_no < 30"))
    summaries = week_ranges.store_summaries(wh, visits)
    assert summaries.count() == summaries.select("batch_no").distinct().count()
    found = {(r[0], r[1]): r for r in week_ranges.week_ranges(summaries).collect()}
    _, exact = duckdb_rows(small_dir, week_ranges.WEEK_RANGES_SQL)
    assert len(found) == len(exact)
    for first, last, visitors, returning, either, amounts in exact:
        row = found[first, last]
        assert abs(row["visitors"] - visitors) <= max(1, 0.05 * visitors) and abs(row["returning_visitors"] - returning) <= max(1, 0.05 * either)
        below, above = (sum(sign * a <= sign * row["median_amount"] for a in amounts) for sign in (1, -1))
        assert min(below, above) >= 0.47 * len(amounts)


def test_no_file_keeps_an_erased_person(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    people = spark.createDataFrame([(1, "Ann"), (2, "Bob"), (None, "?")], "person_id bigint, name string")
    for name in ("people_current", "people_history"):
        wh.publish(name, people.limit(0))
        wh.publish(name, people)
    wh.publish("visits_current", people.selectExpr("person_id", "name as notes", "5 as amount"))
    gone = spark.createDataFrame([(2,), (7,)], "person_id bigint")
    report = {r[0]: tuple(r[1:]) for r in erase_everywhere(wh, gone).collect()}
    assert report == {"people_current": (1, 1, 2), "people_history": (1, 1, 2), "visits_current": (1, 1, 3)}
    stored = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).option("pathGlobFilter", "*.parquet").parquet(f"{tmp_path}/wh")
    assert not [r for r in stored.collect() if r["person_id"] == 2 or "Bob" in (r["name"], r["notes"])]
    assert [r["n_persons"] for r in erase_everywhere(wh, gone).collect()] == [0, 0, 0]


def test_catalog_lists_kinds_and_comments(spark, small_dir):
    rows = {(r["table_name"], r["column_name"]): r for r in project_catalog(spark, small_dir).collect()}
    assert len({r["table_schema"] for r in rows.values()}) == 1
    about = lambda *key: tuple(rows[key])[2:4] + tuple(rows[key])[5:]
    assert about("people_current", "person_id") == ("TABLE", "one row per current person", 1, "bigint", "natural key of the person")
    assert about("visits_current", "amount") == ("TABLE", None, 10, "decimal(18,2)", None)
    assert about("people_by_name", "ct") == ("VIEW", "current people per first name", 2, "bigint", None)


def test_only_ranges_that_differ_are_compared_row_by_row(spark):
    rows = spark.range(3_000).selectExpr("id as k", "cast(null as string) as a", "'x' as b")
    swapped = rows.selectExpr("k", "if(k = 7, 'x', a) as a", "if(k = 7, null, b) as b")  # the same values in other columns
    targets = {"same": rows.repartition(5), "changed": swapped, "fewer": rows.where("k <> 9"), "more": rows.union(spark.sql("select -1L, 'n', null"))}
    found = sorted(tuple(r) for r in differences(rows, targets, "k").collect())
    assert found == [("changed", 7, "changed", "a,b"), ("fewer", 9, "missing", None), ("more", -1, "extra", None)]
    assert len(set(checksums(rows, "k").collect()) ^ set(checksums(swapped, "k").collect())) == 2
