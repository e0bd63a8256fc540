"""Checks, contracts and CSV seed parsing on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from tablewright.operators import checks
from tablewright.operators.contracts import ContractError, enforce, parse_contract

import pytest


def test_checks_return_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (None, "c")],
                               "id bigint, v string")
    assert checks.not_null(df, "id").count() == 2
    assert [tuple(r) for r in checks.unique(df, "id").collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in checks.accepted_values(df, "v", ["a"]).collect()) == [
        ("b", 1), ("c", 2)]
    pk = sorted((r["id"] is None, r["row_count"]) for r in checks.primary_key(df, "id").collect())
    assert pk == [(False, 2), (True, 2)]
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [r["id"] for r in checks.foreign_key(df, parent, "id").collect()] == [2]


def test_relations_diff_and_unit_test(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    diff = sorted((r["k"], r["side"], r["n"]) for r in checks.relations_diff(a, b).collect())
    assert diff == [(1, "a_only", 1), (2, "a_only", 1), (3, "b_only", 1)]
    assert checks.relations_diff(a, a).count() == 0
    with pytest.raises(AssertionError):
        checks.assert_relations_equal(a, b)
    ut = checks.unit_test_diff(a.select("k"), b.select("k"))
    assert sorted((r["k"], r["side"]) for r in ut.collect()) == [
        (1, "actual"), (2, "actual"), (3, "expected")]


def test_contract_enforcement(spark):
    contract = parse_contract("id decimal(18,0) not null, color varchar(5), day date, "
                              "amount decimal(18,2), code string")
    # Made-up model rows with broken values.
    rows = [(1, " 12 ", "red", "2024-02-29", "1e3", "C1"),
            (2, "", "red", None, None, None),
            (3, "7", "crimson", None, None, None),
            (4, "8", None, "2024/01/01", None, None),
            (5, "9", None, "2023-02-29", None, None),
            (6, "10", "", "", "n/a", ""),
            (7, "1234567890123456789", None, None, None, None),
            (8, "-3", None, None, "2.345", None)]
    df = spark.createDataFrame(rows, "row_no bigint, id string, color string, day string, "
                                     "amount string, code string")
    passed, rejected = enforce(df, contract, key="row_no")
    got = {int(r["id"]): r for r in passed.collect()}
    assert set(got) == {12, -3}
    assert got[12]["amount"] == decimal.Decimal("1000.00")
    assert got[12]["day"] == dt.date(2024, 2, 29)
    assert got[-3]["amount"] == decimal.Decimal("2.35")
    assert sorted(r["row_no"] for r in rejected.collect()) == [2, 3, 4, 5, 6, 7]
    assert passed.columns == ["id", "color", "day", "amount", "code"]
    with pytest.raises(ContractError):
        enforce(df.select("row_no", "color", "id", "day", "amount", "code"), contract, key="row_no")


def lines_df(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")
