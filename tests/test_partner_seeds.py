"""Partner files: regional values, differing headers, and files refused whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewright.operators.sql_project import ModelCycleError, build_models
from tablewright.plans.common import job_warehouse
from tablewright.plans.partner_seeds import load_partner_files


def lines_of(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_file_that_breaks_a_rule_is_refused_whole(spark):
    wh = job_warehouse(spark, "partner_rules")
    codes = spark.createDataFrame([("C01",), ("C02",)], "code string")
    header = "rec_id,color_code"
    files = {"good": [header, "1,C01", "2,"], "no id": [header, "1,C01", ",C01"], "repeated": [header, "1,C01", "1,C02"],
             "unknown": [header, "1,c01", "2,C01"], "malformed": [header, "1", "2,C01"]}
    lines = lines_of(spark, files)
    for _ in range(2):
        accepted = load_partner_files(wh, lines, codes)
        assert sorted(r[0] for r in accepted.select("file_name").collect()) == ["good", "good"]
        faults = {r["file_name"]: [r[f] for f in ("unreadable lines", "missing rec_id", "repeated rec_id", "unknown color_code")]
                  for r in wh.read("refused").collect()}
        assert faults == {"no id": [0, 1, 0, 0], "repeated": [0, 0, 2, 0], "unknown": [0, 0, 0, 1], "malformed": [1, 0, 0, 0]}
    load_partner_files(wh, lines_of(spark, {"later": [header, "1,C02"]}), codes)
    assert wh.read("accepted").count() == 3


def test_models_are_built_after_those_they_read(spark):
    wh = job_warehouse(spark, "models", catalog=True)
    texts = {"total": "SELECT sum(n) AS n FROM doubled", "doubled": "SELECT 2 * n AS n FROM base", "base": "SELECT explode(array(1, 2)) AS n"}
    assert build_models(wh, texts) == ["base", "doubled", "total"]
    assert spark.table(f"{wh.database}.total").first()["n"] == 6
    with pytest.raises(ModelCycleError):
        build_models(wh, {"a": "SELECT * FROM b", "b": "SELECT * FROM a"})
