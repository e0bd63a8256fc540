"""Seed files of partners: regional timestamps, and headers that differ in
order, letter case and columns.

A file is loaded whole or not at all when its table has constraints: a file
that breaks one is reported, and the table keeps the rows it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.models import materialize_table
from tablewright.operators.publish import Warehouse
from tablewright.plans.common import job_warehouse
from tablewright.plans.seeds import TYPED_COLUMNS, seed_lines, seed_quarantine, seed_rows, store_seed
from tablewright.sources import read_table
from tablewright.sources.csv_text import parse_lines, rejected_lines

PARTNER_COLUMNS = TYPED_COLUMNS + ["color_code", "remark", "fee"]
PARTNER_TYPES = {"rec_id": "bigint", "flag": "boolean", "event_at": "timestamp dd/MM/yyyy HH:mm", "fee": "decimal(18,2)"}


def store_partner_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Parse partner files into the table ``partner`` and its quarantine."""
    parsed = parse_lines(lines).withColumn("header_fields", F.transform("header_fields", F.lower))
    store_seed(wh, "partner", parsed, PARTNER_COLUMNS, PARTNER_TYPES, strict=True)


def partner_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every partner file; lines that are malformed or hold a value that
    does not convert go to the quarantine."""
    wh = job_warehouse(spark, "partner_seed_load")
    store_partner_lines(wh, read_table(spark, data_dir, "partner_lines"))
    return seed_rows(wh, "partner")


def seed_typed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed lines of all typed seed files, the partners' included."""
    wh = job_warehouse(spark, "seed_typed_rejects")
    partner = read_table(spark, data_dir, "partner_lines").where(F.col("file_name").startswith("typed_"))
    lines = seed_lines(spark, data_dir, "typed_").unionByName(partner)
    return materialize_table(wh, "typed_rejects", rejected_lines(parse_lines(lines)).select("file_name", "line_no", "line"))


def file_faults(rows: DataFrame, quarantine: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per file that breaks a rule: its lines in the quarantine, rows
    without ``rec_id``, rows that share a ``rec_id`` with another, and rows with
    a ``color_code`` that ``codes`` lacks.

    Rows are counted per file and value first, so that the size of a file does
    not matter to the joins."""
    per_id = rows.groupBy("file_name", "rec_id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.select("file_name", F.when(F.col("rec_id").isNull(), "missing rec_id").when(F.col("n") > 1, "repeated rec_id")
                        .alias("fault"), "n")
    unknown = (rows.where("color_code is not null").groupBy("file_name", "color_code").agg(F.count(F.lit(1)).alias("n"))
               .join(codes.select(F.col("code").alias("color_code")).distinct(), "color_code", "left_anti")
               .select("file_name", F.lit("unknown color_code").alias("fault"), "n"))
    unread = quarantine.groupBy("file_name").agg(F.lit("unreadable lines").alias("fault"), F.count(F.lit(1)).alias("n"))
    faults = ids.unionByName(unknown).unionByName(unread).where("fault is not null")
    return faults.groupBy("file_name").pivot("fault", FAULTS).agg(F.sum("n")).na.fill(0)


FAULTS = ["unreadable lines", "missing rec_id", "repeated rec_id", "unknown color_code"]


def load_partner_files(wh: Warehouse, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the files of ``lines`` that keep every rule to the table ``accepted``
    and list the others in ``refused``.  Files loaded before are skipped."""
    if wh.exists("accepted"):
        lines = lines.join(wh.read("accepted").select("file_name").distinct(), "file_name", "left_anti")
    store_partner_lines(wh, lines)
    rows = seed_rows(wh, "partner")
    wh.publish("refused", file_faults(rows, seed_quarantine(wh, "partner"), codes))
    wh.publish("accepted", rows.join(wh.read("refused").select("file_name"), "file_name", "left_anti"), mode="append")
    return wh.read("accepted")


def partner_constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner files under constraints: ``rec_id`` is the key within a
    file and every ``color_code`` is known.  A file that breaks one is refused whole."""
    wh = job_warehouse(spark, "partner_constrained_load")
    return load_partner_files(wh, read_table(spark, data_dir, "partner_lines"), read_table(spark, data_dir, "color_codes"))
