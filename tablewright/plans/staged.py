"""Contract enforcement and checks on rows a model produces as text.

``staged_rows`` holds the rows of a model before its contract is applied:
``id decimal(18,0) not null, color varchar(50), date_day date,
amount decimal(18,2), color_code string``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalar import blank_to_null, empty_as_null
from tablewright.operators.checks import foreign_key, primary_key
from tablewright.operators.constraints import ConstraintError, Constraints
from tablewright.operators.contracts import convert_text, enforce, parse_contract
from tablewright.plans.common import job_warehouse
from tablewright.sources import read_table

STAGED_CONTRACT = parse_contract(
    "id decimal(18,0) not null, color varchar(50), date_day date, "
    "amount decimal(18,2), color_code string")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rows")


def staged_contract_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged rows that satisfy the contract, converted to its
    types and order; failing rows are stored in a quarantine with row_no."""
    wh = job_warehouse(spark, "staged_contract_enforce")
    passed, rejected = enforce(_staged(spark, data_dir), STAGED_CONTRACT, key="row_no")
    wh.publish("staged_quarantine", rejected)
    wh.publish("staged_typed", passed)
    return wh.read("staged_typed")


# Conversion rules written out in DuckDB SQL (a row passes when id converts
# and every other non-empty value converts).
_STAGED_CONVERTED_SQL = """
WITH s AS (SELECT row_no, nullif(id, '') AS id, nullif(color, '') AS color,
                  nullif(date_day, '') AS date_day, nullif(amount, '') AS amount,
                  nullif(color_code, '') AS color_code FROM staged_rows),
     c AS (SELECT *,
             CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+')
                   AND length(regexp_replace(trim(id), '^[+-]', '')) <= 18
                  THEN TRY_CAST(trim(id) AS DECIMAL(18,0)) END AS id_num,
             CASE WHEN length(color) <= 50 THEN color END AS color_ok,
             CASE WHEN regexp_full_match(date_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(date_day AS DATE) END AS day,
             CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(TRY_CAST(amount AS DOUBLE) AS DECIMAL(18,2)) END AS amount_num
           FROM s)
"""

CONTRACT_PASSING_ROWS_SQL = _STAGED_CONVERTED_SQL + """
SELECT id_num AS id, color_ok AS color, day AS date_day, amount_num AS amount, color_code
FROM c
WHERE id_num IS NOT NULL AND (color IS NULL OR color_ok IS NOT NULL)
  AND (date_day IS NULL OR day IS NOT NULL) AND (amount IS NULL OR amount_num IS NOT NULL)
"""


def staged_not_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guard the staged write with the NOT NULL constraint on id.

    The table first holds the rows with an id.  The write of all rows is
    published only if the constraint holds, so on failure the table stays
    readable and unchanged."""
    wh = job_warehouse(spark, "staged_not_null_gate")
    rows = _staged(spark, data_dir).select(*[blank_to_null(F.col(c.name)).alias(c.name) for c in STAGED_CONTRACT])
    wh.publish("staged", rows.where(F.col("id").isNotNull()))
    nulls = 0
    try:
        wh.publish("staged", rows, constraints=Constraints(not_null=["id"]))
    except ConstraintError as broken:
        nulls = broken.violations["not null id"]
    return spark.createDataFrame([("id", nulls, nulls == 0)], "column_name string, null_count bigint, passed boolean")


NOT_NULL_GATE_SQL = """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL OR id = '') AS null_count,
       count(*) FILTER (WHERE id IS NULL OR id = '') = 0 AS passed
FROM staged_rows
"""


def staged_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations of id after the contract's conversion: values
    held by several rows, and one NULL row counting rows with no id.  Rows
    whose id does not convert are left out."""
    staged = _staged(spark, data_dir)
    raw = blank_to_null(F.col("id"))
    ids = staged.select(raw.alias("raw"), convert_text(raw, "decimal(18,0)").alias("id"))
    ids = ids.where(F.col("raw").isNull() | F.col("id").isNotNull()).select("id")
    return primary_key(ids, "id", "row_count")


PRIMARY_KEY_SQL = _STAGED_CONVERTED_SQL + """
SELECT id_num AS id, count(*) AS row_count FROM c
WHERE id IS NULL OR id_num IS NOT NULL
GROUP BY id_num HAVING id_num IS NULL OR count(*) > 1
"""


def staged_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose non-empty color_code matches no code in the code
    list (exact comparison)."""
    staged = _staged(spark, data_dir).select(
        "row_no", blank_to_null(F.col("color_code")).alias("color_code"))
    codes = read_table(spark, data_dir, "color_codes")
    return foreign_key(staged, codes, "color_code", "code").select("row_no", "color_code")


FOREIGN_KEY_SQL = """
SELECT row_no, color_code FROM staged_rows
WHERE color_code IS NOT NULL AND color_code <> ''
  AND color_code NOT IN (SELECT code FROM color_codes)
"""


def staged_safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with its values converted, NULL where text does not
    convert; no row is dropped."""
    s = _staged(spark, data_dir)
    return s.select(
        "row_no",
        convert_text(blank_to_null(F.col("id")), "decimal(18,0)").alias("id_num"),
        convert_text(blank_to_null(F.col("date_day")), "date").alias("day"),
        convert_text(blank_to_null(F.col("amount")), "decimal(18,2)").alias("amount_num"),
        blank_to_null(F.col("color_code")).alias("code_text"))


SAFE_CAST_SQL = _STAGED_CONVERTED_SQL + """
SELECT row_no, id_num, day, amount_num, color_code AS code_text FROM c
"""


def staged_empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with each empty string turned into NULL."""
    return empty_as_null(_staged(spark, data_dir))


EMPTY_AS_NULL_SQL = """
SELECT row_no, nullif(id, '') AS id, nullif(color, '') AS color, nullif(date_day, '') AS date_day,
       nullif(amount, '') AS amount, nullif(color_code, '') AS color_code
FROM staged_rows
"""
