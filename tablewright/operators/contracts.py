"""Model contracts: declared columns, order, types and constraints.

A contract is checked in two steps.  First the model's columns must be
exactly the declared names in the declared order (an error otherwise).  Then
every row is converted to the declared types with strict rules; a row whose
non-NULL values all convert and whose NOT NULL columns are filled passes,
any other row goes to a quarantine with its identifying column.  Both
outputs come from one pass: the conversion is computed once per row and the
pass/fail flag splits it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.scalar import blank_to_null

# Text shapes accepted by the strict conversions.
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class ContractError(ValueError):
    """The model's columns do not match the contract."""


@dataclass
class ColumnContract:
    name: str
    data_type: str
    not_null: bool = False


def parse_contract(text: str) -> list[ColumnContract]:
    """``"id decimal(18,0) not null, color varchar(50), ..."`` to columns."""
    cols = []
    for part in re.split(r",(?![^()]*\))", text):
        words = part.strip()
        if not words:
            continue
        m = re.match(r"^`?(\w+)`?\s+(.+?)(\s+not\s+null)?$", words, re.IGNORECASE)
        if not m:
            raise ContractError(f"cannot read column declaration {words!r}")
        cols.append(ColumnContract(m.group(1), m.group(2).strip().lower(), bool(m.group(3))))
    return cols


def check_columns(df: DataFrame, contract: list[ColumnContract], ignore: list[str] = ()) -> None:
    """The model's columns, apart from ``ignore``, must be the declared names
    in the declared order (names compared without case)."""
    have = [c for c in df.columns if c not in ignore]
    want = [c.name for c in contract]
    if [h.lower() for h in have] != [w.lower() for w in want]:
        raise ContractError(f"columns {have} do not match the contract {want}")


def convert_text(col: Column, data_type: str) -> Column:
    """Strict conversion of text to ``data_type``; NULL when it does not convert.

    Integers (scale-0 decimals, bigint, int): optional sign and digits,
    surrounding spaces ignored, within the type's range (a decimal: at most
    its digits).  Decimals: a
    decimal number, exponent allowed, rounded half up, NULL if it does not
    fit.  Dates: exactly ``yyyy-MM-dd`` and a real date.  Sized text: kept as
    is if no longer than the size.  Other types: Spark's cast, NULL on failure.
    """
    t = data_type.lower().replace(" ", "")
    dec = re.match(r"^(?:decimal|numeric)\((\d+),(\d+)\)$", t)
    if dec and int(dec.group(2)) == 0 or t in ("bigint", "int", "integer", "smallint"):
        trimmed = F.trim(col)
        ok = F.regexp_like(trimmed, F.lit(SIGNED_INTEGER_TEXT))
        if dec:
            ok &= F.length(F.regexp_replace(trimmed, "^[+-]", "")) <= int(dec.group(1))
        return F.when(ok, trimmed.try_cast(t))
    if dec:
        return F.when(F.regexp_like(col, F.lit(DECIMAL_NUMBER_TEXT)), col.try_cast(t))
    if t == "date":
        return F.when(F.regexp_like(col, F.lit(ISO_DATE_TEXT)), col.try_cast("date"))
    sized = re.match(r"^(?:varchar|char)\((\d+)\)$", t)
    if sized:
        return F.when(F.char_length(col) <= int(sized.group(1)), col)
    if t in ("string", "text"):
        return col
    return col.try_cast(t)


def _out_type(data_type: str) -> str:
    t = data_type.lower().replace(" ", "")
    if re.match(r"^(?:varchar|char)\(\d+\)$", t) or t == "text":
        return "string"
    return t


def enforce(df: DataFrame, contract: list[ColumnContract], *, key: str,
            empty_is_null: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into typed passing rows and quarantined failing rows.

    Returns ``(passed, rejected)``: ``passed`` has the contract's columns in
    order and types; ``rejected`` has ``key`` plus the raw declared columns.
    Empty strings count as NULL when ``empty_is_null``.
    """
    check_columns(df, contract, ignore=[key])
    names = {c.lower(): c for c in df.columns}
    raw = {}
    for c in contract:
        col = F.col(f"`{names[c.name.lower()]}`")
        if empty_is_null and isinstance(df.schema[names[c.name.lower()]].dataType, StringType):
            col = blank_to_null(col)
        raw[c.name] = col
    converted = {c.name: convert_text(raw[c.name], c.data_type).cast(_out_type(c.data_type))
                 for c in contract}
    ok = F.lit(True)
    for c in contract:
        good = raw[c.name].isNull() | converted[c.name].isNotNull()
        if c.not_null:
            good = raw[c.name].isNotNull() & converted[c.name].isNotNull()
        ok = ok & good
    staged = df.select(F.col(key), *[converted[c.name].alias(f"__t_{c.name}") for c in contract],
                       *[raw[c.name].alias(f"__r_{c.name}") for c in contract],
                       ok.alias("__ok"))
    passed = staged.where("__ok").select(*[F.col(f"__t_{c.name}").alias(c.name) for c in contract])
    rejected = staged.where(~F.col("__ok")).select(
        F.col(key), *[F.col(f"__r_{c.name}").alias(c.name) for c in contract])
    return passed, rejected
