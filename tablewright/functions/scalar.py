"""Column functions with the warehouse's NULL, empty-string and date rules.

All are native ``Column`` expressions (JVM-side, inside whole-stage codegen);
none is a Python UDF.  Where Spark's built-in differs from the warehouse's
rule, the difference is noted.

Empty strings: the warehouse treats ``''`` as NULL.  Spark cannot switch
that on globally, so the string functions here apply it to their inputs and
outputs, and :func:`empty_as_null` applies it to whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Date parts accepted by dateadd and datediff, and the microseconds in each
# fixed-length part.
DATE_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")
MICROS_PER = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """``''`` becomes NULL; everything else, spaces included, is kept."""
    c = _c(col)
    return F.nullif(c, F.lit(""))


def empty_as_null(df: DataFrame) -> DataFrame:
    """Every string column of ``df`` with ``''`` turned into NULL."""
    return df.select(*[
        blank_to_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def null_safe_equal(a, b) -> Column:
    """Two NULLs are equal; NULL and a value differ."""
    return _c(a).eqNullSafe(_c(b))


# ----------------------------------------------------------------- strings
def concat(*cols) -> Column:
    """Concatenate, skipping NULL (and empty) parts; all NULL gives NULL."""
    return blank_to_null(F.concat_ws("", *[blank_to_null(_c(c)) for c in cols]))


def length(col) -> Column:
    """Number of characters (not bytes)."""
    return F.char_length(blank_to_null(col))


def position(substring, col) -> Column:
    """1-based position of ``substring``; 0 if absent; NULL on NULL."""
    sub = F.lit(substring) if isinstance(substring, str) else substring
    return F.position(sub, blank_to_null(col))


def replace(col, search: str, replacement: str | None) -> Column:
    """Literal replace of every match; an empty or NULL replacement deletes."""
    rep = "" if replacement is None else replacement
    return blank_to_null(F.replace(blank_to_null(col), F.lit(search), F.lit(rep)))


def right(col, n: int) -> Column:
    """Last ``n`` characters; ``n = 0`` gives NULL (the empty result)."""
    return blank_to_null(F.right(blank_to_null(col), F.lit(n)))


def after_first(col, sep: str) -> Column:
    """Text after the first ``sep``; NULL if ``sep`` does not occur."""
    c = blank_to_null(col)
    pos = F.position(F.lit(sep), c)
    return blank_to_null(F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(2_147_483_647))))


def md5_hex(col) -> Column:
    """Lower-case hex MD5 of the value as text (UTF-8); NULL or empty gives NULL."""
    return F.md5(blank_to_null(_c(col).cast("string")))


def bool_to_text(col) -> Column:
    """``TRUE`` or ``FALSE``; NULL stays NULL."""
    return F.upper(_c(col).cast("string"))


# ------------------------------------------------------------------- dates
def dateadd(datepart: str, interval, col) -> Column:
    """Add ``interval`` (a number or column) date parts to a date or timestamp.

    Months and years are calendar-aware: a day missing in the target month
    becomes that month's last day (30 November plus 3 months is 28 February).
    The time of day is kept.  Unknown parts raise.
    """
    part = datepart.lower()
    if part not in DATE_PARTS:
        raise ValueError(f"dateadd does not support {datepart!r}")
    n = F.lit(interval) if isinstance(interval, int) else _c(interval)
    return F.timestamp_add(part.upper(), n, _c(col))


def add_months_date(col, months: int) -> Column:
    """Date plus calendar months, clamped to the month's last day."""
    return F.add_months(_c(col), months)


def _ceil_div(x: Column, d: int) -> Column:
    """Exact integer ceiling of ``x / d`` for a positive constant ``d``."""
    return (F.when(x >= 0, F.floor((x + F.lit(d - 1)) / F.lit(d)))
            .otherwise(-F.floor(-x / F.lit(d)))).cast("bigint")


def datediff(first, second, datepart: str) -> Column:
    """Ceiling of the fractional difference ``second - first`` in a date part.

    second, minute, hour: exact microseconds divided by the part's length,
    rounded up.  day: calendar days between the dates.  month: whole months
    plus remaining days / 31 (whole when both dates share the day of month or
    are both month ends), rounded up.  year: that month fraction / 12,
    rounded up.  Negative spans round toward +infinity too.  Weeks are not
    supported.
    """
    a, b = _c(first), _c(second)
    part = datepart.lower()
    if part in MICROS_PER:
        micros = F.timestamp_diff("MICROSECOND", a, b)
        return _ceil_div(micros, MICROS_PER[part])
    if part == "day":
        return F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    months = F.months_between(F.to_date(b), F.to_date(a), False)
    if part == "month":
        return F.ceil(months).cast("bigint")
    if part == "year":
        return F.ceil(months / F.lit(12.0)).cast("bigint")
    raise ValueError(f"datediff does not support {datepart!r}")


def date_trunc(datepart: str, col) -> Column:
    """Truncate to a part, keeping a timestamp without time zone.

    Day and larger parts go through the date, so no session time zone is
    involved (Spark's ``date_trunc`` returns a zoned timestamp)."""
    c = _c(col)
    part = datepart.lower()
    if part == "day":
        return F.to_date(c).cast("timestamp_ntz")
    if part in ("week", "month", "quarter", "year"):
        unit = {"week": "week", "month": "MM", "quarter": "quarter", "year": "year"}[part]
        return F.trunc(F.to_date(c), unit).cast("timestamp_ntz")
    if part in ("hour", "minute", "second"):
        micros = F.timestamp_diff("MICROSECOND", F.to_date(c).cast("timestamp_ntz"), c)
        unit = MICROS_PER[part]
        return F.timestamp_add("MICROSECOND", F.floor(micros / F.lit(unit)) * F.lit(unit),
                               F.to_date(c).cast("timestamp_ntz"))
    raise ValueError(f"date_trunc does not support {datepart!r}")


def last_day(col, datepart: str) -> Column:
    """Last date of the week (Monday start), month, quarter or year holding
    the date."""
    d = F.to_date(_c(col))
    part = datepart.lower()
    if part == "week":
        return F.date_add(F.trunc(d, "week"), 6)
    if part == "month":
        return F.last_day(d)
    if part == "quarter":
        return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)
    if part == "year":
        return F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1)
    raise ValueError(f"last_day does not support {datepart!r}")


def string_as_time(col) -> Column:
    """Text to a timestamp without time zone."""
    return F.to_timestamp_ntz(_c(col))


# ------------------------------------------------------------------- casts
# Logical type names and the Spark types they map to.
LOGICAL_TYPES = {
    "string": "string",
    "integer": "bigint",
    "bigint": "decimal(36,0)",
    "numeric": "decimal(18,9)",
    "float": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


def type_cast(col, logical_type: str) -> Column:
    """Cast to a logical type name (or any Spark SQL type)."""
    return _c(col).cast(LOGICAL_TYPES.get(logical_type.lower(), logical_type))


def safe_cast(col, data_type: str) -> Column:
    """NULL instead of an error for text that does not convert."""
    return _c(col).try_cast(data_type)
