"""Typed columns from a column of JSON objects, whose fields the data decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT = "map<string,variant>"


def json_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as a map of variants; NULL if the
    text is no JSON object."""
    return F.try_variant_get(F.try_parse_json(text), "$", _OBJECT)


def field_types(fields: DataFrame) -> dict[str, tuple[str, list[str]]]:
    """For each field in the map column ``fields``: its type, and the spellings of
    its name.

    Whole numbers are ``bigint``, any other numbers ``double``, and true and false
    ``boolean``; texts, nested values and mixed kinds are ``string``.  Names that
    differ only in letter case are one field.  Only names and kinds reach the
    driver, as they make the table's schema."""
    kind = F.expr("schema_of_variant(value)")
    number = kind.rlike("^(DECIMAL|DOUBLE|FLOAT)")
    kinds = (fields.select(F.explode("fields").alias("name", "value"))
             .select("name", F.when(kind == "BIGINT", "bigint").when(number, "double").when(kind == "BOOLEAN", "boolean")
                     .when(kind != "VOID", "string").alias("kind"))
             .groupBy("name").agg(F.collect_set("kind").alias("kinds")).collect())
    found: dict[str, tuple[set[str], list[str]]] = {}
    for row in sorted(kinds):
        own = found.setdefault(row["name"].lower(), (set(), []))
        own[0].update(row["kinds"])
        own[1].append(row["name"])
    types = {frozenset(["bigint"]): "bigint", frozenset(["double"]): "double", frozenset(["bigint", "double"]): "double", frozenset(["boolean"]): "boolean"}
    return {names[0]: (types.get(frozenset(own), "string"), names) for own, names in found.values()}


def with_json_columns(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a typed column for each field found in the JSON text of
    ``column``, which is dropped.  A field named like a column of ``rows`` gets the
    prefix ``<column>_``.  A missing field and a JSON null give NULL."""
    parsed = rows.withColumn("fields", json_fields(F.col(column)))
    taken = {c.lower() for c in rows.columns}
    columns = []
    for name, (kind, spellings) in field_types(parsed.select("fields")).items():
        value = F.coalesce(*[F.try_variant_get(F.element_at("fields", F.lit(s)), "$", kind) for s in spellings])
        columns.append(value.alias(f"{column}_{name}" if name.lower() in taken else name))
    return parsed.select(*[c for c in rows.columns if c != column], *columns)
