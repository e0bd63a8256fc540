"""Projects of SQL models: SELECT texts that read one another by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException

from tablewright.operators.publish import Warehouse


class ModelCycleError(ValueError):
    """Models that need each other."""


def build_models(warehouse: Warehouse, models: dict[str, str]) -> list[str]:
    """Build each model after those it reads and store it under its name in the
    warehouse's database; returns the names in the order built.

    Spark itself tells which table a text lacks: if that is a model not yet
    built, it is built first.  Any other missing table is the user's error."""
    spark, built = warehouse.spark, []

    def build(name: str, readers: tuple[str, ...]) -> None:
        if name in readers:
            raise ModelCycleError(" reads ".join([*readers[readers.index(name):], name]))
        while True:
            try:
                rows = spark.sql(models[name])
                break
            except AnalysisException as error:
                missing = (error.getMessageParameters() or {}).get("relationName", "").split(".")[-1].strip("`")
                needed = next((m for m in models if m.lower() == missing.lower() and m not in built), None)
                if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND" or needed is None:
                    raise
                build(needed, (*readers, name))
        warehouse.publish(name, rows)
        warehouse.register_table(name)
        built.append(name)

    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        for name in models:
            if name not in built:
                build(name, ())
    finally:
        spark.catalog.setCurrentDatabase(before)
    return built
