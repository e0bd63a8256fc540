"""Distinct visitors of areas within areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL, current_visits
from tablewright.sources import read_table

AREAS = ["state", "county", "city"]


def visitors_by_level(visits: DataFrame, areas: list[str]) -> DataFrame:
    """Visits and distinct visitors of every area at every level of ``areas``, and
    in total.

    One scan reduces the visits to a row per smallest area and person.  Each
    larger level is built from the rows of the one below, which get fewer, so a
    person is counted once wherever they are counted.  Grouping by person as well
    spreads an area that holds most of the visits over all tasks."""
    rows = visits.groupBy(*areas, "person_id").agg(F.count(F.lit(1)).alias("n"))
    levels = []
    for depth in range(len(areas), -1, -1):
        inner = areas[:depth]
        if depth < len(areas):
            rows = rows.groupBy(*inner, "person_id").agg(F.sum("n").alias("n"))
        unused = [F.lit(None).cast(visits.schema[a].dataType).alias(a) for a in areas[depth:]]
        counts = rows.groupBy(*inner).agg(F.sum("n").alias("n_visits"), F.count("person_id").alias("n_visitors"))
        levels.append(counts.select(F.lit(inner[-1] if inner else "total").alias("level"), *inner, *unused,
                                    F.coalesce("n_visits", F.lit(0)).alias("n_visits"), "n_visitors"))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def visitors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits and their distinct visitors by city, county, state and in
    total."""
    return visitors_by_level(current_visits(read_table(spark, data_dir, "visits")), AREAS)


VISITORS_BY_AREA_SQL = f"""
SELECT CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state, county, city, count(*) AS n_visits, count(DISTINCT person_id) AS n_visitors
FROM ({LATEST_VISIT_PER_ID_SQL}) GROUP BY ROLLUP (state, county, city)
"""
