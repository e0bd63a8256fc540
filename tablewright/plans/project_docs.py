"""The documentation of a project's tables and views, from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.models import materialize_table, materialize_view
from tablewright.operators.profile import catalog_columns
from tablewright.plans.common import job_warehouse
from tablewright.plans.people import current_people
from tablewright.plans.visits import current_visits
from tablewright.sources import read_table


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two tables and a view with comments, and list their columns."""
    wh = job_warehouse(spark, "project_catalog", catalog=True)
    people = current_people(read_table(spark, data_dir, "people_changes"))
    materialize_table(wh, "people_current", people, comment="one row per current person",
                      column_comments={"person_id": "natural key of the person"}, register=True)
    materialize_table(wh, "visits_current", current_visits(read_table(spark, data_dir, "visits")), register=True)
    materialize_table(wh, "name_counts", people.groupBy("first_name").agg(F.count(F.lit(1)).alias("ct")))
    materialize_view(wh, "people_by_name", wh.source_sql("name_counts"), comment="current people per first name")
    return catalog_columns(wh, ["people_current", "visits_current", "people_by_name"])
