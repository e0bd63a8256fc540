"""Monthly growth of each sales channel, as a project of three SQL models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.sql_project import build_models
from tablewright.plans.common import job_warehouse
from tablewright.plans.visits import LATEST_VISIT_PER_ID_SQL

CHANNEL_MODELS = {
    "channel_growth": """
        SELECT m.*, p.total_amount AS previous_amount
        FROM channel_months m LEFT JOIN channel_months p ON p.month = add_months(m.month, -1) AND p.channel <=> m.channel""",
    "channel_months": """
        SELECT CAST(trunc(last_visit_date, 'MM') AS DATE) AS month, channel, count(*) AS n_visits,
               count(DISTINCT person_id) AS n_people, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM visits_clean GROUP BY ALL""",
    "visits_clean": f"""
        SELECT * EXCEPT (channel), nullif(lower(trim(channel)), '') AS channel FROM ({LATEST_VISIT_PER_ID_SQL})""",
}


def build_on_visits(spark: SparkSession, data_dir: str, models: dict[str, str], result: str) -> DataFrame:
    """Build a user's ``models`` over the raw table ``visits`` and return one of them."""
    wh = job_warehouse(spark, "sql_project", catalog=True)
    wh.publish_view("visits", f"SELECT * FROM parquet.`{data_dir}/visits.parquet`")
    build_models(wh, models)
    return wh.read(result)


def sql_project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, people and spend per month and channel, with the month before."""
    return build_on_visits(spark, data_dir, CHANNEL_MODELS, "channel_growth")


CHANNEL_GROWTH_SQL = f"""
WITH c AS (SELECT date_trunc('month', last_visit_date)::DATE AS month, nullif(lower(trim(channel)), '') AS channel, person_id, amount
           FROM ({LATEST_VISIT_PER_ID_SQL})),
     m AS (SELECT month, channel, count(*) AS n_visits, count(DISTINCT person_id) AS n_people, sum(amount) AS total_amount
           FROM c GROUP BY month, channel)
SELECT m.*, p.total_amount AS previous_amount
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH AND p.channel IS NOT DISTINCT FROM m.channel
"""
