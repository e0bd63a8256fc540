"""Periods in which source tables went without a fresh load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.sources import read_table

SOURCE = ["source_name", "table_name"]


def stale_periods(loads: DataFrame, hours: int, as_of: str) -> DataFrame:
    """Every period that began ``hours`` after a source's successful load and
    ended with its next one, or is open at ``as_of``.

    Loads are first reduced to the earliest and latest of each span of
    ``hours``.  No gap that long fits within a span, so a source with very many
    loads sends a few rows to the window that looks for gaps."""
    end, allowed = F.lit(as_of).cast("timestamp_ntz"), F.expr(f"INTERVAL {int(hours)} HOURS")

    def span(moment):
        seconds = (moment - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second").cast("bigint")
        return F.floor(seconds / (hours * 3600))

    known = loads.where(F.col("loaded_at") < end)
    spans = known.where("status = 'success'").groupBy(*SOURCE, span(F.col("loaded_at")).alias("span")).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    following = F.lead("first").over(Window.partitionBy(*SOURCE).orderBy("span"))
    periods = (spans.select(*SOURCE, (F.col("last") + allowed).alias("stale_from"), following.alias("stale_to"))
               .withColumn("until", F.coalesce("stale_to", end)).where("until > stale_from"))
    failed = known.where("status = 'failed'").groupBy(*SOURCE, "loaded_at").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "span", span(F.col("loaded_at")))
    p = periods.withColumn("span", F.explode(F.sequence(span(F.col("stale_from")), span(F.col("until"))))).alias("p")
    f = failed.alias("f")
    within = ((F.col("p.span") == F.col("f.span")) & (F.col("f.loaded_at") >= F.col("p.stale_from"))
              & (F.col("f.loaded_at") < F.col("p.until")))
    for c in SOURCE:
        within = within & F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}"))
    seconds = (F.col("until") - F.col("stale_from")).cast("interval second").cast("bigint")
    return (p.join(f, within, "left").groupBy(*[F.col(f"p.{c}") for c in [*SOURCE, "stale_from", "stale_to", "until"]])
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed_loads"))
            .select(*SOURCE, "stale_from", "stale_to", seconds.alias("stale_seconds"), "failed_loads"))


def source_stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of 2024 in which a source's latest load was over ten hours old."""
    return stale_periods(read_table(spark, data_dir, "source_loads"), 10, "2025-01-01 00:00:00")


STALE_PERIODS_SQL = """
WITH k AS (SELECT * FROM source_loads WHERE loaded_at < TIMESTAMP '2025-01-01'),
     l AS (SELECT DISTINCT source_name, table_name, loaded_at FROM k WHERE status = 'success'),
     g AS (SELECT *, lead(loaded_at) OVER (PARTITION BY source_name, table_name ORDER BY loaded_at) AS stale_to FROM l),
     p AS (SELECT source_name, table_name, loaded_at + INTERVAL 10 HOUR AS stale_from, stale_to,
                  coalesce(stale_to, TIMESTAMP '2025-01-01') AS until FROM g)
SELECT source_name, table_name, stale_from, stale_to, CAST(floor((epoch_us(until) - epoch_us(stale_from)) / 1000000) AS BIGINT) AS stale_seconds,
       (SELECT count(*) FROM k WHERE k.status = 'failed' AND k.source_name IS NOT DISTINCT FROM p.source_name
          AND k.table_name IS NOT DISTINCT FROM p.table_name AND k.loaded_at >= p.stale_from AND k.loaded_at < p.until) AS failed_loads
FROM p WHERE until > stale_from
"""
