"""Event density over time for the chart of battles, protests and explosions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import CUMULATIVE, DEFAULT, SituationConfig
from districtlens.operators.density import kernel_density
from districtlens.operators.reshape import add_total_copy
from districtlens.plans.incidents import CURRENT_EVENTS_SQL, current_events
from districtlens.sources.readers import read_table


def _density(spark: SparkSession, root: str, cfg: SituationConfig, with_total_copy: bool) -> DataFrame:
    events = current_events(read_table(spark, root, "incidents"), cfg, ("event_type", "event_date")) \
        .where(F.col("event_type").isin(*cfg.density_types)) \
        .select("event_type", F.unix_date(F.col("event_date")).alias("day"))
    if with_total_copy:
        events = add_total_copy(events.withColumn("month_str", F.lit("")), "month_str", CUMULATIVE)
    return kernel_density(events, "event_type", "day", cfg.density_points)


def event_density(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Smoothed daily event counts per selected event type, each event counted once."""
    return _density(spark, root, cfg, with_total_copy=False)


def event_density_compat(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """The density as originally drawn: from the table that still holds the cumulative copy,
    so every event counts twice."""
    return _density(spark, root, cfg, with_total_copy=True)


def district_event_density(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                           points: int = 128) -> DataFrame:
    """Smoothed daily event counts per district on one shared time grid, for small-multiple charts.

    Every event of the prepared feed counts once, whatever its type. Events
    are reduced to daily counts per district before the grid is evaluated,
    so a district holding much of the feed costs its number of event days,
    not its number of events. Districts with fewer than two events are left
    out; the null district is a group of its own.
    """
    events = current_events(read_table(spark, root, "incidents"), cfg, ("admin2", "event_date")) \
        .select("admin2", F.unix_date(F.col("event_date")).alias("day"))
    return kernel_density(events, "admin2", "day", points)


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the jobs above return with the default
# settings; the tests compare each job with its statement.

def _density_sql(group: str, where: str, points: int, copies: int = 1) -> str:
    return f"""
WITH ev AS ({CURRENT_EVENTS_SQL}),
xs AS (SELECT {group} AS g, CAST(epoch(event_date) / 86400 AS DOUBLE) AS x FROM ev CROSS JOIN range({copies}) WHERE {where}),
stats AS (
  SELECT g, count(*) AS n, stddev_samp(x) AS sd, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
         min(x) AS x0
  FROM xs GROUP BY g HAVING count(*) >= 2
),
spread AS (SELECT g, n, least(sd, iqr / 1.34) AS s1, sd, x0 FROM stats),
bw AS (
  SELECT g, 0.9 * CASE WHEN s1 <> 0 THEN s1 WHEN sd <> 0 THEN sd WHEN abs(x0) <> 0 THEN abs(x0) ELSE 1.0 END
         * pow(CAST(n AS DOUBLE), -0.2) AS h
  FROM spread
),
span AS (SELECT min(x) AS lo, max(x) AS hi FROM xs),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * (hi - lo) / {points - 1} AS gx FROM range(1, {points + 1}) t(i), span)
SELECT xs.g AS {group}, grid.point, grid.gx AS x,
       sum(exp(-0.5 * pow((grid.gx - xs.x) / bw.h, 2)) / (bw.h * sqrt(2 * pi()))) AS count
FROM xs JOIN bw ON xs.g IS NOT DISTINCT FROM bw.g CROSS JOIN grid
GROUP BY xs.g, grid.point, grid.gx
"""


CHARTED_EVENTS = "event_type IN ('Battles', 'Protests', 'Explosions/Remote violence')"
EVENT_DENSITY_SQL = _density_sql("event_type", CHARTED_EVENTS, 512)
EVENT_DENSITY_COMPAT_SQL = _density_sql("event_type", CHARTED_EVENTS, 512, copies=2)
DISTRICT_EVENT_DENSITY_SQL = _density_sql("admin2", "TRUE", 128)
