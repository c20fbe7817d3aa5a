"""Incident feed: preparation and the summaries built on it.

The feed delivers every event one or more times (revisions carry a later
``timestamp``; exact repeats occur). Preparation keeps one country's events in
a date window, takes the newest delivery of each event, aligns area spellings
to the boundary file and numbers the events. The month-name label plus a
"Cumulative" copy of every event is the shape the dashboard joins on.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.config import CUMULATIVE, DEFAULT, SituationConfig
from districtlens.functions.aggregates import strict_max, strict_sum
from districtlens.functions.dates import (
    epoch_seconds_to_utc_date, iso_date, month_name, month_sequence, month_start, week_start,
)
from districtlens.functions.text import recode, split_items, strip_space
from districtlens.operators.ids import with_consecutive_id
from districtlens.operators.ranking import top_per_group
from districtlens.operators.reshape import add_total_copy, ordered_levels
from districtlens.operators.versions import latest_per_key
from districtlens.sources.readers import read_table, scan_events

PREPARED_COLUMNS = ("ID", "data_id", "event_date", "event_type", "sub_event_type",
                    "admin1", "admin2", "fatalities", "month_str")


# ---------------------------------------------------------------- preparation

def current_events(incidents: DataFrame, cfg: SituationConfig = DEFAULT,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event of the configured country and window: its newest delivery.

    ``event_date`` becomes a date and area names take the boundary file's
    spelling. ``columns`` names the columns of that delivery to keep besides
    ``data_id`` and ``timestamp`` (default: all). Naming them matters at
    scale: the newest delivery is picked by one aggregation over a struct of
    the kept columns, which the optimizer cannot narrow by itself, so only
    named columns are read from the files.
    """
    scanned = scan_events(incidents, cfg.country, cfg.start_date, cfg.end_date)
    if columns is not None:
        scanned = scanned.select("data_id", "timestamp",
                                 *[c for c in dict.fromkeys(columns) if c not in ("data_id", "timestamp")])
    newest = latest_per_key(scanned, "data_id", "timestamp")
    fixes = {
        "event_date": iso_date(F.col("event_date")),
        "admin2": recode(F.col("admin2"), dict(cfg.admin2_aliases)),
        "admin1": recode(F.col("admin1"), dict(cfg.admin1_aliases)),
    }
    return newest.withColumns({c: e for c, e in fixes.items() if c in newest.columns})


def numbered_events(incidents: DataFrame, cfg: SituationConfig = DEFAULT,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """``current_events`` with ``ID`` = 1..n by ascending ``data_id``."""
    delivered = incidents.where(F.col("country") == cfg.country).select("data_id")
    return with_consecutive_id(current_events(incidents, cfg, columns), "data_id", "ID", keys=delivered)


def prepare_incidents_frame(incidents: DataFrame, cfg: SituationConfig = DEFAULT,
                            columns: tuple[str, ...] | None = PREPARED_COLUMNS) -> DataFrame:
    """Numbered events, each twice: under its month name and under "Cumulative"; ``columns=None`` keeps all."""
    events = numbered_events(incidents, cfg, columns and columns[1:-1]) \
        .withColumn("month_str", month_name(F.col("event_date"), cfg.month_label_pattern))
    return add_total_copy(events.select(*columns) if columns else events, "month_str", CUMULATIVE)


def prepare_incidents(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Prepared incident rows (two per event) for the overlay and the monthly summaries."""
    return prepare_incidents_frame(read_table(spark, root, "incidents"), cfg)


def _events(spark: SparkSession, root: str, cfg: SituationConfig, *columns: str) -> DataFrame:
    """Current events with only the named columns (plus ``data_id`` and ``timestamp``)."""
    return current_events(read_table(spark, root, "incidents"), cfg, columns or None)


# ------------------------------------------------------- month-label summaries

def _labelled(spark, root, cfg) -> DataFrame:
    """Events under their month label and the cumulative label, ids not needed."""
    events = _events(spark, root, cfg, "event_date", "event_type", "fatalities") \
        .withColumn("month_str", month_name(F.col("event_date"), cfg.month_label_pattern))
    labelled = add_total_copy(events, "month_str", CUMULATIVE)
    label, pos = ordered_levels(F.col("month_str"), cfg.month_levels)
    return labelled.withColumns({"month_str": label, "__pos": pos})


def fatalities_by_month(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Fatalities per month label in calendar order; a group with an unknown figure is unknown.

    Labels outside the configured list form one null group, listed last.
    """
    out = _labelled(spark, root, cfg).groupBy("__pos", "month_str") \
        .agg(strict_sum("fatalities").alias("fatalities"))
    return out.orderBy("__pos").select("month_str", "fatalities")


def events_by_month_type(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Distinct events per month label and event type.

    Every event appears exactly once in each label group it belongs to, so the
    distinct count is a plain row count and needs no distinct aggregation.
    """
    out = _labelled(spark, root, cfg).groupBy("__pos", "month_str", "event_type") \
        .agg(F.count(F.lit(1)).alias("n_events"))
    return out.orderBy("__pos", "event_type").select("month_str", "event_type", "n_events")


def events_by_month(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Distinct events per month label; the cumulative row is the number of events."""
    out = _labelled(spark, root, cfg).groupBy("__pos", "month_str") \
        .agg(F.count(F.lit(1)).alias("n_events"))
    return out.orderBy("__pos").select("month_str", "n_events")


def latest_event_date(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Freshness check: the greatest event date of the prepared feed."""
    return _events(spark, root, cfg, "event_date").agg(strict_max("event_date").alias("max_event_date"))


# ------------------------------------------------------ calendar summaries

def monthly_district_events(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Events, fatalities and events of unknown toll per district and calendar month."""
    events = _events(spark, root, cfg, "admin2", "event_date", "fatalities")
    return events.groupBy("admin2", month_start(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("fatalities").alias("fatalities"),
        F.count_if(F.col("fatalities").isNull()).alias("n_unknown"),
    )


def district_fatality_rolling_7d(spark: SparkSession, root: str,
                                 cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Seven-day rolling events and fatalities per district, for each day with events.

    Events are reduced to daily totals first, so the window works on at most
    one row per district and day however many events a hot district holds.
    """
    daily = _events(spark, root, cfg, "admin2", "event_date", "fatalities").groupBy("admin2", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("f"))
    daily = daily.withColumn("__day", F.unix_date(F.col("event_date")))
    week = Window.partitionBy("admin2").orderBy("__day").rangeBetween(-6, 0)
    return daily.select(
        "admin2", "event_date",
        F.sum("n").over(week).alias("events_7d"),
        F.sum("f").over(week).cast("long").alias("fatalities_7d"),
    )


def event_escalation_alerts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                            factor: float = 2.0, min_events: int = 5, baseline_days: int = 91,
                            least_days: int = 28) -> DataFrame:
    """Early warning: district-days whose last seven days hold far more events than usual.

    For each district and day with events, ``events_7d`` counts the events of
    that day and the six before it; ``baseline_7d`` is the weekly rate of the
    days before that week, ``baseline_days`` of them or as many as the feed
    has. A row is an alert when at least ``least_days`` such days are known,
    ``events_7d`` reaches ``min_events`` and is at least ``factor`` times the
    baseline (any such week counts when the baseline is empty). Events are
    reduced to daily counts per district first, so the windows hold at most
    one row per district and day however many events a district has.
    """
    daily = _events(spark, root, cfg, "admin2", "event_date").where(F.col("admin2").isNotNull()) \
        .groupBy("admin2", "event_date").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("__day", F.unix_date(F.col("event_date")))
    week = Window.partitionBy("admin2").orderBy("__day").rangeBetween(-6, 0)
    before = Window.partitionBy("admin2").orderBy("__day").rangeBetween(-6 - baseline_days, -7)
    # The feed covers all districts from its first day on, so days without events are known to be quiet.
    known_days = F.least(F.lit(baseline_days), F.col("__day") - 6 - daily.agg(F.min("__day")).scalar())
    scored = daily.where(known_days >= least_days).select("admin2", "event_date").join(daily.select(
        "admin2", "event_date", F.sum("n").over(week).alias("events_7d"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) * F.lit(7.0) / F.greatest(known_days, F.lit(1))).alias("baseline_7d")),
        ["admin2", "event_date"])
    alerts = scored.where((F.col("events_7d") >= min_events)
                          & (F.col("events_7d") >= F.col("baseline_7d") * F.lit(factor)))
    return alerts.select("admin2", "event_date", "events_7d", "baseline_7d",
                         F.try_divide(F.col("events_7d"), F.col("baseline_7d")).alias("ratio"))


def territory_control_changes(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                              gained: str = "Government regains territory",
                              lost: str = "Non-state actor overtakes territory") -> DataFrame:
    """Net territorial control per district and calendar month, for the situation map.

    ``gains`` counts events of the ``gained`` sub-event type, ``losses`` those
    of the ``lost`` type (names compared exactly), and ``net`` is gains minus
    losses. One row per district (null a group) and month with at least one
    such event; a plain partial aggregation, however many events a district has.
    """
    events = _events(spark, root, cfg, "admin2", "event_date", "sub_event_type") \
        .where(F.col("sub_event_type").isin(gained, lost))
    out = events.groupBy("admin2", month_start(F.col("event_date")).alias("month")).agg(
        F.count_if(F.col("sub_event_type") == F.lit(gained)).alias("gains"),
        F.count_if(F.col("sub_event_type") == F.lit(lost)).alias("losses"))
    return out.withColumn("net", F.col("gains") - F.col("losses"))


def _district_month_grid(events: DataFrame) -> DataFrame:
    """Monthly event counts for every district with events and every month of the feed.

    The month range is computed once as scalar subqueries; the grid is made by
    exploding that range per district, never by a Cartesian product.
    """
    monthly = events.where(F.col("admin2").isNotNull()) \
        .groupBy("admin2", month_start(F.col("event_date")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_events"))
    months = events.select(month_start(F.col("event_date")).alias("m"))
    first = months.agg(F.min("m")).scalar()
    last = months.agg(F.max("m")).scalar()
    districts = monthly.select("admin2").distinct()
    grid = districts.select("admin2", F.explode(month_sequence(first, last)).alias("month"))
    return grid.join(monthly, ["admin2", "month"], "left") \
        .withColumn("n_events", F.coalesce(F.col("n_events"), F.lit(0)).cast("long"))


def district_month_over_month(spark: SparkSession, root: str,
                              cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Event count per district and month next to the previous calendar month's count."""
    grid = _district_month_grid(_events(spark, root, cfg, "admin2", "event_date"))
    prev = F.lag("n_events").over(Window.partitionBy("admin2").orderBy("month"))
    return grid.withColumn("prev_events", prev) \
        .withColumn("change", F.col("n_events") - F.col("prev_events")) \
        .select("admin2", "month", "n_events", "prev_events", "change")


def running_events_by_district(spark: SparkSession, root: str,
                               cfg: SituationConfig = DEFAULT) -> DataFrame:
    """True cumulative series: events per district up to and including each month."""
    grid = _district_month_grid(_events(spark, root, cfg, "admin2", "event_date"))
    upto = Window.partitionBy("admin2").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.withColumn("running_events", F.sum("n_events").over(upto).cast("long")) \
        .select("admin2", "month", "n_events", "running_events")


def hotspot_districts_top10(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                            days: int = 30, top: int = 10) -> DataFrame:
    """The districts with most events in the last ``days`` days up to the latest event."""
    events = _events(spark, root, cfg, "admin2", "event_date", "fatalities")
    latest = events.agg(F.max("event_date")).scalar()
    recent = events.where(F.col("admin2").isNotNull()
                          & (F.col("event_date") > F.date_sub(latest, days))
                          & (F.col("event_date") <= latest))
    counts = recent.groupBy("admin2").agg(F.count(F.lit(1)).alias("n_events"),
                                          F.sum("fatalities").alias("fatalities"))
    ranked = top_per_group(counts, [], [F.col("n_events").desc(), F.col("admin2").asc()], top)
    return ranked.orderBy("rank").select("rank", "admin2", "n_events", "fatalities")


def event_type_share_by_state(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Share of each event type among a state's events."""
    counts = _events(spark, root, cfg, "admin1", "event_type").groupBy("admin1", "event_type") \
        .agg(F.count(F.lit(1)).alias("n_events"))
    state_total = F.sum("n_events").over(Window.partitionBy("admin1"))
    return counts.withColumn("share", F.col("n_events") / state_total)


def actor_pair_counts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Events and fatalities per ordered (actor1, actor2) pair."""
    return _events(spark, root, cfg, "actor1", "actor2", "fatalities").groupBy("actor1", "actor2").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("fatalities"))


def actor_network_components(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Groups of actors linked by appearing together in an event, with their size and reach.

    Each event with two named actors is one edge between them; actors linked
    through any chain of events form one group, named by its smallest actor
    name. One row per actor: its ``component``, the group's ``size`` (actors)
    and ``component_events`` (events naming any of its actors). An event
    gives one edge, never all pairs of a group, and the small per-actor label
    table is measured and broadcast to the events before counting, so an
    actor in a third of all events is counted inside every task.
    """
    from districtlens.operators.graph import connected_components
    from districtlens.operators.sizing import broadcast_if_small

    events = _events(spark, root, cfg, "actor1", "actor2")
    actors = events.select(F.col("actor1").alias("actor")).unionByName(events.select(F.col("actor2").alias("actor"))) \
        .where(F.col("actor").isNotNull()).distinct()
    linked = connected_components(events, "actor1", "actor2")
    labels = actors.join(linked.withColumnRenamed("node", "actor"), "actor", "left") \
        .withColumn("component", F.coalesce(F.col("component"), F.col("actor")))
    labels = broadcast_if_small(labels)
    # Both named actors of an event share a group, so the first named one decides.
    lead = events.select(F.coalesce("actor1", "actor2").alias("actor")).where(F.col("actor").isNotNull())
    reach = lead.join(labels, "actor").groupBy("component").agg(F.count(F.lit(1)).alias("component_events"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").join(reach, "component", "left") \
        .select("actor", "component", "size",
                F.coalesce(F.col("component_events"), F.lit(0)).cast("long").alias("component_events"))


def events_by_source(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Events per reporting outlet; a report citing several outlets counts for each."""
    outlets = F.array_distinct(F.filter(
        F.transform(split_items(F.col("source"), ";"), strip_space), lambda s: s != F.lit("")))
    exploded = _events(spark, root, cfg, "source").select(F.explode(outlets).alias("outlet"))
    return exploded.groupBy("outlet").agg(F.count(F.lit(1)).alias("n_events"))


def events_by_week_type(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Weekly (Monday-based) events and fatalities per event type."""
    return _events(spark, root, cfg, "event_date", "event_type", "fatalities").groupBy(
        week_start(F.col("event_date")).alias("week"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("fatalities"))


# ------------------------------------------------------------ delivery audit

def revision_history(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Events delivered in two or more versions, with first and last fatality figures."""
    versions = read_table(spark, root, "incidents").select("data_id", "timestamp", "fatalities") \
        .dropDuplicates(["data_id", "timestamp"])
    first = F.min(F.struct("timestamp", "fatalities"))
    last = F.max(F.struct("timestamp", "fatalities"))
    per_id = versions.groupBy("data_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        first.alias("__first"), last.alias("__last"))
    return per_id.where(F.col("n_versions") >= 2).select(
        "data_id", "n_versions",
        F.col("__first.timestamp").alias("first_ts"), F.col("__last.timestamp").alias("last_ts"),
        F.col("__first.fatalities").alias("first_fatalities"),
        F.col("__last.fatalities").alias("last_fatalities"))


def late_delivery_report(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                         late_days: int = 30) -> DataFrame:
    """Per event month: events, events first delivered more than ``late_days`` late, worst lag."""
    raw = read_table(spark, root, "incidents").select("data_id", "country", "event_date", "timestamp")
    rows = raw.where((F.col("country") == F.lit(cfg.country)) & iso_date(F.col("event_date")).isNotNull())
    first = rows.groupBy("data_id").agg(
        F.min(F.struct("timestamp", iso_date(F.col("event_date")).alias("d"))).alias("__first"))
    lag = F.datediff(epoch_seconds_to_utc_date(F.col("__first.timestamp")), F.col("__first.d"))
    per_event = first.select(month_start(F.col("__first.d")).alias("month"), lag.alias("lag_days"))
    return per_event.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("lag_days") > late_days).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


# -------------------------------------------------------- approximate summaries

def approx_distinct_actors_by_month(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per district and month."""
    events = _events(spark, root, cfg, "admin2", "event_date", "actor1", "actor2")
    actors = events.select("admin2", month_start(F.col("event_date")).alias("month"),
                           F.array("actor1", "actor2").alias("a"))
    per_group = actors.select("admin2", "month", F.explode_outer(
        F.filter("a", lambda x: x.isNotNull())).alias("actor"))
    return per_group.groupBy("admin2", "month").agg(
        F.approx_count_distinct("actor", rsd).cast("long").alias("n_actors"))


def approx_fatality_quantiles(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of known fatalities per event type."""
    known = _events(spark, root, cfg, "event_type", "fatalities").where(F.col("fatalities").isNotNull())
    q = F.percentile_approx("fatalities", [0.5, 0.9], accuracy)
    return known.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "event_type", "n", F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"))


def approx_top_locations(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                         top: int = 50, min_share: float = 0.005) -> DataFrame:
    """Heavy hitters: the most reported locations holding at least ``min_share`` of events.

    Counts are combined inside each task before the shuffle, so the cost is
    one pass and one small exchange of (location, count) pairs.
    """
    events = _events(spark, root, cfg, "location")
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.groupBy("location").agg(F.count(F.lit(1)).alias("n_est"))
    frequent = counts.where(F.col("n_est") >= total * F.lit(min_share))
    return frequent.orderBy(F.col("n_est").desc(), F.col("location").asc()).limit(top)


# ------------------------------------------------------------- word trends

def notes_term_counts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                      top: int = 20, min_len: int = 3) -> DataFrame:
    """The ``top`` most frequent words of the incident notes in each calendar month."""
    from districtlens.functions.text import letter_words

    events = _events(spark, root, cfg, "event_date", "notes")
    words = events.select(month_start(F.col("event_date")).alias("month"),
                          F.explode(letter_words(F.col("notes"), min_len)).alias("word"))
    counts = words.groupBy("month", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_per_group(counts, ["month"], [F.col("n").desc(), F.col("word").asc()], top)
    return ranked.select("month", "rank", "word", "n")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return with the default settings.
# The tests compare each job with its statement.

CURRENT_EVENTS_SQL = """
WITH kept AS (
  SELECT * FROM incidents
  WHERE country = 'Nerovia'
    AND TRY_CAST(event_date AS DATE) BETWEEN DATE '2021-01-01' AND current_date
), newest AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY "timestamp" DESC) = 1
)
SELECT * REPLACE (
  TRY_CAST(event_date AS DATE) AS event_date,
  CASE admin2 WHEN 'Port Aster-East' THEN 'Port Aster (East)' WHEN 'Port Aster-West' THEN 'Port Aster (West)'
              WHEN 'Port Aster-North' THEN 'Port Aster (North)' WHEN 'Port Aster-South' THEN 'Port Aster (South)'
              ELSE admin2 END AS admin2,
  CASE admin1 WHEN 'Kelmar-East' THEN 'Kelmar (East)' WHEN 'Kelmar-West' THEN 'Kelmar (West)'
              WHEN 'Kelmar-North' THEN 'Kelmar (North)' WHEN 'Kelmar-South' THEN 'Kelmar (South)'
              WHEN 'Tovan-East' THEN 'Tovan (East)' WHEN 'Tovan-West' THEN 'Tovan (West)'
              ELSE admin1 END AS admin1)
FROM newest
"""

PREPARED_INCIDENTS_SQL = f"""
WITH ev AS ({CURRENT_EVENTS_SQL}),
numbered AS (
  SELECT row_number() OVER (ORDER BY data_id) AS "ID", data_id, event_date, event_type, sub_event_type,
         admin1, admin2, fatalities, strftime(event_date, '%B') AS month_str
  FROM ev
)
SELECT * FROM numbered
UNION ALL
SELECT * REPLACE ('Cumulative' AS month_str) FROM numbered
"""

_LABELLED_SQL = f"""
WITH p AS ({PREPARED_INCIDENTS_SQL})
SELECT *, CASE WHEN month_str IN ('January','February','March','April','May','June','July','Cumulative')
               THEN month_str END AS label
FROM p
"""

FATALITIES_BY_MONTH_SQL = f"""
SELECT label AS month_str,
       CASE WHEN count(fatalities) = count(*) THEN CAST(sum(fatalities) AS BIGINT) END AS fatalities
FROM ({_LABELLED_SQL}) GROUP BY label
"""

EVENTS_BY_MONTH_TYPE_SQL = f"""
SELECT label AS month_str, event_type, count(DISTINCT "ID") AS n_events
FROM ({_LABELLED_SQL}) GROUP BY label, event_type
"""

EVENTS_BY_MONTH_SQL = f"""
SELECT label AS month_str, count(DISTINCT "ID") AS n_events FROM ({_LABELLED_SQL}) GROUP BY label
"""

LATEST_EVENT_DATE_SQL = f"""
SELECT max(event_date) AS max_event_date FROM ({PREPARED_INCIDENTS_SQL})
"""

MONTHLY_DISTRICT_EVENTS_SQL = f"""
SELECT admin2, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n_events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities, count(*) FILTER (WHERE fatalities IS NULL) AS n_unknown
FROM ({CURRENT_EVENTS_SQL}) GROUP BY ALL
"""

DISTRICT_FATALITY_ROLLING_7D_SQL = f"""
WITH ev AS ({CURRENT_EVENTS_SQL}),
days AS (SELECT DISTINCT admin2, event_date FROM ev)
SELECT d.admin2, d.event_date, count(*) AS events_7d, CAST(coalesce(sum(e.fatalities), 0) AS BIGINT) AS fatalities_7d
FROM days d JOIN ev e ON e.admin2 IS NOT DISTINCT FROM d.admin2
  AND e.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.admin2, d.event_date
"""

_DISTRICT_MONTH_GRID_SQL = f"""
WITH ev AS ({CURRENT_EVENTS_SQL}),
m AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, admin2 FROM ev),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
districts AS (SELECT DISTINCT admin2 FROM m WHERE admin2 IS NOT NULL),
counts AS (SELECT admin2, month, count(*) AS n FROM m WHERE admin2 IS NOT NULL GROUP BY ALL)
SELECT d.admin2, months.month, CAST(coalesce(c.n, 0) AS BIGINT) AS n_events
FROM districts d CROSS JOIN months LEFT JOIN counts c ON c.admin2 = d.admin2 AND c.month = months.month
"""

DISTRICT_MONTH_OVER_MONTH_SQL = f"""
SELECT admin2, month, n_events, lag(n_events) OVER (PARTITION BY admin2 ORDER BY month) AS prev_events,
       n_events - lag(n_events) OVER (PARTITION BY admin2 ORDER BY month) AS change
FROM ({_DISTRICT_MONTH_GRID_SQL})
"""

RUNNING_EVENTS_BY_DISTRICT_SQL = f"""
SELECT admin2, month, n_events,
       CAST(sum(n_events) OVER (PARTITION BY admin2 ORDER BY month) AS BIGINT) AS running_events
FROM ({_DISTRICT_MONTH_GRID_SQL})
"""

HOTSPOT_DISTRICTS_TOP10_SQL = f"""
WITH ev AS ({CURRENT_EVENTS_SQL}),
w AS (SELECT * FROM ev WHERE admin2 IS NOT NULL
        AND event_date > (SELECT max(event_date) FROM ev) - 30 AND event_date <= (SELECT max(event_date) FROM ev)),
c AS (SELECT admin2, count(*) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM w GROUP BY admin2)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, admin2 ASC) AS INTEGER) AS rank,
       admin2, n_events, fatalities
FROM c QUALIFY rank <= 10
"""

EVENT_TYPE_SHARE_BY_STATE_SQL = f"""
SELECT admin1, event_type, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY admin1) AS share
FROM ({CURRENT_EVENTS_SQL}) GROUP BY admin1, event_type
"""

ACTOR_PAIR_COUNTS_SQL = f"""
SELECT actor1, actor2, count(*) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM ({CURRENT_EVENTS_SQL}) GROUP BY actor1, actor2
"""

EVENTS_BY_SOURCE_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT data_id, trim(unnest(string_split(source, ';'))) AS outlet FROM ({CURRENT_EVENTS_SQL})
)
SELECT outlet, count(*) AS n_events FROM pieces WHERE outlet <> '' GROUP BY outlet
"""

EVENTS_BY_WEEK_TYPE_SQL = f"""
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, event_type, count(*) AS n_events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM ({CURRENT_EVENTS_SQL}) GROUP BY ALL
"""

REVISION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (data_id, "timestamp") data_id, "timestamp", fatalities FROM incidents)
SELECT data_id, CAST(count(*) AS INTEGER) AS n_versions, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       min(struct_pack(t := "timestamp", f := fatalities)).f AS first_fatalities,
       max(struct_pack(t := "timestamp", f := fatalities)).f AS last_fatalities
FROM v GROUP BY data_id HAVING count(*) >= 2
"""

LATE_DELIVERY_REPORT_SQL = """
WITH r AS (
  SELECT data_id, TRY_CAST(event_date AS DATE) AS d, "timestamp" FROM incidents
  WHERE country = 'Nerovia' AND TRY_CAST(event_date AS DATE) IS NOT NULL
), f AS (
  SELECT data_id, arg_min(d, "timestamp") AS d, min("timestamp") AS ts FROM r GROUP BY data_id
), l AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month,
         date_diff('day', d, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE)) AS lag_days FROM f
)
SELECT month, count(*) AS n_events, count(*) FILTER (WHERE lag_days > 30) AS n_late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY month
"""

NOTES_TERM_COUNTS_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
         unnest(regexp_extract_all(lower(notes), '\\p{{L}}+')) AS word
  FROM ({CURRENT_EVENTS_SQL})
), c AS (SELECT month, word, count(*) AS n FROM w WHERE length(word) >= 3 GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, word) AS INTEGER) AS rank,
       word, n
FROM c QUALIFY rank <= 20
"""

EVENT_ESCALATION_ALERTS_SQL = f"""
WITH daily AS (
  SELECT admin2, event_date, count(*) AS n, CAST(epoch(event_date) / 86400 AS BIGINT) AS day
  FROM ({CURRENT_EVENTS_SQL}) WHERE admin2 IS NOT NULL GROUP BY admin2, event_date
), scored AS (
  SELECT admin2, event_date, least(91, day - 6 - (SELECT min(day) FROM daily)) AS known_days,
         sum(n) OVER (PARTITION BY admin2 ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS events_7d,
         coalesce(sum(n) OVER (PARTITION BY admin2 ORDER BY day RANGE BETWEEN 97 PRECEDING AND 7 PRECEDING), 0)
           * 7.0 AS before_7d
  FROM daily
), rated AS (
  SELECT *, CAST(before_7d AS DOUBLE) / known_days AS baseline_7d FROM scored WHERE known_days >= 28
)
SELECT admin2, event_date, CAST(events_7d AS BIGINT) AS events_7d, CAST(baseline_7d AS DOUBLE) AS baseline_7d,
       CASE WHEN baseline_7d <> 0 THEN events_7d / baseline_7d END AS ratio
FROM rated WHERE events_7d >= 5 AND events_7d >= baseline_7d * 2.0
"""

ACTOR_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE ev AS ({CURRENT_EVENTS_SQL}),
e AS (
  SELECT actor1 AS a, actor2 AS b FROM ev WHERE actor1 IS NOT NULL AND actor2 IS NOT NULL
  UNION SELECT actor2, actor1 FROM ev WHERE actor1 IS NOT NULL AND actor2 IS NOT NULL
), nodes AS (
  SELECT actor1 AS node FROM ev WHERE actor1 IS NOT NULL
  UNION SELECT actor2 FROM ev WHERE actor2 IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
lead AS (SELECT coalesce(actor1, actor2) AS actor FROM ev WHERE coalesce(actor1, actor2) IS NOT NULL),
events AS (SELECT c.component, count(*) AS component_events FROM lead l JOIN comp c ON c.node = l.actor GROUP BY 1)
SELECT c.node AS actor, c.component, s.size, coalesce(v.component_events, 0) AS component_events
FROM comp c JOIN sizes s USING (component) LEFT JOIN events v USING (component)
"""

TERRITORY_CONTROL_CHANGES_SQL = f"""
SELECT admin2, CAST(date_trunc('month', event_date) AS DATE) AS month,
       count(*) FILTER (WHERE sub_event_type = 'Government regains territory') AS gains,
       count(*) FILTER (WHERE sub_event_type = 'Non-state actor overtakes territory') AS losses,
       count(*) FILTER (WHERE sub_event_type = 'Government regains territory')
         - count(*) FILTER (WHERE sub_event_type = 'Non-state actor overtakes territory') AS net
FROM ({CURRENT_EVENTS_SQL})
WHERE sub_event_type IN ('Government regains territory', 'Non-state actor overtakes territory')
GROUP BY ALL
"""
