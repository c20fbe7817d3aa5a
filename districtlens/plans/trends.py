"""Monthly trends: district panels, what was known at each month's end, displacement and constraints over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.dates import iso_date, month_start
from districtlens.functions.text import recode
from districtlens.plans.areas import state_districts
from districtlens.plans.assistance import expand_displacement, prepare_assistance, prepare_field_updates
from districtlens.plans.incidents import current_events
from districtlens.session import materialize
from districtlens.sources.readers import read_sheet, read_table, scan_events


def month_end_totals(versions: DataFrame, key: str, newest: Sequence[str], group: str, values: dict[str, Column],
                     first: Column, last: Column) -> DataFrame:
    """``group``, ``month`` and the sums of ``values`` over the version that each key had at each month's end.

    ``versions`` has one row per change of a key in ``month``; the greatest by
    ``newest`` counts from that month until the key's next one. Each version is added
    where it starts and taken away where it ends, so the work follows the
    changes and not the months that a version lasts. ``count`` has the keys counted.
    """
    columns = [c for c in versions.columns if c not in (key, "month", *newest)]
    kept = versions.groupBy(key, "month").agg(F.max(F.struct(*newest, *columns)).alias("v")) \
        .select(key, "month", *[F.col(f"v.{c}").alias(c) for c in dict.fromkeys([*newest, *columns]) if c != key]) \
        .withColumn("until", F.lead("month").over(Window.partitionBy(key).orderBy("month")))
    measures = {"count": F.lit(1), **values}
    start = kept.select(group, "month", *[v.alias(n) for n, v in measures.items()])
    end = kept.where("until is not null").select(
        group, F.col("until").alias("month"), *[(-v).alias(n) for n, v in measures.items()])
    changes = start.unionByName(end).groupBy(group, "month").agg(*[F.sum(n).alias(n) for n in measures])
    months = changes.select(group).distinct().select(group, F.explode(F.sequence(
        first, last, F.expr("interval 1 month"))).alias("month"), *[F.lit(None).alias(n) for n in measures])
    so_far = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.unionByName(months).groupBy(group, "month").agg(*[F.sum(n).alias(n) for n in measures]) \
        .select(group, "month", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in measures]) \
        .where(F.col("count") > 0)


def reporting_triangle(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Events and fatalities per event month as known at each month's end, to judge how complete recent months are."""
    delivered = F.trunc(F.timestamp_seconds("timestamp"), "month")
    deliveries = materialize(
        scan_events(read_table(spark, root, "incidents"), cfg.country, cfg.start_date, cfg.end_date)
        .select("data_id", "timestamp", month_start(iso_date(F.col("event_date"))).alias("event_month"), "fatalities",
                F.to_date(delivered).alias("month")), "deliveries")
    known = month_end_totals(
        deliveries, "data_id", ["timestamp"], "event_month",
        {"toll": F.coalesce("fatalities", F.lit(0)), "tolls": F.col("fatalities").isNotNull().cast("int")},
        deliveries.agg(F.min("month")).scalar(), deliveries.agg(F.max("month")).scalar())
    final = F.max(F.struct("month", "count")).over(Window.partitionBy("event_month"))
    at_last = F.when(final["month"] == deliveries.agg(F.max("month")).scalar(), final["count"])
    return known.select("event_month", F.last_day("month").alias("as_of"), F.col("count").alias("n_events"),
                        F.when(F.col("tolls") > 0, F.col("toll")).alias("fatalities"),
                        (F.col("count") / at_last).alias("completeness"))


def event_nowcast(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """How many events each month will have once late reports are in, as estimated at each month's end.

    At a month's end, earlier months show by what factor the events known so
    many months after they happened grew in the month after. Their counts are added up before dividing, and
    the factors that are still to come multiply what is known. Only what was
    delivered by ``as_of`` counts. Ages that no month has yet passed are taken to add nothing.
    """
    known = materialize(reporting_triangle(spark, root, cfg).select("event_month", "as_of", "n_events")
                        .withColumn("month", month_start(F.col("as_of"))), "known-events")
    known = known.withColumn("age", F.months_between("month", "event_month").cast("int"))
    after = F.lead(F.struct("month", "n_events")).over(Window.partitionBy("event_month").orderBy("month"))
    grown = known.withColumn("after", after).where(F.col("after.month") == F.add_months("month", 1))
    # A month's growth is known at all later month ends.
    seen = F.sequence("after.month", known.agg(F.max("month")).scalar(), F.expr("interval 1 month"))
    factors = grown.select("age", "n_events", F.col("after.n_events").alias("then"), F.explode(seen).alias("month")) \
        .groupBy("month", "age").agg(F.log(F.sum("then") / F.sum("n_events")).alias("growth"))
    to_come = Window.partitionBy("month").orderBy(F.desc("age"))
    growth = factors.select("month", "age", F.sum("growth").over(to_come).alias("growth"))
    expected = F.col("n_events") * F.exp(F.coalesce("growth", F.lit(0.0)))
    return known.join(growth, ["month", "age"], "left").select(
        "event_month", "as_of", "n_events", F.greatest(expected, F.col("n_events").cast("double")).alias("n_expected"))


def displacement_trend(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Displaced people per state at each month's end, and the change from the month before.

    A site counts with its latest known headcount until it is counted again.
    """
    sites = read_sheet(spark, root, "displacement_sites", cfg).withColumn(
        "month", month_start(F.col("assessed_on").cast("date")))
    counts = sites.where("idp_count is not null").select(
        "site_id", "month", "assessed_on", "assessment_id", "idp_count",
        recode(F.col("displaced_adm1"), dict(cfg.admin1_aliases)).alias("state"))
    totals = month_end_totals(
        counts, "site_id", ["assessed_on", "assessment_id"], "state",
        {"n_sites": (F.col("idp_count") > 0).cast("int"), "idp_total": F.col("idp_count")},
        sites.agg(F.min("month")).scalar(), sites.agg(F.max("month")).scalar())
    before = F.lag(F.struct("month", "idp_total")).over(Window.partitionBy("state").orderBy("month"))
    follows = F.add_months(before["month"], 1) == F.col("month")
    return totals.select("state", "month", "n_sites", "idp_total",
                         F.when(follows, F.col("idp_total") - before["idp_total"]).alias("change"))


def access_updates_vs_deliveries(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Access and security updates beside deliveries and cancellations per destination district and week.

    ``prior_updates`` counts the updates of the week before, to see whether constraints precede cancellations.
    """
    def week(day: str) -> Column:
        return F.trunc(F.col(day).cast("date"), "week")

    statuses = {"delivered": "Delivered", "in_transit": "In transit", "cancelled": "Cancelled"}
    routes = read_sheet(spark, root, "supply_routes", cfg) \
        .where(F.col("sc_status").isin(*statuses.values()) & F.col("sc_destination").isNotNull()) \
        .select(F.col("sc_destination").alias("district"), week("sc_dispatch_date").alias("week"), "sc_status")
    moved = routes.where("week is not null").groupBy("district", "week").agg(
        *[F.count_if(F.col("sc_status") == status).alias(name) for name, status in statuses.items()])
    updates = prepare_field_updates(spark, root, cfg).where(F.col("update_category").isin("Access", "Security")) \
        .select(F.col("update_adm_2").alias("district"), week("update_date").alias("week"), "update_id",
                "update_category").join(routes.select("district").distinct(), "district", "left_semi")
    reported = updates.groupBy("district", "week").agg(
        *[F.count_distinct(F.when(F.col("update_category") == category, F.col("update_id"))).alias(name)
          for name, category in (("access_updates", "Access"), ("security_updates", "Security"))],
        F.count_distinct("update_id").alias("updates"))
    earlier = reported.select("district", F.date_add("week", 7).alias("week"), F.col("updates").alias("prior_updates"))
    counts = ["access_updates", "security_updates", "prior_updates", *statuses]
    return reported.join(moved, ["district", "week"], "full").join(earlier, ["district", "week"], "left") \
        .select("district", "week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def district_month_panel(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """One row per district and month with events, assistance, updates, deliveries and displacement side by side.

    Rows whose district is null or not in the boundary file count under a null
    district. Every source is summed by itself first, so no figure repeats.
    """
    names = state_districts(spark, root, cfg).select(F.col("adm2_name").alias("name")).distinct()
    events = materialize(current_events(read_table(spark, root, "incidents"), cfg,
                                        ("admin2", "event_date", "fatalities")), "panel-events")
    first = F.lit("2021-01-01").cast("date")
    last = F.trunc(events.agg(F.max("event_date")).scalar(), "month")
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")

    def placed(rows: DataFrame, district: str) -> DataFrame:
        return rows.join(names, F.col(district) == F.col("name"), "left").withColumn("admin2", F.col("name"))

    def monthly(rows: DataFrame, district: str, day: str, **sums: Column) -> DataFrame:
        return placed(rows.withColumnRenamed(district, "at"), "at") \
            .groupBy("admin2", month_start(F.col(day).cast("date")).alias("month")) \
            .agg(*[value.alias(name) for name, value in sums.items()])

    entries = prepare_assistance(spark, root, cfg).select(
        "entry_id", "ben_admin_2", "ben_month", "ben_planned", "ben_actual").dropDuplicates(["entry_id", "ben_admin_2"])
    routes = read_sheet(spark, root, "supply_routes", cfg).where(F.col("sc_status") == "Delivered")
    every = names.unionByName(spark.createDataFrame([(None,)], "name string")).select(F.col("name").alias("admin2"))
    parts = [
        every.select("admin2", months, F.lit(0).cast("long").alias("n_events"), F.lit(0).cast("long").alias("n_updates")),
        monthly(events, "admin2", "event_date", n_events=F.count(F.lit(1)), fatalities=F.sum("fatalities")),
        monthly(entries, "ben_admin_2", "ben_month", ben_planned=F.sum("ben_planned"), ben_actual=F.sum("ben_actual")),
        monthly(prepare_field_updates(spark, root, cfg), "update_adm_2", "update_date",
                n_updates=F.count_distinct("update_id")),
        monthly(routes, "sc_destination", "sc_dispatch_date", delivered_mt=F.sum("sc_quantity_mt")),
        placed(expand_displacement(spark, root, cfg), "displaced_adm2").groupBy("admin2")
        .agg(F.sum("idp_total").alias("idp_total")).select("admin2", months, "idp_total"),
    ]
    measures = ["n_events", "fatalities", "ben_planned", "ben_actual", "n_updates", "delivered_mt", "idp_total"]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.where(F.col("month").between(first, last)).groupBy("admin2", "month") \
        .agg(*[F.sum(m).alias(m) for m in measures])


def displacement_response_time(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """How long after displacement is reported in a district the next supplies leave for it.

    One row per update and district. Updates and routes are first reduced to days, so the search for
    the next delivery orders at most a calendar of days for each district.
    """
    updates = prepare_field_updates(spark, root, cfg).where("update_category = 'Displacement'") \
        .select("update_id", F.col("update_adm_2").alias("district"), "update_date").distinct()
    deliveries = read_sheet(spark, root, "supply_routes", cfg).where(F.col("sc_status").isin("Delivered", "In transit")) \
        .groupBy(F.col("sc_destination").alias("district"), F.col("sc_dispatch_date").cast("date").alias("response_date")) \
        .agg(F.count(F.lit(1)).alias("n_routes"), F.sum("sc_quantity_mt").alias("quantity_mt")) \
        .where("response_date is not null and district is not null")
    days = updates.select("district", F.col("update_date").alias("day")).distinct().unionByName(
        deliveries.select("district", F.col("response_date").alias("day"), F.struct("response_date", "n_routes", "quantity_mt")
                          .alias("delivery")), allowMissingColumns=True)
    ahead = Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(0, Window.unboundedFollowing)
    following = days.withColumn("next", F.first("delivery", ignorenulls=True).over(ahead)).where("delivery is null") \
        .select("district", F.col("day").alias("update_date"), "next.*")
    return updates.join(following, ["district", "update_date"], "left").select(
        "update_id", "district", "update_date", "response_date", F.datediff("response_date", "update_date").alias("days"),
        F.coalesce("n_routes", F.lit(0)).alias("n_routes"), "quantity_mt")


def level_stretches(counts: np.ndarray, cut_price: float) -> list[int]:
    """Where to cut a series of counts into stretches of an even level: the first index of each stretch.

    Minimises the sum of ``-2 S ln(S / L)`` over stretches with S events in L steps, plus ``cut_price`` for each cut.
    Of scores that are equal up to rounding, fewer cuts win, then the earlier first differing cut.
    """
    total, best = np.concatenate([[0], np.cumsum(counts)]), [(-cut_price, ())]
    for end in range(1, len(total)):
        events, steps = total[end] - total[:end], end - np.arange(end)
        fit = -2 * events * np.log(np.maximum(events, 1) / steps)
        scores = np.array([score for score, _ in best]) + fit + cut_price
        near = np.flatnonzero(scores <= scores.min() + 1e-7)
        starts = min(((*best[i][1], int(i)) for i in near), key=lambda cuts: (len(cuts), cuts))
        best.append((scores.min(), starts))
    return list(best[-1][1])


def event_change_points(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """When each district's weekly number of events shifted, and by how much.

    Each district's series of whole weeks is cut into stretches with an even
    level, where a cut must pay for itself. Events are counted by district and
    week first, so a task handles one number a week for a district.
    """
    events = materialize(current_events(read_table(spark, root, "incidents"), cfg, ("admin2", "event_date"))
                         .where("admin2 is not null and event_date is not null").groupBy("admin2", "event_date")
                         .agg(F.count(F.lit(1)).alias("events")), "daily-events")
    ends = events.agg(F.min("event_date"), F.max("event_date")).first()
    schema = "admin2 string, start_week date, end_week date, n_events long, weekly_mean double, change double"
    if ends[0] is None:
        return spark.createDataFrame([], schema)
    first = ends[0] + timedelta(days=-ends[0].weekday() % 7)
    weeks = max(0, ((ends[1] - first).days + 1) // 7)
    weekly = events.withColumn("week", F.floor(F.datediff("event_date", F.lit(first)) / 7).cast("int")) \
        .where(F.col("week").between(0, weeks - 1)).groupBy("admin2", "week").agg(F.sum("events").alias("events"))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, "int64")
        counts[rows["week"]] = rows["events"]
        starts, out, before = level_stretches(counts, 3 * np.log(weeks)), [], None
        for start, end in zip(starts, [*starts[1:], weeks]):
            mean = counts[start:end].sum() / (end - start)
            out.append((rows["admin2"].iloc[0], first + timedelta(weeks=start), first + timedelta(weeks=end - 1),
                        counts[start:end].sum(), mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(out, columns=["admin2", "start_week", "end_week", "n_events", "weekly_mean", "change"])

    return weekly.groupBy("admin2").applyInPandas(stretches, schema)
