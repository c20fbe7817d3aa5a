"""Learned and fuzzy views: event types and near duplicates of partner reports, and a
next-month forecast per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.text import letter_words
from districtlens.operators.graph import connected_components
from districtlens.operators.similar import first_items, similar_links
from districtlens.plans.incidents import _district_month_grid, current_events
from districtlens.session import materialize
from districtlens.sources.readers import read_table


def event_type_classifier(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                          num_features: int = 1 << 16) -> DataFrame:
    """Predict the event type of new partner reports from their words, actors and place.

    Learns from the coded reports whose id is not divisible by 5 and predicts
    all others, coded or not. Actors and area count as words of their own, and
    rare words weigh more. Words are hashed, so the model has a fixed size
    however many there are.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer

    context = [F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in ("actor1", "actor2", "admin1", "admin2")]
    reports = read_table(spark, root, "partner_reports").select("report_id", "event_type", F.concat(
        F.array_distinct(letter_words(F.coalesce("report_text", F.lit("")))), F.array(*context)).alias("words"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features).transform(reports)
    learned = F.col("event_type").isNotNull() & (F.col("report_id") % 5 != 0)
    counted = IDF(inputCol="counts", outputCol="features").fit(counted.where(learned)).transform(counted)
    train = counted.where(learned)
    types = StringIndexer(inputCol="event_type", outputCol="label").fit(train)
    model = LogisticRegression(maxIter=30, regParam=0.05, family="multinomial").fit(types.transform(train))
    scored = model.transform(counted.where(~learned))
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=list(types.labels)) \
        .transform(scored).select("report_id", "event_type", "predicted")


def fatality_forecast(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                      weights: tuple[float, ...] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Next month's events and fatalities per district from a weighted average of recent months.

    Months without events count as zero. The forecast for the month after
    the feed's last month uses the last ``len(weights)`` months, newest
    weighted most.
    """
    events = current_events(read_table(spark, root, "incidents"), cfg, ("admin2", "event_date", "fatalities"))
    grid = _district_month_grid(events)
    fatal = events.where(F.col("admin2").isNotNull()) \
        .groupBy("admin2", F.trunc("event_date", "month").alias("month")) \
        .agg(F.coalesce(F.sum("fatalities"), F.lit(0)).alias("f"))
    monthly = grid.join(fatal, ["admin2", "month"], "left").withColumn("f", F.coalesce("f", F.lit(0)))
    order = Window.partitionBy("admin2").orderBy("month")
    ev = sum(F.coalesce(F.lag("n_events", i).over(order), F.lit(0)) * w for i, w in enumerate(weights))
    fa = sum(F.coalesce(F.lag("f", i).over(order), F.lit(0)) * w for i, w in enumerate(weights))
    last = events.agg(F.max(F.trunc("event_date", "month"))).scalar()
    scored = monthly.select("admin2", "month", ev.alias("forecast_events"), fa.alias("forecast_fatalities"))
    return scored.where(F.col("month") == last).select(
        "admin2", F.add_months("month", 1).alias("month"), "forecast_events", "forecast_fatalities")


def near_duplicate_incidents(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Partner reports that tell of the same incident: same day and district, at least 80% of words shared.

    Two reports are compared on the set of their words, and groups follow any
    chain of matches. Reports with equal sets are folded first. Sets that
    share 80% of their words share one among the first fifth of each, in any
    order that is the same for all. Long words first, which are mostly rare
    ones, keeps the candidates few.
    """
    reports = read_table(spark, root, "partner_reports").where("event_date is not null and admin2 is not null").select(
        "report_id", "event_date", "admin2", F.sort_array(F.transform(
            F.array_distinct(letter_words(F.col("report_text"))),
        lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w"))))
        .getField("w").alias("words"))
    # As JSON, so that a place and its words can't be taken for another place with fewer words.
    same = F.when(F.size("words") > 0, F.sha2(F.to_json(F.struct("event_date", "admin2", "words")), 256))
    # Reports without words leave after the copy is written; a filter before it would take the words from each text twice.
    reports = materialize(reports.withColumn("same", same), "words-by-report", spread=False).where("same is not null")
    sets = materialize(reports.groupBy("same", "event_date", "admin2", "words").agg(
        F.min("report_id").alias("node"), F.count(F.lit(1)).alias("reports")), "report_words", spread=False)
    listed = first_items(sets.select("node", "event_date", "admin2", "words"), "words", least_percent=80)
    edges = similar_links(listed.select(F.struct("event_date", "admin2", "item").alias("list"), "node", "size", "left"),
                          sets.select("node", F.col("words").alias("items")), least_percent=80)
    groups = sets.select("same", "node", "reports").join(connected_components(edges), "node", "left") \
        .withColumn("group_id", F.coalesce("component", "node"))
    sizes = groups.groupBy("group_id").agg(F.sum("reports").alias("group_size")).where("group_size > 1")
    return reports.select("report_id", "same").join(groups.select("same", "group_id"), "same") \
        .join(sizes, "group_id").select("report_id", "group_id", "group_size")


def reports_missing_from_feed(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Incidents that partners reported but the event feed lacks, one row for each group of reports.

    The feed knows a group if it has an event in the same district, at most
    a day off, that shares an actor with one of the group's reports.
    """
    reports = read_table(spark, root, "partner_reports").drop("report_text", "event_type")
    events = current_events(read_table(spark, root, "incidents"), cfg, ("admin2", "event_date", "actor1", "actor2"))

    def named(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, "admin2", "event_date", F.explode(F.array("actor1", "actor2")).alias("actor")) \
            .where("actor is not null and admin2 is not null")

    around = F.explode(F.sequence(F.date_sub("event_date", 1), F.date_add("event_date", 1)))
    known = named(reports, "report_id").withColumn("event_date", around) \
        .join(named(events).distinct(), ["admin2", "event_date", "actor"], "left_semi") \
        .select("report_id", F.lit(True).alias("known")).distinct()
    groups = near_duplicate_incidents(spark, root, cfg).select("report_id", "group_id").distinct()
    return reports.join(groups, "report_id", "left").join(known, "report_id", "left") \
        .groupBy(F.coalesce("group_id", "report_id").alias("group_id")).agg(
            F.min("event_date").alias("event_date"), F.min("admin2").alias("admin2"), F.count(F.lit(1)).alias("n_reports"),
            F.count_distinct("outlet").alias("n_outlets"), F.min("received_at").alias("first_received"),
            F.max("known").alias("known")).where("known is null").drop("known")
