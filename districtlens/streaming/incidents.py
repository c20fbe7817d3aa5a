"""Current-version incident table maintained from deliveries.

``incident_upsert`` merges the feed batch by batch; ``incident_stream_latest``
does the same from a Structured Streaming read of the feed, and
``incident_stream_daily_counts`` counts that table's events per day and
district. The table and the streams' progress live in the shared state folder,
so a stopped run can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.dates import iso_date
from districtlens.session import fresh_folder
from districtlens.sources.readers import read_table
from districtlens.sources.schemas import SCHEMAS
from districtlens.sources.sinks import current_slot, merge_newest, read_wide_table

CURRENT_COLUMNS = ("data_id", "event_id_cnty", "event_date", "event_type", "admin1", "admin2",
                   "fatalities", "notes", "timestamp")
COUNTED_COLUMNS = ("data_id", "timestamp", "country", "event_date", "admin2", "fatalities")


def delivery_batches(incidents: DataFrame, window_days: int = 365) -> list[DataFrame]:
    """The feed's deliveries by windows of delivery time: plain ranges of ``timestamp``, so Parquet skips the others."""
    width = window_days * 86400
    windows = incidents.select(F.floor(F.col("timestamp") / width).alias("window")).distinct().collect()
    return [incidents.where(F.col("timestamp").isNull() if row.window is None else
                            (F.col("timestamp") >= row.window * width) & (F.col("timestamp") < (row.window + 1) * width))
            for row in sorted(windows, key=lambda r: (r.window is None, r.window))]


def stored_events(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table of current events; empty before the first merge."""
    return read_wide_table(spark, path) if current_slot(spark, path) else spark.createDataFrame([], schema)


def incident_upsert(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                    store: str | None = None, window_days: int = 365) -> DataFrame:
    """Merge the feed into a stored current-version table in delivery batches; return the table.

    ``store`` may name the table of an earlier run, which then takes in what the feed has gained since.
    """
    path = store or fresh_folder(spark, "incident_store")
    for batch in delivery_batches(read_table(spark, root, "incidents"), window_days):
        merge_newest(batch, path, "data_id", "timestamp")
    return stored_events(spark, path, SCHEMAS["incidents"]).select(*CURRENT_COLUMNS)


def _merge_stream(spark: SparkSession, root: str, folder: str, schema: T.StructType,
                  max_files: int | None) -> DataFrame:
    """Stream what has landed of the feed into the current-version table in ``folder``; return the table.

    A micro-batch takes all new files, or ``max_files`` of them. The path is
    written as a glob so that it matches both a single landed file and a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS["incidents"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(f"{root}/{{incidents.parquet}}").select(*schema.names)
    query = feed.writeStream \
        .foreachBatch(lambda batch, number: merge_newest(batch, f"{folder}/table", "data_id", "timestamp")) \
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return stored_events(spark, f"{folder}/table", schema)


def incident_stream_latest(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                           state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the feed into the current-version table and return it once all input is processed."""
    table = _merge_stream(spark, root, state or fresh_folder(spark, "incident_stream_latest"),
                          SCHEMAS["incidents"], max_files)
    return table.select(*CURRENT_COLUMNS)


def incident_stream_daily_counts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                                 state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming distinct events and fatalities per event day and district, revised on corrections.

    Each micro-batch is merged into a stored table of the events' current
    versions, with only the columns that the counts need; the counts are read
    from that table. So a correction moves its event however late it comes.
    Merging a micro-batch again changes nothing, so a run that stops at any
    point can be started again on the same ``state``.
    """
    table = _merge_stream(spark, root, state or fresh_folder(spark, "incident_stream_daily_counts"),
                          T.StructType([f for f in SCHEMAS["incidents"].fields if f.name in COUNTED_COLUMNS]), max_files)
    return table.where(F.col("country") == cfg.country) \
        .groupBy(iso_date(F.col("event_date")).alias("event_date"), "admin2") \
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("fatalities"))
