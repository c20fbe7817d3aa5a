"""Placing events in the boundary file: district codes by name and by coordinates,
and the list of area names that match nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.text import split_items, strip_space
from districtlens.operators.spatial import locate_points
from districtlens.operators.fuzzy import nearest_names
from districtlens.plans.areas import districts
from districtlens.plans.incidents import PREPARED_INCIDENTS_SQL, current_events, numbered_events
from districtlens.session import fresh_folder
from districtlens.sources.readers import read_sheet, read_table


def assign_pcode(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """District code of each event by (state, district) name, so shared district names stay apart."""
    events = numbered_events(read_table(spark, root, "incidents"), cfg, ("admin1", "admin2"))
    codes = districts(spark, root).where(F.col("iso3") == F.lit(cfg.iso3)) \
        .groupBy(F.col("adm1_name").alias("__a1"), F.col("adm2_name").alias("__a2")) \
        .agg(F.min("adm2_pcode").alias("adm2_pcode"))
    joined = events.join(codes, (F.col("admin1") == F.col("__a1")) & (F.col("admin2") == F.col("__a2")), "left")
    return joined.select("ID", "data_id", "admin1", "admin2", "adm2_pcode")


def point_in_district(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                      cell_deg: float = 0.5, band_deg: float = 0.05) -> DataFrame:
    """District (of any country) containing each event's coordinates, checked against its reported district.

    When several districts contain a point the smallest code wins.
    """
    events = numbered_events(read_table(spark, root, "incidents"), cfg, ("admin2", "longitude", "latitude")) \
        .select("ID", "data_id", "admin2", "longitude", "latitude")
    polygons = districts(spark, root).select("adm2_pcode", "geometry")
    hits = locate_points(events, "ID", "longitude", "latitude", polygons, "adm2_pcode", "geometry",
                         cell_deg, band_deg)
    best = hits.groupBy("ID").agg(F.min("adm2_pcode").alias("adm2_pcode"))
    names = districts(spark, root).groupBy(F.col("adm2_pcode").alias("__code")) \
        .agg(F.min("adm2_name").alias("__name"))
    joined = events.join(best, "ID", "left").join(names, F.col("adm2_pcode") == F.col("__code"), "left")
    return joined.select(
        "ID", "data_id", "adm2_pcode",
        F.when(F.col("adm2_pcode").isNotNull(),
               F.coalesce(F.col("__name") == F.col("admin2"), F.lit(False))).alias("matches_reported"))


def _checked(frame: DataFrame, source: str, column: str, level: str, value) -> DataFrame:
    """One row per input row (or per distinct list item of a row) with the name it carries."""
    return frame.select(F.lit(source).alias("source"), F.lit(column).alias("column"),
                        F.lit(level).alias("level"), value.alias("value"))


def _area_names(spark: SparkSession, root: str, cfg: SituationConfig) -> DataFrame:
    """``level, value``: the names of the country's states (``adm1``) and districts (``adm2``)."""
    ref = districts(spark, root).where(F.col("iso3") == F.lit(cfg.iso3))
    return ref.select(F.lit("adm1").alias("level"), F.col("adm1_name").alias("value")) \
        .unionByName(ref.select(F.lit("adm2").alias("level"), F.col("adm2_name").alias("value"))).distinct()


def unmatched_area_names(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                         out: str | None = None) -> DataFrame:
    """Area names in the feeds and sheets that match no state or district, with row counts.

    The list is written to ``out`` (a fresh folder by default) and read back.
    """
    return _unmatched(spark, root, cfg, out).select("source", "column", "value", "n_rows")


def area_name_suggestions(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """The nearest states or districts for each area name that matches none, to correct the sheets and feeds.

    Equally near names all appear; a name that is near none has one row without a suggestion.
    """
    unmatched = _unmatched(spark, root, cfg)
    near = nearest_names(unmatched.select("level", "value"),
                         _area_names(spark, root, cfg).where("value is not null").withColumnRenamed("value", "name"))
    return unmatched.join(near, ["level", "value"], "left").select("source", "column", "value", "suggestion", "edits", "n_rows")


def _unmatched(spark: SparkSession, root: str, cfg: SituationConfig, out: str | None = None) -> DataFrame:
    """``level, source, column, value, n_rows`` of the names that match none, written to ``out`` and read back."""
    names = _area_names(spark, root, cfg)

    events = current_events(read_table(spark, root, "incidents"), cfg, ("admin1", "admin2"))
    ben = read_sheet(spark, root, "assistance", cfg)
    upd = read_sheet(spark, root, "field_updates", cfg)
    disp = read_sheet(spark, root, "displacement", cfg)
    routes = read_sheet(spark, root, "supply_routes", cfg)

    def items(frame, col):
        # A list naming one state twice still counts as one row carrying it.
        distinct = F.array_distinct(F.transform(split_items(F.col(col), ","), strip_space))
        return frame.select(F.explode(distinct).alias("__i"))

    parts = [
        _checked(events, "incidents", "admin1", "adm1", F.col("admin1")),
        _checked(events, "incidents", "admin2", "adm2", F.col("admin2")),
        _checked(items(ben, "ben_admin_1"), "assistance", "ben_admin_1", "adm1",
                 F.col("__i")),
        _checked(ben, "assistance", "ben_admin_2", "adm2", F.col("ben_admin_2")),
        _checked(items(upd, "update_adm_1"), "field_updates", "update_adm_1", "adm1",
                 F.col("__i")),
        _checked(upd, "field_updates", "update_adm_2", "adm2", F.col("update_adm_2")),
        _checked(disp, "displacement", "displaced_adm1", "adm1", F.col("displaced_adm1")),
        _checked(routes, "supply_routes", "sc_origin", "adm2", F.col("sc_origin")),
        _checked(routes, "supply_routes", "sc_destination", "adm2", F.col("sc_destination")),
    ]
    checked = reduce(lambda a, b: a.unionByName(b), parts)
    unmatched = checked.where(F.col("value").isNotNull()).join(names, ["level", "value"], "left_anti")
    counts = unmatched.groupBy("level", "source", "column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    target = out or fresh_folder(spark, "unmatched_area_names")
    counts.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the jobs above return with the default
# settings; the tests compare each job with its statement.

ASSIGN_PCODE_SQL = f"""
WITH e AS ({PREPARED_INCIDENTS_SQL}),
codes AS (
  SELECT adm1_name, adm2_name, min(adm2_pcode) AS adm2_pcode FROM districts WHERE iso3 = 'XNV' GROUP BY ALL
)
SELECT "ID", data_id, admin1, admin2, c.adm2_pcode
FROM e LEFT JOIN codes c ON c.adm1_name = e.admin1 AND c.adm2_name = e.admin2
WHERE e.month_str <> 'Cumulative'
"""
