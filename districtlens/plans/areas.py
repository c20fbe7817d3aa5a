"""Boundary-file lookups shared by the jobs: the configured country's state-to-district
table and district centroids. Polygons never travel: only names and points do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.geometry import centroid, geometry_problem
from districtlens.sources.readers import BOUNDARY_PROVENANCE, read_table


def districts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "districts")


def state_districts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """(adm1_name, adm2_name) of every district of the configured country."""
    return districts(spark, root).where(F.col("iso3") == F.lit(cfg.iso3)) \
        .select("adm1_name", "adm2_name")


def scan_boundaries(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """District boundaries of the configured country without provenance columns."""
    return districts(spark, root).where(F.col("iso3") == F.lit(cfg.iso3)).drop(*BOUNDARY_PROVENANCE)


def district_centroids(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Planar area-weighted centroid of every district (all countries)."""
    c = centroid(F.col("geometry"))
    return districts(spark, root).select("adm2_pcode", "adm2_name",
                                         c["lon"].alias("lon"), c["lat"].alias("lat"))


def country_centroids(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """(adm2_name, lon, lat) of the configured country's districts; names may repeat."""
    c = centroid(F.col("geometry"))
    return districts(spark, root).where(F.col("iso3") == F.lit(cfg.iso3)) \
        .select("adm2_name", c["lon"].alias("lon"), c["lat"].alias("lat"))


def geometry_validation(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Boundary rows whose geometry is empty or malformed, with the first problem found."""
    return districts(spark, root).select("adm2_pcode", "adm2_name",
                                         geometry_problem(F.col("geometry")).alias("problem")) \
        .where(F.col("problem").isNotNull())


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the jobs above return with the default
# settings; the tests compare each job with its statement.

SCAN_BOUNDARIES_SQL = """
SELECT adm2_pcode, iso3, adm0_name, adm1_name, adm2_name, geometry FROM districts WHERE iso3 = 'XNV'
"""

DISTRICT_CENTROIDS_SQL = """
WITH parts AS (
  SELECT adm2_pcode, unnest(geometry) AS poly, generate_subscripts(geometry, 1) AS pi FROM districts
), rings AS (
  SELECT adm2_pcode, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM parts
), edges AS (
  SELECT adm2_pcode, pi, ri, ring, unnest(range(1, len(ring))) AS i FROM rings
), terms AS (
  SELECT adm2_pcode, pi, ri, ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2] AS k,
         ring[i][1] + ring[i + 1][1] AS sx, ring[i][2] + ring[i + 1][2] AS sy
  FROM edges
), per_ring AS (
  SELECT adm2_pcode, ri, sum(k) AS a, sum(sx * k) AS mx, sum(sy * k) AS my FROM terms GROUP BY adm2_pcode, pi, ri
), total AS (
  SELECT adm2_pcode,
         sum(a * sign(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS a,
         sum(mx * sign(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS mx,
         sum(my * sign(a) * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS my
  FROM per_ring GROUP BY adm2_pcode
)
SELECT d.adm2_pcode, d.adm2_name,
       CASE WHEN t.a <> 0 THEN t.mx / (3 * t.a) END AS lon, CASE WHEN t.a <> 0 THEN t.my / (3 * t.a) END AS lat
FROM districts d LEFT JOIN total t USING (adm2_pcode)
"""

GEOMETRY_VALIDATION_SQL = """
WITH g AS (
  SELECT adm2_pcode, adm2_name,
    CASE WHEN len(geometry) = 0 THEN 'empty'
         WHEN coalesce(list_bool_or(list_transform(flatten(geometry), lambda r: len(r) < 4)), false) THEN 'short_ring'
         WHEN coalesce(list_bool_or(list_transform(flatten(geometry), lambda r: r[1] IS DISTINCT FROM r[-1])), false)
           THEN 'open_ring'
         WHEN coalesce(list_bool_or(list_transform(flatten(flatten(geometry)), lambda v: len(v) <> 2
                OR coalesce(list_bool_or(list_transform(v, lambda c: c IS NULL OR isnan(c))), false))), false)
           THEN 'bad_vertex' END AS problem
  FROM districts
)
SELECT * FROM g WHERE problem IS NOT NULL
"""
