"""Scans of the input tables, each with a declared schema.

Spreadsheets, shapefiles and web feeds become landed files here: one Parquet
(or CSV / line-delimited GeoJSON) dataset per table under a root folder.
Filters are written on raw columns where possible so that Parquet pushdown
and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from districtlens.config import SituationConfig
from districtlens.functions.dates import iso_date
from districtlens.functions.text import strip_space
from districtlens.sources.schemas import GEOMETRY, SCHEMAS

# Provenance columns of the boundary file that the dashboard never shows.
BOUNDARY_PROVENANCE = ("source", "source_id", "source_dat", "lst_update", "rb")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = SCHEMAS[name]
    path = f"{root}/{name}.{fmt}" if fmt == "parquet" else f"{root}/{name}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_sheet(spark: SparkSession, root: str, name: str, cfg: SituationConfig) -> DataFrame:
    """A hand-kept sheet with its declared schema, from wherever and however ``cfg`` says that sheets are delivered."""
    if cfg.sheet_format == "csv":
        return scan_named_table(spark, cfg.csv_root or root, name, SCHEMAS[name])
    return read_table(spark, root, name, cfg.sheet_format)


def read_export(spark: SparkSession, root: str, name: str, cfg: SituationConfig) -> DataFrame:
    """A funding export with its declared schema, from wherever and however ``cfg`` says that exports are delivered."""
    return read_table(spark, cfg.csv_root or root if cfg.funding_format == "csv" else root, name, cfg.funding_format)


def scan_events(events: DataFrame, country: str, start: str, end: str | None = None,
                date_col: str = "event_date", country_col: str = "country") -> DataFrame:
    """One country's events dated ``start``..``end`` inclusive; ``end=None`` is the run date.

    The ISO date text is parsed once; unreadable dates fall out of the window.
    """
    day = iso_date(F.col(date_col))
    upper: Column = F.current_date() if end is None else F.lit(end).cast("date")
    return events.where((F.col(country_col) == F.lit(country))
                        & day.between(F.lit(start).cast("date"), upper))


def scan_boundaries(spark: SparkSession, path: str, iso3: str | None = None,
                    fmt: str = "parquet", drop: tuple[str, ...] = BOUNDARY_PROVENANCE) -> DataFrame:
    """District polygons of one country without provenance columns.

    ``fmt="geojson"`` reads line-delimited GeoJSON features whose properties
    carry the attribute columns; a Polygon is wrapped into a one-part
    MultiPolygon so every row has the same nesting (part, ring, vertex, [x, y]).
    """
    if fmt == "parquet":
        frame = spark.read.schema(SCHEMAS["districts"]).parquet(path)
    elif fmt == "geojson":
        props = T.StructType([f for f in SCHEMAS["districts"].fields if f.name != "geometry"])
        raw = spark.read.schema(T.StructType([
            T.StructField("properties", props),
            T.StructField("geometry", T.StructType([
                T.StructField("type", T.StringType()),
                T.StructField("coordinates", T.StringType()),
            ])),
        ])).json(path)
        coords = F.col("geometry.coordinates")
        as_multi = F.when(F.col("geometry.type") == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))) \
            .otherwise(coords)
        frame = raw.select("properties.*", F.from_json(as_multi, GEOMETRY).alias("geometry"))
        frame = frame.select(*[f.name for f in SCHEMAS["districts"].fields])
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if iso3 is not None:
        frame = frame.where(F.col("iso3") == F.lit(iso3))
    return frame.drop(*drop)


def scan_named_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                     fmt: str = "csv") -> DataFrame:
    """One sheet of a hand-kept collection, one folder per sheet.

    Text cells are stripped of surrounding white space and blank text becomes
    null, as spreadsheet readers do. Any other text stays, ``NA`` too.
    """
    path = f"{root}/{name}"
    if fmt == "parquet":
        frame = spark.read.schema(schema).parquet(path)
    else:
        frame = scan_csv(spark, path, schema, missing="")
    cleaned = []
    for field in schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            col = F.nullif(strip_space(col), F.lit(""))
        cleaned.append(col.alias(field.name))
    return frame.select(*cleaned)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, missing: str = "NA") -> DataFrame:
    """CSV with a header, typed by ``schema``; columns are found by name, in any order.

    Every cell is first read as text so that blank text stays ``""`` (a blank
    commodity is a value, not a missing one) and only the text ``missing`` is
    missing. Non-text columns are then converted with ``try_cast``: a cell that
    does not convert becomes null instead of failing the job.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    absent = [field.name for field in schema.fields if field.name not in raw.columns]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    cols = []
    for field in schema.fields:
        text = F.coalesce(F.col(field.name), F.lit(""))
        text = F.when(text == F.lit(missing), F.lit(None).cast("string")).otherwise(text)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        else:
            cols.append(F.nullif(text, F.lit("")).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
