"""Readers and the sink, by round trips through fresh temporary folders."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from districtlens.operators.reshape import split_to_columns, unpivot_non_null
from districtlens.sources.readers import scan_boundaries, scan_csv, scan_events, scan_named_table


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_keeps_blank_text_and_reads_na_as_missing(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(f"{folder}/lines/part.csv", 'commodity,amount\n,1.5\nNA,2\nRice,x\n"Oil",\n')
    schema = T.StructType([T.StructField("commodity", T.StringType()), T.StructField("amount", T.DoubleType())])
    rows = scan_csv(spark, f"{folder}/lines", schema).collect()
    assert [(r.commodity, r.amount) for r in rows] == [("", 1.5), (None, 2.0), ("Rice", None), ("Oil", None)]
    kept = scan_csv(spark, f"{folder}/lines", schema).where(F.col("commodity") != "Oil").collect()
    assert sorted(r.commodity for r in kept) == ["", "Rice"]


def test_named_table_trims_text_and_blanks_become_null(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    _write(f"{folder}/displaced/part.csv", "displaced_adm1,idp_total\n  Alpha ,10\n   ,20\n")
    schema = T.StructType([T.StructField("displaced_adm1", T.StringType()),
                           T.StructField("idp_total", T.LongType())])
    rows = scan_named_table(spark, folder, "displaced", schema).collect()
    assert [(r.displaced_adm1, r.idp_total) for r in rows] == [("Alpha", 10), (None, 20)]


def test_geojson_boundaries_wrap_polygons(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    square = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    features = [
        {"properties": {"adm2_pcode": "P1", "iso3": "AAA", "adm1_name": "Alpha", "adm2_name": "A1", "rb": "x"},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"properties": {"adm2_pcode": "P2", "iso3": "AAA", "adm1_name": "Alpha", "adm2_name": "A2"},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
        {"properties": {"adm2_pcode": "P3", "iso3": "BBB", "adm1_name": "Beta", "adm2_name": "B1"},
         "geometry": {"type": "Polygon", "coordinates": square}},
    ]
    # Coordinates are kept as JSON text inside the feature so both shapes parse with one schema.
    lines = [json.dumps({**f, "geometry": {"type": f["geometry"]["type"],
                                           "coordinates": json.dumps(f["geometry"]["coordinates"])}})
             for f in features]
    _write(f"{folder}/b/part.json", "\n".join(lines) + "\n")
    rows = scan_boundaries(spark, f"{folder}/b", iso3="AAA", fmt="geojson").orderBy("adm2_pcode").collect()
    assert [r.adm2_pcode for r in rows] == ["P1", "P2"]
    assert [len(r.geometry) for r in rows] == [1, 2]
    assert "rb" not in rows[0].asDict()


def test_event_window_and_country(spark):
    df = spark.createDataFrame([("X", "2021-01-01"), ("X", "2020-12-31"), ("Y", "2021-02-01"),
                                ("X", "not a date"), ("X", "2021-03-01")], "country string, event_date string")
    kept = scan_events(df, "X", "2021-01-01", "2021-02-28").collect()
    assert [r.event_date for r in kept] == ["2021-01-01"]
    assert scan_events(df, "X", "2021-01-01").count() == 2


def test_split_to_columns_pads_and_drops(spark):
    df = spark.createDataFrame([(1, "a,b,c"), (2, "a"), (3, None)], "id int, s string")
    rows = split_to_columns(df, "s", 2).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "a", "b"), (2, "a", None), (3, None, None)]


def test_unpivot_skips_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None)], "id int, c1 string, c2 string")
    rows = unpivot_non_null(df, ["id"], ["c1", "c2"], "n", "v").collect()
    assert [tuple(r) for r in rows] == [(1, "c1", "a")]


def test_dates_cast_from_timestamps(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2021-02-01 17:30:00' AS t")
    assert df.select(F.col("t").cast("date").alias("d")).first().d == date(2021, 2, 1)
