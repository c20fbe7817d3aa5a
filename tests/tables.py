"""Small input tables built by the tests, written as a folder of Parquet datasets.

All names, places and figures here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import SparkSession

from districtlens.sources.schemas import SCHEMAS


def _row(name: str, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[name].fields)


def square(x0: float, y0: float, size: float = 1.0):
    ring = [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]
    return [[[[float(a), float(b)] for a, b in ring]]]


def write_tables(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write each table (a list of column dicts) as ``{root}/{name}.parquet``; return root."""
    root = tempfile.mkdtemp(prefix="districtlens-tables-")
    for name, rows in tables.items():
        frame = spark.createDataFrame([_row(name, **r) for r in rows], SCHEMAS[name])
        frame.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def overlay_tables() -> dict[str, list[dict]]:
    """Four districts in three states, four events, five beneficiary rows, one update, one state of IDPs."""
    districts = [
        dict(adm2_pcode="P1", iso3="AAA", adm0_name="A", adm1_name="Alpha", adm2_name="A1", geometry=square(0, 0)),
        dict(adm2_pcode="P2", iso3="AAA", adm0_name="A", adm1_name="Alpha", adm2_name="A2", geometry=square(1, 0)),
        dict(adm2_pcode="P3", iso3="AAA", adm0_name="A", adm1_name="Beta", adm2_name="B1", geometry=square(2, 0)),
        dict(adm2_pcode="P4", iso3="AAA", adm0_name="A", adm1_name="Gamma", adm2_name="G1", geometry=square(3, 0)),
    ]
    ev = [("2021-02-01", "A-1", "Battles", 2), ("2021-02-01", "A1", "Protests", 0),
          ("2021-03-05", "B1", "Battles", 5), ("2021-08-02", "B1", "Protests", 1)]
    incidents = [dict(data_id=i + 1, event_date=d, admin2=a2, admin1="Alpha", event_type=t, fatalities=f,
                      country="Testland", timestamp=100 + i, actor1="x", notes="n", source="s")
                 for i, (d, a2, t, f) in enumerate(ev)]
    feb, mar = datetime(2021, 2, 1), datetime(2021, 3, 1)
    assistance = [
        dict(entry_id=1, ben_location_label="b1", ben_admin_1="Alpha, Beta", ben_month=feb,
             ben_month_str="February", ben_planned=100.0, ben_actual="0", ben_partner="p"),
        dict(entry_id=2, ben_location_label="b2", ben_admin_1="Beta", ben_admin_2="B1", ben_month=feb,
             ben_month_str="Cumulative", ben_planned=0.0, ben_actual="40", ben_partner="p"),
        dict(entry_id=3, ben_location_label="b3", ben_admin_1="Beta", ben_admin_2="B1", ben_month=mar,
             ben_month_str="March", ben_planned=0.0, ben_actual="0", ben_partner="p"),
        dict(entry_id=4, ben_location_label=None, ben_admin_1="Beta", ben_admin_2="B1", ben_month=mar,
             ben_month_str="March", ben_planned=5.0, ben_actual="5", ben_partner="p"),
        dict(entry_id=5, ben_location_label="b5", ben_admin_1="Nowhere", ben_month=mar,
             ben_month_str="March", ben_planned=7.0, ben_actual="7", ben_partner="p"),
    ]
    updates = [dict(update_id=1, update_adm_1="Alpha, Beta, Gamma", update_date=feb,
                    update_title="t", update_text="u")]
    displacement = [dict(displaced_adm1="Alpha", idp_total=500, as_of=feb)]
    return dict(districts=districts, incidents=incidents, assistance=assistance, field_updates=updates,
                displacement=displacement)
