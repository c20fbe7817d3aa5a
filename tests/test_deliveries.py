"""Sheets and exports that arrive as CSV files give the same rows as clean Parquet tables. All rows are made up for the tests."""

from __future__ import annotations

import csv
import os
import tempfile
from dataclasses import replace
from datetime import datetime

import pytest

from districtlens.config import SituationConfig
from districtlens.plans.assistance import expand_displacement, prepare_assistance, prepare_field_updates
from districtlens.plans.funding import donor_totals, funding_status, funding_status_alt
from districtlens.sources.readers import read_sheet
from districtlens.sources.schemas import EXTRACT_MEASURES, PIPELINE_MEASURES, SCHEMAS
from tests.tables import overlay_tables

CFG = SituationConfig(country="Testland", iso3="AAA", country_code="TL")
SHEETS = ("assistance", "field_updates", "displacement", "supply_routes")


def write_csv(folder: str, name: str, rows: list[dict], missing: str, pad: str = "", extra: str = "remarks") -> None:
    """``rows`` under a header in reverse order, with a column more, and text cells between ``pad``."""
    columns = [extra, *[field.name for field in SCHEMAS[name].fields][::-1]]
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/part.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerow(columns)
        for row in rows:
            writer.writerow([pad + value + pad if isinstance(value := row.get(c), str) else missing if value is None else value
                             for c in columns])


def deliver(tables: dict[str, list[dict]]) -> SituationConfig:
    """Write every table but the feed and the boundaries as CSV, sheets with stray blanks; settings to read them."""
    folder = tempfile.mkdtemp(prefix="deliveries-")
    for name, rows in tables.items():
        if name in SHEETS:
            write_csv(folder, name, rows, missing=" ", pad=" \t ")
        elif name not in ("incidents", "districts"):
            write_csv(folder, name, rows, missing="NA")
    return replace(CFG, sheet_format="csv", funding_format="csv", csv_root=folder)


def all_tables() -> dict[str, list[dict]]:
    tables = {name: [] for name in SCHEMAS} | overlay_tables()
    tables["assistance"][0]["ben_partner"] = 'NA, "Aid"\nand more'
    tables["supply_routes"] = [dict(route_id=1, sc_origin="A1", sc_destination="B1", sc_origin_label="a", sc_destination_label="b",
                                    sc_partners="p, q", sc_quantity_mt=0.1 + 0.2, sc_status="Delivered", sc_population="1,200",
                                    sc_dispatch_date=datetime(2021, 3, 4, 5, 6))]
    line = dict.fromkeys(PIPELINE_MEASURES, 7.25) | dict(
        country="Testland", data_extracted="19/07/2021", period="1/9/2021", transfer_modality="Food", wbs_element="w")
    tables["resourcing_lines"] = [line | {"commodity": ""}, line | {"commodity": "Rice"}, line | {"commodity": None}]
    tables["resourcing_extract"] = [dict.fromkeys(EXTRACT_MEASURES, 1 / 3) | dict(
        recipient_key="TL", period_date_format=44440.5, transfer_item="Rice", wbs_element="w")]
    tables["contributions"] = [dict(contribution_id=1, Recipient_Country_Code="TL", Contribution_Year=2021,
                                    Top_Level_Donor_Name=" Donor ", Confirmed_Contribution_USD=1e-7)]
    return tables


def rows_of(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def test_blank_cells_of_a_sheet_are_missing(spark):
    files = deliver({"assistance": [dict(entry_id=1, ben_admin_2=" ", ben_partner="NA", ben_actual=""), dict(entry_id=2)]})
    rows = read_sheet(spark, "no-such-folder", "assistance", files).orderBy("entry_id").collect()
    assert [(r.entry_id, r.ben_admin_2, r.ben_partner, r.ben_actual) for r in rows] == [(1, None, "NA", None), (2, None, None, None)]


def test_a_missing_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    os.makedirs(f"{folder}/displacement")
    with open(f"{folder}/displacement/part.csv", "w") as out:
        out.write("displaced_adm1,idp_total\nAlpha,5\n")
    with pytest.raises(ValueError, match="as_of"):
        read_sheet(spark, folder, "displacement", replace(CFG, sheet_format="csv"))
