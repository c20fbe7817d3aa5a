"""Declared schemas of the input tables.

Readers never infer types: each table is read with the schema below, so a
changed export fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(D))))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Measures of the funding pipeline and of the alternative export, in file order.
PIPELINE_MEASURES = (
    "requirements_project_plan_resourcing_fcr",
    "shortfalls_project_plan_resourcing_fcr",
    "requirements_project_plan_resourcing",
    "shortfalls_project_plan_resourcing",
    "requirements_implementation_plan_resourcing_fcr",
    "shortfalls_implementation_plan_resourcing_fcr",
    "requirements_implementation_plan_resourcing",
    "shortfalls_implementation_plan_resourcing",
)
EXTRACT_MEASURES = (
    "requirements_nb_plan_resourcing_fcr",
    "shortfalls_nb_plan_resourcing_fcr",
    "requirements_nb_plan_resourcing",
    "shortfalls_nb_plan_resourcing",
    "requirements_impl_plan_resourcing_fcr",
    "shortfalls_impl_plan_resourcing_fcr",
    "requirements_impl_plan_resourcing",
    "shortfalls_impl_plan_resourcing",
)

SCHEMAS: dict[str, T.StructType] = {
    "incidents": _struct(
        ("data_id", L), ("event_id_cnty", S), ("event_date", S), ("year", I),
        ("time_precision", I), ("event_type", S), ("sub_event_type", S),
        ("actor1", S), ("actor2", S), ("interaction", I), ("region", S),
        ("country", S), ("admin1", S), ("admin2", S), ("admin3", S),
        ("location", S), ("latitude", D), ("longitude", D), ("geo_precision", I),
        ("source", S), ("source_scale", S), ("notes", S), ("fatalities", L),
        ("timestamp", L),
    ),
    "districts": _struct(
        ("adm2_pcode", S), ("iso3", S), ("adm0_name", S), ("adm1_name", S),
        ("adm2_name", S), ("geometry", GEOMETRY), ("source", S), ("source_id", L),
        ("source_dat", S), ("lst_update", T.DateType()), ("rb", S),
    ),
    "assistance": _struct(
        ("entry_id", L), ("ben_location_label", S), ("ben_admin_1", S),
        ("ben_admin_2", S), ("ben_month", TS), ("ben_month_str", S),
        ("ben_planned", D), ("ben_actual", S), ("ben_modality", S), ("ben_partner", S),
    ),
    "field_updates": _struct(
        ("update_id", L), ("update_adm_1", S), ("update_adm_2", S),
        ("update_date", TS), ("update_category", S), ("update_title", S),
        ("update_text", S),
    ),
    "displacement": _struct(
        ("displaced_adm1", S), ("idp_total", L), ("idp_new_month", L),
        ("as_of", TS), ("source_org", S),
    ),
    "resourcing_lines": _struct(
        ("country", S), ("data_extracted", S), ("period", S), ("latest_data", S),
        ("commodity", S), ("transfer_modality", S), ("wbs_element", S),
        *[(m, D) for m in PIPELINE_MEASURES],
    ),
    "resourcing_extract": _struct(
        ("recipient_key", S), ("period_date_format", D), ("transfer_item", S),
        ("transfer_modality", S), ("wbs_element", S),
        *[(m, D) for m in EXTRACT_MEASURES],
    ),
    "opportunities": _struct(
        ("opportunity_id", L), ("Country_Code", S), ("Contribution_Year", I),
        ("Probability", S), ("Forecast_Or_Contribution", S), ("Total_Value_USD", D),
        ("Top_Level_Donor_Name", S), ("Last_Modified", TS),
    ),
    "contributions": _struct(
        ("contribution_id", L), ("Recipient_Country_Code", S), ("Contribution_Year", I),
        ("Top_Level_Donor_Name", S), ("Confirmed_Contribution_USD", D),
        ("Grant_Number", S), ("Confirmed_Date", TS),
    ),
    "supply_routes": _struct(
        ("route_id", L), ("sc_origin", S), ("sc_destination", S),
        ("sc_origin_label", S), ("sc_destination_label", S), ("sc_partners", S),
        ("sc_quantity_mt", D), ("sc_status", S), ("sc_population", S),
        ("sc_dispatch_date", TS),
    ),
    "partner_reports": _struct(
        ("report_id", L), ("received_at", TS), ("outlet", S), ("event_date", T.DateType()),
        ("admin1", S), ("admin2", S), ("actor1", S), ("actor2", S), ("report_text", S), ("event_type", S),
    ),
    "displacement_sites": _struct(
        ("assessment_id", L), ("site_id", L), ("site_name", S), ("displaced_adm1", S),
        ("assessed_on", TS), ("idp_count", L), ("source_org", S),
    ),
}
