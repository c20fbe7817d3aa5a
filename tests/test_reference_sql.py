"""Each job against its reference DuckDB statement on the sf0.01 sample."""

from __future__ import annotations

import pytest

from districtlens.plans import assistance, funding, incidents
from tests.conftest import assert_same_rows

CASES = [
    (incidents.prepare_incidents, incidents.PREPARED_INCIDENTS_SQL),
    (incidents.fatalities_by_month, incidents.FATALITIES_BY_MONTH_SQL),
    (incidents.events_by_month_type, incidents.EVENTS_BY_MONTH_TYPE_SQL),
    (incidents.events_by_month, incidents.EVENTS_BY_MONTH_SQL),
    (incidents.latest_event_date, incidents.LATEST_EVENT_DATE_SQL),
    (incidents.monthly_district_events, incidents.MONTHLY_DISTRICT_EVENTS_SQL),
    (incidents.district_fatality_rolling_7d, incidents.DISTRICT_FATALITY_ROLLING_7D_SQL),
    (incidents.district_month_over_month, incidents.DISTRICT_MONTH_OVER_MONTH_SQL),
    (incidents.running_events_by_district, incidents.RUNNING_EVENTS_BY_DISTRICT_SQL),
    (incidents.hotspot_districts_top10, incidents.HOTSPOT_DISTRICTS_TOP10_SQL),
    (incidents.event_escalation_alerts, incidents.EVENT_ESCALATION_ALERTS_SQL),
    (incidents.actor_network_components, incidents.ACTOR_NETWORK_COMPONENTS_SQL),
    (incidents.territory_control_changes, incidents.TERRITORY_CONTROL_CHANGES_SQL),
    (incidents.event_type_share_by_state, incidents.EVENT_TYPE_SHARE_BY_STATE_SQL),
    (incidents.actor_pair_counts, incidents.ACTOR_PAIR_COUNTS_SQL),
    (incidents.events_by_source, incidents.EVENTS_BY_SOURCE_SQL),
    (incidents.events_by_week_type, incidents.EVENTS_BY_WEEK_TYPE_SQL),
    (incidents.revision_history, incidents.REVISION_HISTORY_SQL),
    (incidents.late_delivery_report, incidents.LATE_DELIVERY_REPORT_SQL),
    (incidents.notes_term_counts, incidents.NOTES_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sample_root, job, sql):
    actual = job(spark, sample_root)
    expected = duck.execute(sql)
    assert actual.columns == [d[0] for d in expected.description]
    assert_same_rows(actual.collect(), expected.fetchall())


ASSISTANCE_CASES = [
    (assistance.prepare_assistance, assistance.PREPARED_ASSISTANCE_SQL),
    (assistance.prepare_assistance_compat, assistance.PREPARED_ASSISTANCE_COMPAT_SQL),
    (assistance.max_state_list_width, assistance.MAX_STATE_LIST_WIDTH_SQL),
    (assistance.state_list_items, assistance.STATE_LIST_ITEMS_SQL),
    (assistance.assistance_quarantine, assistance.ASSISTANCE_QUARANTINE_SQL),
    (assistance.assistance_by_partner_month, assistance.ASSISTANCE_BY_PARTNER_MONTH_SQL),
    (assistance.assistance_gap_by_state, assistance.ASSISTANCE_GAP_BY_STATE_SQL),
    (assistance.assistance_coverage_ratio, assistance.ASSISTANCE_COVERAGE_RATIO_SQL),
    (assistance.prepare_field_updates, assistance.PREPARED_FIELD_UPDATES_SQL),
    (assistance.prepare_field_updates_compat, assistance.PREPARED_FIELD_UPDATES_COMPAT_SQL),
    (assistance.updates_by_district_category, assistance.UPDATES_BY_DISTRICT_CATEGORY_SQL),
    (assistance.expand_displacement, assistance.EXPANDED_DISPLACEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", ASSISTANCE_CASES, ids=[c[0].__name__ for c in ASSISTANCE_CASES])
def test_sheet_job_matches_reference_sql(spark, duck, sample_root, job, sql):
    actual = job(spark, sample_root)
    expected = duck.execute(sql)
    assert actual.columns == [d[0] for d in expected.description]
    assert_same_rows(actual.collect(), expected.fetchall())


FUNDING_CASES = [
    (funding.typed_funding_lines, funding.TYPED_FUNDING_LINES_SQL),
    (funding.funding_status, funding.FUNDING_STATUS_SQL),
    (funding.funding_status_newest, funding.FUNDING_STATUS_NEWEST_SQL),
    (funding.funding_status_all_extracts, funding.FUNDING_STATUS_ALL_EXTRACTS_SQL),
    (funding.funding_gap_share, funding.FUNDING_GAP_SHARE_SQL),
    (funding.extract_dates, funding.EXTRACT_DATES_SQL),
    (funding.latest_flagged_snapshot, funding.LATEST_FLAGGED_SNAPSHOT_SQL),
    (funding.extract_change, funding.EXTRACT_CHANGE_SQL),
    (funding.funding_status_alt, funding.FUNDING_STATUS_ALT_SQL),
    (funding.funding_exports_compared, funding.FUNDING_EXPORTS_COMPARED_SQL),
    (funding.funding_status_alt_compat, funding.FUNDING_STATUS_ALT_COMPAT_SQL),
    (funding.funding_by_modality_month, funding.FUNDING_BY_MODALITY_MONTH_SQL),
    (funding.donor_totals, funding.DONOR_TOTALS_SQL),
    (funding.donor_share_rank, funding.DONOR_SHARE_RANK_SQL),
    (funding.donor_year_over_year, funding.DONOR_YEAR_OVER_YEAR_SQL),
    (funding.forecast_total, funding.FORECAST_TOTAL_SQL),
    (funding.forecast_by_donor, funding.FORECAST_BY_DONOR_SQL),
    (funding.resourcing_table, funding.RESOURCING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", FUNDING_CASES, ids=[c[0].__name__ for c in FUNDING_CASES])
def test_funding_job_matches_reference_sql(spark, duck, sample_root, job, sql):
    actual = job(spark, sample_root)
    expected = duck.execute(sql)
    assert actual.columns == [d[0] for d in expected.description]
    assert_same_rows(actual.collect(), expected.fetchall())
