"""Approximate summaries against exact answers, spatial lookup against a direct test,
and the learned views on small tables with a known answer."""

from __future__ import annotations

from datetime import date
import re
import math
from collections import Counter, defaultdict

import pytest

from districtlens.config import SituationConfig
from districtlens.plans import incidents, models, spatial
from districtlens.plans.areas import districts
from districtlens.sources.readers import read_table
from tests.tables import square, write_tables


@pytest.fixture(scope="module")
def events(spark, sample_root):
    return incidents.current_events(read_table(spark, sample_root, "incidents")).collect()


def test_distinct_actor_estimates_within_bounds(spark, sample_root, events):
    exact = defaultdict(set)
    for e in events:
        key = (e.admin2, e.event_date.replace(day=1))
        exact[key].update(a for a in (e.actor1, e.actor2) if a is not None)
    got = {(r.admin2, r.month): r.n_actors
           for r in incidents.approx_distinct_actors_by_month(spark, sample_root).collect()}
    assert set(got) == set(exact)
    for key, actors in exact.items():
        n = len(actors)
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_fatality_quantiles_within_rank_bounds(spark, sample_root, events):
    values = defaultdict(list)
    for e in events:
        if e.fatalities is not None:
            values[e.event_type].append(e.fatalities)
    got = {r.event_type: r for r in incidents.approx_fatality_quantiles(spark, sample_root).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_locations_meet_heavy_hitter_bounds(spark, sample_root, events):
    counts = Counter(e.location for e in events)
    total = len(events)
    got = {r.location: r.n_est for r in incidents.approx_top_locations(spark, sample_root).collect()}
    assert len(got) <= 50
    assert {loc for loc, n in counts.items() if n > 0.01 * total} <= set(got)
    for loc, est in got.items():
        assert counts[loc] >= 0.005 * total
        assert abs(est - counts[loc]) <= 0.005 * total


def _ray_cast(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def test_point_in_district_agrees_with_direct_test(spark, sample_root):
    shapes = [(r.adm2_pcode, r.adm2_name, r.geometry) for r in districts(spark, sample_root).collect()]
    got = {r.data_id: r for r in spatial.point_in_district(spark, sample_root).collect()}
    evs = incidents.numbered_events(read_table(spark, sample_root, "incidents")) \
        .orderBy("data_id").limit(300).collect()
    for e in evs:
        hits = sorted((code, name) for code, name, geom in shapes
                      if any(poly and _ray_cast(e.longitude, e.latitude, [v[:2] for v in poly[0]])
                             and not any(_ray_cast(e.longitude, e.latitude, [v[:2] for v in h]) for h in poly[1:])
                             for poly in geom))
        row = got[e.data_id]
        if hits:
            assert row.adm2_pcode == hits[0][0]
            assert row.matches_reported == (hits[0][1] == e.admin2)
        else:
            assert row.adm2_pcode is None and row.matches_reported is None


def _incident(i, **values):
    base = dict(data_id=i, event_date="2021-05-03", country="Testland", admin1="S", admin2="D",
                location="L", actor1="a", timestamp=1, fatalities=0, event_type="Battles", notes="")
    base.update(values)
    return base


def _report(report_id, text, event_type=None, day=date(2021, 3, 1), admin2="A1"):
    return dict(report_id=report_id, report_text=text, event_type=event_type, event_date=day, admin2=admin2)


def test_classifier_predicts_every_report_it_did_not_learn_from(spark):
    # Made-up reports: each event type has its own vocabulary.
    vocab = {"Battles": "clash gunfire frontline", "Protests": "march banner crowd",
             "Riots": "looting smashed fires"}
    rows = [_report(i, f"report {i} {vocab[t]} seen", t) for i, t in enumerate(list(vocab) * 100, start=1)]
    # A type that no learning report has, an uncoded report, and one without text.
    rows += [_report(1005, "volcano", "Eruption"), _report(1001, "march crowd"), _report(1002, None)]
    root = write_tables(spark, {"partner_reports": rows})
    got = {r.report_id: (r.event_type, r.predicted) for r in models.event_type_classifier(spark, root).collect()}
    assert set(got) == {r["report_id"] for r in rows if r["event_type"] is None or r["report_id"] % 5 == 0}
    assert {predicted for _, predicted in got.values()} <= set(vocab)
    known = [pair for pair in got.values() if pair[0] in vocab]
    assert sum(a == b for a, b in known) > 0.95 * len(known) and got[1001][1] == "Protests"


def test_near_duplicates_match_brute_force(spark):
    # Made-up reports: a chain of small changes, other days and places, equal word sets, and unrelated ones.
    text = "armed group entered the village at dawn and burned three houses near the old market square"
    chain = text.split()
    rows = [_report(10 + i, " ".join(f"Word{j}" if j < i else w for j, w in enumerate(chain))) for i in range(5)]
    rows += [_report(30, text.upper() + "!"), _report(31, text, day=date(2021, 3, 2)), _report(32, text, admin2="B1"),
             _report(33, text, admin2=None), _report(34, text, admin2=None), _report(35, "1 2"), _report(36, "3"),
             _report(37, "heavy rain flooded the road"), _report(38, "a b c d"), _report(39, "a b c d e")]
    root = write_tables(spark, {"partner_reports": rows})

    def words(row):
        return set(re.findall(r"[^\W\d_]+", row["report_text"].lower()))

    group = {r["report_id"]: r["report_id"] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                same = a["admin2"] and (a["event_date"], a["admin2"]) == (b["event_date"], b["admin2"])
                if same and words(a) and 5 * len(words(a) & words(b)) >= 4 * len(words(a) | words(b)):
                    group[a["report_id"]] = min(group[a["report_id"]], group[b["report_id"]])
    sizes = Counter(group.values())
    got = {(r.report_id, r.group_id, r.group_size) for r in models.near_duplicate_incidents(spark, root).collect()}
    assert got == {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}
    assert (39, 38, 2) in got


def test_forecast_is_weighted_average_of_recent_months(spark):
    months = ["2021-01-10", "2021-02-10", "2021-02-11", "2021-03-10", "2021-03-11", "2021-03-12"]
    rows = [_incident(i + 1, event_date=d, fatalities=1) for i, d in enumerate(months)]
    root = write_tables(spark, {"incidents": rows})
    out = models.fatality_forecast(spark, root, SituationConfig(country="Testland")).collect()
    assert len(out) == 1
    assert str(out[0].month) == "2021-04-01"
    assert math.isclose(out[0].forecast_events, 0.5 * 3 + 0.3 * 2 + 0.2 * 1)
    assert math.isclose(out[0].forecast_fatalities, 0.5 * 3 + 0.3 * 2 + 0.2 * 1)


def test_unmatched_names_list_spellings_outside_the_boundary_file(spark):
    tables = {
        "districts": [dict(adm2_pcode="P1", iso3="AAA", adm0_name="A", adm1_name="Alpha", adm2_name="A1",
                           geometry=square(0, 0))],
        "incidents": [_incident(1, admin1="Alpha", admin2="A1 "), _incident(2, admin1="alpha", admin2="A1")],
        "assistance": [dict(entry_id=1, ben_admin_1="Alpha, Beta", ben_admin_2=None, ben_partner="p")],
        "field_updates": [dict(update_id=1, update_adm_1=" Alpha", update_adm_2="Z9")],
        "displacement": [dict(displaced_adm1="Nationwide", idp_total=1)],
        "supply_routes": [dict(route_id=1, sc_origin="A1", sc_destination="Unknown", sc_partners="x")],
    }
    root = write_tables(spark, tables)
    cfg = SituationConfig(country="Testland", iso3="AAA", admin1_aliases={}, admin2_aliases={})
    got = sorted(tuple(r) for r in spatial.unmatched_area_names(spark, root, cfg).collect())
    assert got == [("assistance", "ben_admin_1", "Beta", 1), ("displacement", "displaced_adm1", "Nationwide", 1),
                   ("field_updates", "update_adm_2", "Z9", 1), ("incidents", "admin1", "alpha", 1),
                   ("incidents", "admin2", "A1 ", 1), ("supply_routes", "sc_destination", "Unknown", 1)]


def _quantile(sorted_xs, q):
    pos = q * (len(sorted_xs) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(sorted_xs) - 1)
    return sorted_xs[lo] + (pos - lo) * (sorted_xs[hi] - sorted_xs[lo])


def test_district_density_matches_direct_sum(spark, sample_root, events):
    from districtlens.plans import density

    days = defaultdict(list)
    for e in events:
        days[e.admin2].append(float((e.event_date - e.event_date.__class__(1970, 1, 1)).days))
    all_days = [d for xs in days.values() for d in xs]
    lo, hi = min(all_days), max(all_days)
    points = 16
    got = {(r.admin2, r.point): (r.x, r["count"])
           for r in density.district_event_density(spark, sample_root, points=points).collect()}
    expected = {}
    for district, xs in days.items():
        n = len(xs)
        if n < 2:
            continue
        xs = sorted(xs)
        mean = sum(xs) / n
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
        spread = min(sd, (_quantile(xs, 0.75) - _quantile(xs, 0.25)) / 1.34)
        spread = spread or sd or abs(xs[0]) or 1.0
        h = 0.9 * spread * n ** -0.2
        for p in range(1, points + 1):
            gx = lo + (p - 1) * (hi - lo) / (points - 1)
            value = sum(math.exp(-0.5 * ((gx - x) / h) ** 2) for x in xs) / (h * math.sqrt(2 * math.pi))
            expected[(district, p)] = (gx, value)
    assert set(got) == set(expected)
    for key, (gx, value) in expected.items():
        assert math.isclose(got[key][0], gx, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[key][1], value, rel_tol=1e-6, abs_tol=1e-9)
