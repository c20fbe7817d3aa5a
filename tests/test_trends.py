"""Monthly and weekly trends against plain Python. All rows and names are made up for the tests."""

from __future__ import annotations

import calendar
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from districtlens.config import SituationConfig
from districtlens.plans.trends import (
    access_updates_vs_deliveries, displacement_trend, district_month_panel, reporting_triangle,
)
from tests.tables import square, write_tables

CFG = SituationConfig(country="Testland", iso3="AAA")
DISTRICTS = [dict(adm2_pcode=name, iso3="AAA", adm1_name=state, adm2_name=name, geometry=square(i, 0))
             for i, (state, name) in enumerate([("Alpha", "A1"), ("Alpha", "A2"), ("Beta", "B1")])]


def months_between(first: date, last: date) -> list[date]:
    """The first day of each month from ``first`` to ``last``."""
    return [date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def known_by(versions: list[tuple], month: date) -> list[tuple]:
    """The newest ``(key, time, ...)`` of each key among those not later than ``month``."""
    newest = {}
    for version in sorted(versions, key=lambda v: v[1]):
        if (version[1][0].year, version[1][0].month) <= (month.year, month.month):
            newest[version[0]] = version
    return list(newest.values())


def test_events_as_known_at_each_month_s_end(spark):
    rng, versions = random.Random(1), []
    for i in range(120):
        day = date(2021, rng.randint(1, 5), rng.randint(1, 28))
        for _ in range(rng.choice((1, 1, 2, 3))):  # a revision may also move the event to another month
            delivered = datetime(2021, day.month, 1, tzinfo=timezone.utc) + timedelta(days=rng.randint(30, 150), seconds=len(versions))
            versions.append((i, (delivered,), day.replace(day=1), rng.choice((None, None, 0, 3))))
            day = day if rng.random() < 0.8 else date(2021, rng.randint(1, 5), 3)
    root = write_tables(spark, {"incidents": [
        dict(data_id=i, event_date=month.isoformat(), fatalities=toll, country="Testland", timestamp=int(at.timestamp()))
        for i, (at,), month, toll in versions]})
    times, expected = [at for _, (at,), *_ in versions], {}
    for month in months_between(min(times), max(times)):
        groups = defaultdict(list)
        for *_, event_month, toll in known_by(versions, month):
            groups[event_month].append(toll)
        as_of = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        for event_month, tolls in groups.items():
            some = [toll for toll in tolls if toll is not None]
            expected[event_month, as_of] = len(tolls), sum(some) if some else None
    last = max(as_of for _, as_of in expected)
    got = reporting_triangle(spark, root, CFG).collect()
    assert {(r.event_month, r.as_of): (r.n_events, r.fatalities) for r in got} == expected and len(got) == len(expected)
    assert all(abs(r.completeness - r.n_events / expected[r.event_month, last][0]) < 1e-9 for r in got)


def test_sites_count_until_they_are_counted_again(spark):
    rng = random.Random(2)
    rows = [(i % 9, (datetime(2021, rng.choice((1, 2, 5, 6, 8)), rng.randint(1, 28)), i), f"S{i % 9 % 2}", rng.choice((None, 0, 20, 35)))
            for i in range(40)]
    root = write_tables(spark, {"displacement_sites": [
        dict(assessment_id=i, site_id=site, assessed_on=at, displaced_adm1=state, idp_count=people) for site, (at, i), state, people in rows]})
    expected, before = [], {}
    for month in months_between(min(r[1][0] for r in rows), max(r[1][0] for r in rows)):
        groups = defaultdict(list)
        for *_, state, people in known_by([r for r in rows if r[3] is not None], month):
            groups[state].append(people)
        for state, people in groups.items():
            expected.append((state, month, sum(n > 0 for n in people), sum(people), sum(people) - before[state] if state in before else None))
            before[state] = sum(people)
    assert sorted(map(tuple, displacement_trend(spark, root, CFG).collect())) == sorted(expected)


def test_constraints_stand_beside_the_week_s_deliveries(spark):
    rng = random.Random(3)
    updates = [dict(update_id=i, update_adm_1="Alpha", update_adm_2=rng.choice(["A1", "A2", "B1"]), update_date=datetime(2021, 5, rng.randint(1, 31), 9),
                    update_category=rng.choice(["Access", "Security", "Other"])) for i in range(30)]
    routes = [dict(route_id=i, sc_destination=rng.choice(["A1", "A2", None]), sc_dispatch_date=datetime(2021, 5, rng.randint(1, 31), 20),
                   sc_status=rng.choice(["Delivered", "In transit", "Cancelled", "Planned"])) for i in range(25)]
    root = write_tables(spark, dict(districts=DISTRICTS, field_updates=updates, supply_routes=routes))

    def monday(at: datetime) -> date:
        return at.date() - timedelta(days=at.weekday())

    counts = defaultdict(lambda: [0] * 6)
    for route in routes:
        if route["sc_destination"] and route["sc_status"] != "Planned":
            at = 3 + ["Delivered", "In transit", "Cancelled"].index(route["sc_status"])
            counts[route["sc_destination"], monday(route["sc_dispatch_date"])][at] += 1
    supplied, reported = {place for place, _ in counts}, defaultdict(int)
    for update in updates:
        if update["update_adm_2"] in supplied and update["update_category"] != "Other":
            key = update["update_adm_2"], monday(update["update_date"])
            counts[key][["Access", "Security"].index(update["update_category"])] += 1
            reported[key] += 1
    for (place, week), row in counts.items():
        row[2] = reported.get((place, week - timedelta(days=7)), 0)
    got = access_updates_vs_deliveries(spark, root, CFG).collect()
    assert sorted(map(tuple, got)) == sorted((*key, *row) for key, row in counts.items())


def test_panel_has_each_figure_once(spark):
    events = [("2021-02-01", "A1", 2), ("2021-02-03", "A1", None), ("2021-03-05", "B1", 5), ("2021-03-06", "Nowhere", 1), ("2021-03-07", None, None)]
    routes = [("B1", 7.5, "Delivered", 2), ("B1", 9.0, "Cancelled", 2), ("Nowhere", 1.0, "Delivered", 3)]
    root = write_tables(spark, dict(
        districts=DISTRICTS,
        incidents=[dict(data_id=i, event_date=day, admin2=place, fatalities=toll, country="Testland", timestamp=i)
                   for i, (day, place, toll) in enumerate(events)],
        assistance=[dict(entry_id=1, ben_location_label="b", ben_admin_1="Alpha", ben_month=datetime(2021, 2, 1), ben_month_str="February",
                         ben_planned=100.0, ben_actual="40", ben_partner="p")],
        field_updates=[dict(update_id=1, update_adm_1="Alpha", update_date=datetime(2021, 3, 2), update_title="t", update_text="u")],
        displacement=[dict(displaced_adm1="Beta", idp_total=500, as_of=datetime(2021, 2, 1))],
        supply_routes=[dict(route_id=i, sc_destination=place, sc_quantity_mt=tons, sc_status=status, sc_dispatch_date=datetime(2021, month, 9))
                       for i, (place, tons, status, month) in enumerate(routes)]))
    expected = {(place, month): [0, None, None, None, 0, None, 500 if place == "B1" else None]
                for place in ("A1", "A2", "B1", None) for month in (1, 2, 3)}
    expected["A1", 2][:4] = 2, 2, 100.0, 40.0
    expected["A2", 2][2:4] = 100.0, 40.0
    expected["A1", 3][4] = expected["A2", 3][4] = 1
    expected["B1", 2][5], expected["B1", 3][:2] = 7.5, (1, 5)
    expected[None, 3][:2], expected[None, 3][5] = (2, 1), 1.0
    got = district_month_panel(spark, root, CFG).collect()
    assert len(got) == 12 and {(r.admin2, r.month.month): list(r)[2:] for r in got} == expected
