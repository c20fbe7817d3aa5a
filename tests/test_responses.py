"""Change points, response times and missing reports against plain Python. All rows and names are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np

from districtlens.config import SituationConfig
from districtlens.operators.similar import first_items, similar_links
from districtlens.plans.models import near_duplicate_incidents, reports_missing_from_feed
from districtlens.plans.trends import displacement_response_time, event_change_points, level_stretches
from districtlens.session import materialize
from tests.tables import square, write_tables

CFG = SituationConfig(country="Testland", iso3="AAA")


def test_cuts_are_the_best_of_all_ways_to_cut():
    rng = random.Random(3)
    for _ in range(40):
        counts = [rng.choice((0, 0, 1, 2, 9)) for _ in range(rng.randint(1, 8))]
        price = rng.choice((0.5, 2.0, 3 * math.log(8)))
        ways = []
        for size in range(len(counts)):
            for cuts in combinations(range(1, len(counts)), size):
                edges = [0, *cuts, len(counts)]
                sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
                score = sum(-2 * s * math.log(s / n) for s, n in sums if s) + price * size
                ways.append((round(score, 6), size, cuts))
        assert level_stretches(np.array(counts), price) == [0, *min(ways)[2]], counts


def test_stretches_cover_all_whole_weeks(spark):
    # From a Wednesday to a Tuesday: 18 whole weeks, with a jump after 9 of them in one of two districts.
    start = date(2021, 3, 3)
    days = [(start, "A"), (start + timedelta(days=132), "B")]
    days += [(date(2021, 3, 8) + timedelta(weeks=w, days=d % 7), "A") for w in range(18) for d in range(2 if w < 9 else 12)]
    root = write_tables(spark, {"incidents": [dict(data_id=i, event_date=day.isoformat(), admin2=place, country="Testland", timestamp=i)
                                              for i, (day, place) in enumerate(days)]})
    got = sorted(tuple(r) for r in event_change_points(spark, root, CFG).collect())
    assert got == [("A", date(2021, 3, 8), date(2021, 5, 3), 18, 2.0, None), ("A", date(2021, 5, 10), date(2021, 7, 5), 108, 12.0, 10.0)]


def test_next_delivery_after_each_update(spark):
    rng = random.Random(6)
    districts = [dict(adm2_pcode=f"P{i}", iso3="AAA", adm1_name="S", adm2_name=f"D{i}", geometry=square(i, 0)) for i in range(3)]
    updates = [dict(update_id=i, update_adm_1="S, S", update_adm_2=rng.choice(["D0", "D1", "D2", "D3", None]),
                    update_date=datetime(2021, 5, rng.randint(1, 28), 9), update_category=rng.choice(["Displacement", "Access"]))
               for i in range(40)]
    routes = [dict(route_id=i, sc_destination=rng.choice(["D0", "D1", None]), sc_quantity_mt=rng.choice([None, 2.0, 3.5]),
                   sc_status=rng.choice(["Delivered", "In transit", "Cancelled"]), sc_dispatch_date=datetime(2021, 5, rng.randint(1, 25), 20))
              for i in range(25)]
    root = write_tables(spark, dict(districts=districts, field_updates=updates, supply_routes=routes))
    expected = set()
    for u in updates:
        for place in [u["update_adm_2"]] if u["update_adm_2"] else ["D0", "D1", "D2"]:
            day = u["update_date"].date()
            later = [(r["sc_dispatch_date"].date(), r["sc_quantity_mt"]) for r in routes if r["sc_destination"] == place
                     and r["sc_status"] != "Cancelled" and r["sc_dispatch_date"].date() >= day]
            first = min((d for d, _ in later), default=None)
            known = [q for d, q in later if d == first and q is not None]
            if u["update_category"] == "Displacement":
                expected.add((u["update_id"], place, day, first, first and (first - day).days, sum(d == first for d, _ in later),
                              sum(known) if known else None))
    got = [tuple(r) for r in displacement_response_time(spark, root, CFG).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_links_join_what_all_pairs_would(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(30)]
    sets = {i: sorted({*rng.sample(base, 26), f"x{i % 5}"}) for i in range(60)}
    lists = [(rng.randrange(3), i) for i in range(60)]
    links = similar_links(spark.createDataFrame(lists, "list int, node long"),
                          spark.createDataFrame(list(sets.items()), "node long, items array<string>"), 80, block_rows=7).collect()

    def groups(pairs):
        name = {i: i for i in sets}
        for a, b in pairs:
            name = {i: name[a] if n == name[b] else n for i, n in name.items()}
        return {frozenset(i for i in sets if name[i] == n) for n in name.values()}

    every = [(a, b) for (la, a), (lb, b) in combinations(lists, 2)
             if la == lb and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a], *sets[b]})]
    assert groups((r.src, r.dst) for r in links) == groups(every)


def test_short_and_long_lists_of_first_items_join_what_all_pairs_would(spark):
    rng = random.Random(4)
    words = [f"w{i:02}" for i in range(24)]
    sets = {i: sorted(rng.sample(words[:rng.choice((6, 12, 24))], rng.randint(1, 6))) for i in range(60)}
    for i in range(60, 140):  # near copies, in chains
        sets[i] = sorted({*sets[rng.randrange(i)], rng.choice(words)})
    rows = spark.createDataFrame(list(sets.items()), "node long, items array<string>")
    lists = first_items(rows, "items", 80).withColumnRenamed("item", "list")

    def groups(pairs):
        name = {i: i for i in sets}
        for a, b in pairs:
            name = {i: name[a] if n == name[b] else n for i, n in name.items()}
        return {frozenset(i for i in sets if name[i] == n) for n in name.values()}

    every = groups((a, b) for a, b in combinations(sets, 2)
                   if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a], *sets[b]}))
    for short_rows in (0, 8, 1000):
        links = similar_links(lists, rows, 80, block_rows=7, short_rows=short_rows).collect()
        assert groups((r.src, r.dst) for r in links) == every, short_rows


def test_items_of_unlike_sets_are_not_read(spark, monkeypatch):
    # All sets share one of their first items, but only the last two can share 80%.
    sets = [(i, ["a", *(f"{i}-{n}" for n in range(9))]) for i in range(6)] + [(6, list("abcdefghij")), (7, list("abcdefghik"))]
    rows = spark.createDataFrame(sets, "node long, items array<string>")
    written = {}

    def keep(frame, name="stage", spread=True):
        written[name] = frame.cache()
        return written[name]

    monkeypatch.setattr("districtlens.operators.similar.materialize", keep)
    links = similar_links(first_items(rows, "items", 80).withColumnRenamed("item", "list"), rows, 80).collect()
    assert [(r.src, r.dst) for r in links] == [(7, 6)]
    assert written["set-pairs"].count() == 1


def test_reports_with_repeated_ids_or_without_words_place_or_day(spark):
    day = date(2021, 5, 3)
    texts = {1: "a b c d e", 2: "a b c d e f", 3: None, 4: "", 5: "12 !", 6: "a b c d e", 7: "a b c d e", 8: "g h"}
    reports = [dict(report_id=i, received_at=datetime(2021, 5, 9), outlet="o", event_date=None if i == 6 else day,
                    admin2=None if i == 7 else "East", report_text=text, actor1="x", actor2=None) for i, text in texts.items()]
    root = write_tables(spark, dict(partner_reports=[*reports, reports[0], reports[7]], incidents=[]))
    got = sorted(tuple(r) for r in near_duplicate_incidents(spark, root).collect())
    assert got == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (8, 8, 2), (8, 8, 2)]
    missing = sorted((r.group_id, r.n_reports) for r in reports_missing_from_feed(spark, root, CFG).collect())
    assert missing == [(1, 3), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1), (8, 2)]


def test_words_are_taken_from_a_text_once(spark, monkeypatch):
    reports = [dict(report_id=i, received_at=datetime(2021, 5, 9), outlet="o", event_date=date(2021, 5, 3), admin2="East",
                    report_text=text, actor1="x", actor2=None) for i, text in enumerate(["b a ccc", "ccc A b", "12", "", None])]
    plans = {}

    def keep(frame, name="stage", spread=True):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return materialize(frame, name, spread)

    monkeypatch.setattr("districtlens.plans.models.materialize", keep)
    root = write_tables(spark, {"partner_reports": reports})
    assert sorted(map(tuple, near_duplicate_incidents(spark, root).collect())) == [(0, 0, 2), (1, 0, 2)]
    assert plans["words-by-report"].count("regexp_extract_all") == 1


def test_a_crowd_makes_few_links(spark):
    # Any two of these 200 sets are similar, which would make 19,900 pairs.
    sets = [(i, [*(f"w{n}" for n in range(40)), f"x{i}"]) for i in range(200)]
    links = similar_links(spark.createDataFrame([(1, i) for i, _ in sets], "list int, node long"),
                          spark.createDataFrame(sets, "node long, items array<string>"), 80)
    assert links.count() == 199


def test_place_and_words_are_not_mixed_up_and_missing_reports_are_listed(spark):
    day, other = date(2021, 5, 3), date(2021, 5, 4)
    texts = [("East bay", "cat"), ("East bay", "Cat!"), ("East", "bay cat"), ("East", "cat bay"), (None, "cat"), ("East", "alone here")]
    reports = [dict(report_id=i, received_at=datetime(2021, 5, 9 - i), outlet=f"o{i % 2}", event_date=day, admin2=place, report_text=text,
                    actor1="x" if i in (1, 5) else "y", actor2=None) for i, (place, text) in enumerate(texts)]
    events = [dict(data_id=1, event_date=other.isoformat(), admin2="East bay", actor1="z", actor2="x", country="Testland", timestamp=1),
              dict(data_id=2, event_date="2021-05-05", admin2="East", actor1="x", country="Testland", timestamp=1)]
    root = write_tables(spark, dict(partner_reports=reports, incidents=events))
    got = {r.report_id: (r.group_id, r.group_size) for r in near_duplicate_incidents(spark, root).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (2, 2), 3: (2, 2)}
    missing = sorted(tuple(r) for r in reports_missing_from_feed(spark, root, CFG).collect())
    assert missing == [(2, day, "East", 2, 2, datetime(2021, 5, 6)), (4, day, None, 1, 1, datetime(2021, 5, 5)),
                       (5, day, "East", 1, 1, datetime(2021, 5, 4))]
