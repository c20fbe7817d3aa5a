"""Critical links, name suggestions and expected events against plain Python. Names and figures are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from districtlens.config import SituationConfig
from districtlens.operators.fuzzy import nearest_names
from districtlens.operators.graph import bridges
from districtlens.plans.trends import event_nowcast
from tests.tables import write_tables


def reach(links, start):
    """All nodes that ``links`` join to ``start``."""
    found, todo = {start}, [start]
    while todo:
        node = todo.pop()
        for link in links:
            if node in link:
                todo += [other for other in link if other not in found]
                found.update(link)
    return found


def cut_off(links):
    """Each link without which its ends are apart, with the sizes of the two parts."""
    out = {}
    for link in links:
        rest = links - {link}
        a, b = link
        if b not in (part := reach(rest, a)):
            out[link] = sorted((len(part), len(reach(rest, b))))
    return out


def test_bridges_of_random_networks(spark):
    rng, links = random.Random(4), set()
    for network, (nodes, edges) in enumerate([(12, 13), (15, 14), (9, 20), (2, 1)]):
        for _ in range(edges):
            a, b = rng.sample(range(nodes), 2)
            links.add(tuple(sorted((100 * network + a, 100 * network + b))))
    links |= {(900 + i, 901 + i) for i in range(20)}
    rows = [link[::rng.choice((1, -1))] for link in links for _ in range(2)] + [(5, 5), (None, 3)]
    got = {tuple(sorted((r.node, r.parent))): sorted((r.n_below, r.n_beyond))
           for r in bridges(spark.createDataFrame(rows, "src int, dst int")).collect()}
    assert got == cut_off(links)


def edits(a, b):
    """Fewest inserted, deleted or replaced characters between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_are_those_of_a_full_comparison(spark):
    rng = random.Random(8)

    def name(size):
        return "".join(rng.choices("abcdé", k=size))

    names = [name(rng.randint(1, 22)) for _ in range(150)] + ["New (East)", "x", ""]
    values = ["new-EAST", "New West", "", "()", "y", *(name(rng.randint(1, 9)) for _ in range(60))]
    for base in names[:100]:
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "q"])
        values.append("".join(text))

    def plain(text):
        return "".join(c for c in text.lower() if c.isalnum())

    expected = set()
    for value in set(values):
        found = {other: edits(plain(value), plain(other)) for other in names}
        least = min(found.values())
        if 4 * least <= len(plain(value)):
            expected |= {("s", value, other, least) for other, count in found.items() if count == least}
    got = nearest_names(spark.createDataFrame([("s", v) for v in values], "level string, value string"),
                        spark.createDataFrame([*(("s", n) for n in names), ("t", "y")], "level string, name string"))
    assert {tuple(r) for r in got.collect()} == expected


def test_expected_events_use_only_what_was_delivered(spark):
    rng, rows = random.Random(2), []
    for i in range(6000):
        day = date(2021, 1, 1) + timedelta(days=rng.randrange(300))
        late = rng.randint(1, 14) if rng.random() < 0.95 else rng.randint(40, 150)
        delivered = datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc) + timedelta(days=late)
        rows.append(dict(data_id=i, event_date=day.isoformat(), country="Testland", timestamp=int(delivered.timestamp())))
    cfg = SituationConfig(country="Testland", iso3="AAA")
    whole = {(r.event_month, r.as_of): r for r in event_nowcast(spark, write_tables(spark, {"incidents": rows}), cfg).collect()}
    final, off = {}, defaultdict(float)
    for (month, as_of), row in sorted(whole.items()):
        final[month] = row.n_events
        assert row.n_expected >= row.n_events
    for (month, as_of), row in whole.items():
        if (month.year, month.month) == (as_of.year, as_of.month):
            off["known"] += abs(row.n_events - final[month])
            off["expected"] += abs(row.n_expected - final[month])
    assert off["expected"] <= off["known"] / 2
    # The same estimates from a feed that ends in June.
    end = datetime(2021, 7, 1, tzinfo=timezone.utc).timestamp()
    early = event_nowcast(spark, write_tables(spark, {"incidents": [r for r in rows if r["timestamp"] < end]}), cfg).collect()
    assert max(r.as_of for r in early) == date(2021, 6, 30)
    for row in early:
        assert abs(row.n_expected - whole[row.event_month, row.as_of].n_expected) < 1e-6
