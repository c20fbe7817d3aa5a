"""Connected components and fewest hops against plain breadth-first search.

The graphs are made up for the tests: a chain longer than any fixed number of
rounds a loop might stop at, a cycle, a star, isolated pairs and null ends.
"""

from __future__ import annotations

from collections import deque

from districtlens.operators.graph import connected_components, fewest_hops


def _edges(length=150):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(length)]
    # The chain is listed from its far end, so the smallest name starts last.
    chain.reverse()
    cycle = [("r1", "r2"), ("r2", "r3"), ("r3", "r1")]
    star = [("hub", f"s{i}") for i in range(5)]
    pairs = [("x", "y"), ("y", "x"), ("z", "z")]
    nulls = [("n1", None), (None, "n2")]
    return chain + cycle + star + pairs + nulls


def _brute_components(edges):
    adj = {}
    for a, b in edges:
        if a is None or b is None:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = {}
    for start in adj:
        if start in out:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        label = min(seen)
        out.update({n: label for n in seen})
    return out


def _brute_hops(edges, sources):
    adj = {}
    for a, b in edges:
        if a is not None and b is not None:
            adj.setdefault(a, set()).add(b)
    dist = {s: 0 for s in sources}
    todo = deque(sources)
    while todo:
        cur = todo.popleft()
        for nxt in adj.get(cur, ()):
            if nxt not in dist:
                dist[nxt] = dist[cur] + 1
                todo.append(nxt)
    return dist


def test_components_match_search_on_a_long_chain(spark):
    edges = _edges()
    frame = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == _brute_components(edges)


def test_hops_match_search_on_a_chain(spark):
    edges = _edges(30)
    frame = spark.createDataFrame(edges, "src string, dst string")
    sources = spark.createDataFrame([("c000",), ("hub",), ("r2",)], "node string")
    got = {r.node: r.hops for r in fewest_hops(frame, sources).collect()}
    assert got == _brute_hops(edges, ["c000", "hub", "r2"])
    assert got["c030"] == 30


def test_actor_groups_match_search(spark):
    # Made-up events: a chain of allies, a pair, a lone actor and events naming only one side.
    from districtlens.config import SituationConfig
    from districtlens.plans.incidents import actor_network_components
    from tests.tables import write_tables

    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("X", "Y"), ("Y", "X"), ("Lone", None), ("D", None),
             ("Z", "Z"), (None, "Q")]
    rows = [dict(data_id=i + 1, event_date="2021-03-01", actor1=a1, actor2=a2, country="Testland", timestamp=1,
                 event_type="Battles", notes="n", source="s") for i, (a1, a2) in enumerate(pairs)]
    root = write_tables(spark, {"incidents": rows})
    got = {r.actor: (r.component, r.size, r.component_events)
           for r in actor_network_components(spark, root, SituationConfig(country="Testland")).collect()}
    groups = _brute_components([p for p in pairs if None not in p])
    for a1, a2 in pairs:
        for a in (a1, a2):
            if a is not None:
                groups.setdefault(a, a)
    expected = {}
    for actor, label in groups.items():
        members = [m for m, lab in groups.items() if lab == label]
        n_events = sum(1 for a1, a2 in pairs if (a1 if a1 is not None else a2) in members)
        expected[actor] = (label, len(members), n_events)
    assert got == expected
