"""Top-k per group against sorting each group in Python, with a hot group, ties and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from districtlens.operators.ranking import top_per_group


def _rows():
    rng = random.Random(7)
    rows = []
    # One group holds most rows; counts repeat so the tie-break on the word decides.
    for i in range(3000):
        rows.append(("hot", f"w{i:04d}", rng.randint(0, 9)))
    for g in ("a", "b", None):
        for i in range(15):
            rows.append((g, f"w{i:04d}", rng.randint(0, 3)))
    rows.append(("tiny", "only", 1))
    return rows


def _brute(rows, k):
    out = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        out += [(g, i + 1, w, n) for i, (_, w, n) in enumerate(members)]
    return sorted(out, key=lambda t: ("" if t[0] is None else t[0], t[1]))


def test_top_per_group_matches_sorting(spark):
    rows = _rows()
    frame = spark.createDataFrame(rows, "g string, word string, n int")
    got = top_per_group(frame, ["g"], [F.col("n").desc(), F.col("word").asc()], 20)
    got = sorted((tuple(r) for r in got.select("g", "rank", "word", "n").collect()),
                 key=lambda t: ("" if t[0] is None else t[0], t[1]))
    assert got == _brute(rows, 20)


def test_top_without_groups(spark):
    rows = [(f"d{i}", i % 7) for i in range(100)]
    frame = spark.createDataFrame(rows, "d string, n int")
    got = [tuple(r) for r in top_per_group(frame, [], [F.col("n").desc(), F.col("d").asc()], 10)
           .orderBy("rank").select("rank", "d", "n").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:10]
    assert got == [(i + 1, d, n) for i, (d, n) in enumerate(want)]


def test_rank_by_matches_global_rank_with_ties(spark):
    from districtlens.operators.ranking import rank_by

    rng = random.Random(3)
    # Heavy ties, negative values and nulls.
    rows = [(i, float(rng.choice([5, 5, 5, 1, -2, 7.5, 100, 0])) if i % 9 else None) for i in range(500)]
    frame = spark.createDataFrame(rows, "id int, v double")
    values = [v for _, v in rows if v is not None]
    for slices in (1, 4, 64):
        for descending in (True, False):
            got = {r.id: r["rank"] for r in rank_by(frame, "v", "rank", descending, slices).collect()}
            for i, v in rows:
                if v is None:
                    assert got[i] is None
                else:
                    better = sum(1 for u in values if (u > v if descending else u < v))
                    assert got[i] == better + 1
            assert len(got) == len(rows)
