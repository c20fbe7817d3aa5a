"""Exact duplicates, shards, mixing and the archive against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from districtlens.llm.exact_dedup import group_exact_copies, single_spaced
from districtlens.llm.mixing import mix_sources, source_targets
from districtlens.llm.ordering import running_total
from districtlens.llm.sharding import assign_shards, fill_shards
from districtlens.llm.warc_archive import header_field, read_payloads, read_records, write_archive


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_running_totals_follow_the_order_in_every_group(spark):
    rows = [("a", i % 50, i) for i in range(400)] + [("b", 3, 7)] * 5
    frame = spark.createDataFrame(rows, "g string, k int, v long")
    got = running_total(frame, ["g"], ["k", "v"], "v", "before").collect()
    for group in "ab":
        total = 0
        for row in sorted((r for r in got if r.g == group), key=lambda r: (r.k, r.v, r.before)):
            assert row.before == total
            total += row.v


def test_equal_texts_form_groups_and_one_row_stays(spark, documents, odd_rows):
    rows = documents.select("doc_id", single_spaced(F.col("text")).alias("text"))
    # A hash of one hex digit makes many texts collide; their bytes still keep them apart.
    for content_hash in (F.md5, lambda text: F.substring(F.md5(text), 1, 1)):
        got = group_exact_copies(rows, content_hash).collect()
        groups = defaultdict(list)
        for row in odd_rows:
            groups[spaced(row[1])].append(row[0])
        expected = Counter()
        for text, ids in groups.items():
            known = [i for i in ids if i is not None]
            sha = hashlib.sha256(text.encode()).hexdigest()
            expected.update((i, min(known, default=None), len(ids), sha) for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
        assert sum(r.kept for r in got) == len(groups)


def test_full_shards_pass_rows_on_clockwise():
    # Arcs 0 to 2 belong to shards 0, 1 and 0. Shard 0 is full after two rows, so arc 2 goes on to shard 1.
    assert fill_shards({0: 2, 2: 2}, [0, 1, 0], [2, 2]) == [(0, 0, 1, 0, 0), (2, 0, 1, 1, 0)]


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, documents, no_documents):
    rows = documents.select("doc_id", F.crc32("text").alias("crc"))
    placed = assign_shards(rows, "doc_id", ["doc_id", "crc"], shards=7, points_per_shard=8).collect()
    assert len(placed) == rows.count()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert {len(s) for s in slots.values()} <= {len(placed) // 7, len(placed) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = assign_shards(rows.repartition(5), "doc_id", ["doc_id", "crc"], shards=7, points_per_shard=8).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, placed))
    empty = no_documents.select("doc_id", F.crc32("text").alias("crc"))
    assert assign_shards(empty, "doc_id", ["doc_id", "crc"], shards=7).count() == 0


def test_targets_share_out_what_small_sources_leave(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 890)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(totals, 1.0, (5, 2, 1), 2.0).collect()}
    # 2000 words by weights 5, 2, 1, 5: a and c stop at 200 and 20, and 1780 remain for weights 2 and 5.
    assert {s: round(t, 6) for s, t in got.items()} == {
        "a": 200, "c": 20, "b": round(1780 * 2 / 7, 6), None: round(1780 * 5 / 7, 6)}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, no_documents):
    rows = spark.createDataFrame([(i, f"s{i % 4}" if i % 9 else None, i % 37, 0.5 + i % 3) for i in range(2000)],
                                 "doc_id long, source string, size long, quality double")
    got = mix_sources(rows, 1.5, (5, 2, 1)).collect()
    taken, targets = Counter(), {}
    for row in got:
        assert row.copies <= 2
        taken[row.source] += row.copies * row.size
        targets[row.source] = row.target
    assert all(abs(taken[s] - target) <= 37 for s, target in targets.items())
    again = mix_sources(rows.repartition(3), 1.5, (5, 2, 1)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}
    empty = no_documents.selectExpr("doc_id", "source", "n_chars as size", "1d as quality")
    assert mix_sources(empty, 1.5, (5, 2, 1)).count() == 0


def test_archive_gives_back_every_record(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/\r\nX: y", big), (2, "http://b", big), (3, None, "x"), (4, "http://d", "x"), (5, "u", None),
             (None, "v", big)]
    target = tempfile.mkdtemp(prefix="archive-")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), target)
    assert read_payloads(spark, target).count() == 3
    got = read_records(spark, target).withColumn("kind", header_field("WARC-Type")) \
        .withColumn("of", header_field("WARC-Refers-To")).withColumn("id", header_field("WARC-Record-ID")).collect()
    assert Counter(bytes(r.payload).decode() for r in got) == Counter(html or "" for _, _, html in pages)
    assert {(r.id, r.of) for r in got if r.kind == "revisit"} == {
        ("<urn:page:1>", "<urn:page:2>"), ("<urn:page:>", "<urn:page:2>")}
    assert all(r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n") for r in got)
    assert all(r.header.count("\r\n\r\n") == 1 for r in got)
