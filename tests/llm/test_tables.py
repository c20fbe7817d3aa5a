"""Whole tables through each job, compared with plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from districtlens.llm.language import document_languages
from districtlens.llm.mixing import mixed_documents
from districtlens.llm.packing import packed_documents
from districtlens.llm.sharding import sharded_documents
from districtlens.llm.simhash import near_duplicate_documents
from districtlens.llm.topk import nearest_embeddings
from districtlens.llm.warc_archive import archived_pages
from tests.llm.conftest import words

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("tables"))
    documents.write.parquet(f"{target}/documents.parquet")
    documents.sparkSession.createDataFrame(
        [(1, 1, 0), (1, 0, 0), (2, None, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{target}/labels.parquet")
    return target


def test_embeddings_are_scored_as_whole_numbers(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=4).astype("float32").tolist()) for i in range(45)]
    odd = [(60, None), (61, [None, 1.0, 1.0, 1.0]), (80, [math.nan] * 4), (81, [math.inf, 0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole, expected = {i: [math.floor(64 * x) for x in vector] for i, vector in vectors}, []
    for query in (0, 20, 40):
        scored = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:20], 1)]
    got = nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == expected


def test_documents_fill_forty_shards_evenly(spark, folder, odd_rows):
    got = sharded_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (row[0], len((row[1] or "").encode()) + 16, None if row[1] is None else zlib.crc32(row[1].encode())) for row in odd_rows)
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(40)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())
    assert {(r.law, r.grown_shard) for r in got} == {("rows", None)}


def test_packed_pieces_hold_the_tokenizer_s_ids(spark, folder, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at:at + 4096], "<u4")
            expected[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    got = packed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected


def plain_targets(sizes: dict) -> dict:
    """Shares of one and a half times all sizes by weights 5, 2 and 1; what is above twice a source's size goes to the others."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [name for name in names if name not in targets]
        shares = {name: left * weights[name] / sum(weights[other] for other in rest) for name in rest}
        full = {name: 2 * sizes[name] for name in rest if shares[name] > 2 * sizes[name]}
        if not full:
            return targets | shares
        targets |= full
        left -= sum(full.values())


def test_mix_takes_near_its_targets_from_whole_documents(spark, folder, odd_rows):
    count = [len(re.sub(SPACE, " ", row[1] or "").split(" ")) - sum(
        not part for part in re.split(SPACE, row[1] or "")) for row in odd_rows]
    sizes, longest = Counter(), Counter()
    for row, size in zip(odd_rows, count):
        sizes[row[3]] += size
        longest[row[3]] = max(longest[row[3]], size)
    targets, taken = plain_targets(sizes), Counter()
    got = mixed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.source_size) for r in got) == Counter(
        (row[0], size, sizes[row[3]]) for row, size in zip(odd_rows, count))
    for row in got:
        assert math.isclose(row.target, targets[row.source]) and row.taken in (0, row.size, 2 * row.size)
        taken[row.source] += row.taken
    assert all(abs(taken[name] - target) <= longest[name] / 2 for name, target in targets.items())


def test_equal_payloads_are_revisits_from_a_thousand_bytes_on(spark, tmp_path):
    long, limit, short = "<p>é</p>" * 200, "x" * 1000, "y" * 999
    pages = {1: long, 2: limit, 3: long, 4: short, 5: None, 6: limit, 7: short, 8: "", 9: long, 10: "é" * 600}
    spark.createDataFrame([(i, f"http://made.up/{i}", html) for i, html in pages.items()],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    responses = {1: 9, 3: 9, 2: 6}
    expected = []
    for i, html in pages.items():
        payload = (html or "").encode()
        expected.append((i, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if i in responses else "response", responses.get(i)))
    got = archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == expected


def plain_fingerprint(text: str | None) -> int:
    """A bit is set where more than half the hashes of all three-word shingles have it."""
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    found = [word for word in re.split(SPACE, lower) if word]
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_fingerprints_within_two_bits_share_a_component(spark, folder, odd_rows):
    marks = [plain_fingerprint(row[1]) for row in odd_rows]
    near = [[j for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 2] for mark in marks]
    groups = [math.inf if row[0] is None else row[0] for row in odd_rows]
    while (lower := [min(groups[j] for j in some) for some in near]) != groups:
        groups = lower
    expected = Counter((row[0], f"{mark:016x}", None if group == math.inf else group)
                       for row, mark, group in zip(odd_rows, marks, groups))
    got = near_duplicate_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected


def test_held_out_documents_teach_nothing(spark, tmp_path):
    # Two made-up languages; the held-out fifth carries a third label, which must never be learned.
    letters, rows = {"en": "abcdefgh", "fr": "ghijklmn"}, []
    for i in range(150):
        lang = ("en", "fr")[i % 2]
        rows.append((i, words(i, 25, letters[lang]), "zz" if zlib.crc32(str(i).encode()) % 5 == 0 else lang))
    rows += [(None, words(999, 25, letters["en"]), "en"), (1000, " 12 ", "en"), (1001, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        if row.doc_id is None or row.doc_id < 1000:
            assert row.lang_pred == ("en", "fr")[(row.doc_id or 0) % 2] and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)
