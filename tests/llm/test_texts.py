"""Search, packing, licenses, languages, lines and fingerprints against plain Python over small made-up rows."""

from __future__ import annotations

import os
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from districtlens.llm.language import fit_language_model, identify_languages
from districtlens.llm.licenses import scan_licenses
from districtlens.llm.lines import jaccard, line_groups, remove_repeated_lines
from districtlens.llm.packing import ChunkIds, best_fit, pack_documents, token_pieces
from districtlens.llm.simhash import VantageTree, fingerprint, link_fingerprints, near_duplicate_groups
from districtlens.llm.topk import top_k
from tests.llm.conftest import words

TEXT_BATCHES = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")


def test_top_k_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(5)
    vectors = [(int(i), [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)]
    vectors += [(400 + i, [1, 0, 0, 0, 0, 0]) for i in range(40)] + [(500, []), (501, [0] * 6), (None, [1])]
    frame = spark.createDataFrame(vectors, "vec_id long, weights array<long>")
    got = defaultdict(list)
    for row in top_k(frame, F.col("vec_id") % 20 == 0, 7, block_rows=64, query_rows=5).collect():
        got[row.query_id].append((row["rank"], row.vec_id, row.score))
    known = [(i, v) for i, v in vectors if i is not None]
    for query, weights in (v for v in known if v[0] % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(weights, v)), i) for i, v in known if i != query)[:7]
        assert sorted(got.pop(query)) == [(n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    assert not got


def test_best_fit_keeps_every_capacity():
    rng = np.random.default_rng(2)
    sizes = np.stack([rng.integers(1, 60, 500), np.ones(500), rng.integers(1, 30, 500)], axis=1).astype(float)
    for rule in ("norm", "dot"):
        bins = best_fit(sizes[np.argsort(-sizes[:, 0])], (100, 6, 50), rule)
        loads = np.stack([np.bincount(bins, sizes[np.argsort(-sizes[:, 0])][:, d]) for d in range(3)])
        assert (loads.max(axis=1) <= (100, 6, 50)).all()


def test_packed_pieces_cover_every_document(spark, documents, odd_rows, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    lengths = Counter((row[0], len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1) for row in odd_rows)
    packed = pack_documents(documents).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length) for r in packed)
    assert pieces == Counter({(i, n, at, min(4096, total - at)): count for (i, total), count in lengths.items()
                              for n, at in enumerate(range(0, total, 4096))})
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for rows in sequences.values():
        rows.sort()
        assert [o for o, _ in rows] == [sum(n for _, n in rows[:i]) for i in range(len(rows))]
        assert sum(n for _, n in rows) <= 4096
    assert len(sequences) <= -(-sum(r.length for r in packed) // 4096) + 1
    assert token_pieces(no_documents, path, 4096, 1).count() == 0 and pack_documents(no_documents).count() == 0


def test_latin_words_go_straight_to_the_model(monkeypatch):
    together = []
    encode = ChunkIds._encode
    monkeypatch.setattr(ChunkIds, "_encode", lambda self, some: together.extend(some) or encode(self, some))
    chunks = ChunkIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    latin = [chr(a) + chr(b) for a in range(0xC0, 0x100) for b in range(0xC0, 0x100)]
    texts = ["Été naïve STRASSE ß ªº µm don't it's, Ünïcode.", " ".join(latin), "İstanbul ΣΑΣ Ÿ слово 漢字 e\u0301te\u0301 x"]
    for text, found in zip(texts, chunks.of(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == chunks.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(word.decode() for word in together) == sorted(["İstanbul", "ΣΑΣ", "Ÿ", "слово", "漢字"])


def test_licenses_are_found_between_other_lines(spark):
    texts = {
        1: "Some title\nReleased under the MIT License.\nMore text.",
        2: "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance\n"
           "with the License.",
        3: "This text speaks of the MIT License, and of no permission.",
        4: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright "
           "notice, this list\n   of conditions and the following disclaimer.\n2. Redistributions in binary form must "
           "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.",
        5: None, 6: ""}
    got = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (2, "Apache-2.0"), (4, "BSD-2-Clause")}
    assert len(got) == 3
    assert [texts[1][r.start:r.end] for r in got if r.doc_id == 1] == ["Released under the MIT License"]


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
BSD_3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_standard_license_texts_are_found_whole(spark):
    texts = {"Apache-2.0": APACHE_HEADER, "BSD-3-Clause": BSD_3, "MIT": MIT, "ISC": ISC, "GPL-3.0-or-later": GPL}
    got = scan_licenses(spark.createDataFrame([(k, f"İ é\n{v}\nMore.") for k, v in texts.items()],
                                              "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((k, k) for k in texts)
    for row in got:
        whole = texts[row.license].removeprefix("Copyright 2020 The Authors\n\n").removesuffix(".")
        assert f"İ é\n{texts[row.license]}\nMore."[row.start:row.end] == whole


def test_notices_in_comments_are_found_over_their_lines(spark):
    texts = {"BSD-3-Clause": BSD_3, "MIT": MIT, "ISC": ISC, "GPL-3.0-or-later": GPL, "Apache-2.0": APACHE_HEADER}
    marks = ["# ", " * ", "// ", "-- ", ";; ", "dnl ", "REM "]
    rows = [(f"{name} {mark}", "".join(f"{mark}{line}\n" for line in text.split("\n")) + "x = 1")
            for name, text in texts.items() for mark in marks]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((i, i.split(" ")[0]) for i, _ in rows)


def test_named_licenses_are_found_but_not_denied_ones(spark):
    # Made-up notices, each with the licenses that it states.
    notices = [
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport x", ["Apache-2.0", "MIT"]),
        ("This project is MIT licensed", ["MIT"]),
        ("license: MIT\nname: x", ["MIT"]),
        ("## License\n\nMIT", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("Licensed under GPLv2", ["GPL-2.0-only"]),
        ("Released under the GNU GPL v2 or later.", ["GPL-2.0-or-later"]),
        (GPL.replace("program", "library").replace("General", "Lesser General"), ["LGPL-3.0-or-later"]),
        (GPL.replace("version 3", "version 2"), ["GPL-2.0-or-later"]),
        ("Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
        ("Released under the zlib licence", ["Zlib"]),
        ("This work is licensed under CC0 1.0 Universal.", ["CC0-1.0"]),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
         ["EPL-2.0"]),
        ("Text is available under the CC BY-SA 3.0 license.", ["CC-BY-SA-3.0"]),
        ("It was never released under the MIT license.", []),
        ("This code was never\nreleased under the MIT license.", []),
        ("This is not currently licensed under the Apache License 2.0.", []),
        ("We like the MIT license.", [])]
    frame = spark.createDataFrame(list(enumerate(text for text, _ in notices)), "doc_id long, text string")
    got = defaultdict(list)
    for row in scan_licenses(frame).collect():
        got[row.doc_id].append(row.license)
    assert [sorted(got[i]) for i in range(len(notices))] == [licenses for _, licenses in notices]


def test_languages_are_told_apart_on_unseen_texts(spark, no_documents):
    # Made-up languages: each has letters of its own next to shared ones.
    letters = {"en": "abcdefgh", "de": "abcdefxyz", "fr": "ghijklmn", "es": "ghijklopq", "xx": "rstuvw"}
    rows = [(i * 10 + n, words(i * 10 + n, 25, alphabet), lang) for i in range(40)
            for n, (lang, alphabet) in enumerate(letters.items())]
    model = fit_language_model(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    held_out = [*rows[150:], (900, None, None), (901, "12 !", "en")]
    frame = spark.createDataFrame([(*row, "kept", "replaced") for row in held_out],
                                  "doc_id long, text string, lang string, found string, Score string")
    got = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[150:]) >= 0.95 * len(rows[150:])
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert all(0 <= r.score <= 1 and r.found == "kept" for r in got.values())
    nothing = fit_language_model(no_documents.select("doc_id", "text", "lang"))
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}


def test_training_takes_whole_texts_in_small_batches(spark, no_documents):
    for setting in TEXT_BATCHES:
        spark.conf.unset(setting)
    fit_language_model(no_documents.select("doc_id", "text", "lang"))
    assert all(int(spark.conf.get(setting)) <= 500 for setting in TEXT_BATCHES)


def test_line_removal_reads_whole_texts_in_small_batches(spark, no_documents):
    for setting in TEXT_BATCHES:
        spark.conf.unset(setting)
    remove_repeated_lines(no_documents)
    assert all(int(spark.conf.get(setting)) <= 500 for setting in TEXT_BATCHES)


def test_later_lines_go_where_an_earlier_one_is_similar(spark, documents, odd_rows, no_documents):
    base = words(77, 80).split()
    changed = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(0, 80, 2)]
    # A group of near copies of one line, among exact ones.
    rows = [(1000 + i, f"{line}\nA b.\n{' '.join(base)}", "en", "s", 1, "x", "y") for i, line in enumerate(changed)]
    rows += [row for row in odd_rows if row[0] is not None]
    seen, expected = [], Counter()
    texts = {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[1] is not None}):
        kept = []
        for line in text.split("\n"):
            plain = b" ".join(line.encode().lower().split())
            if not plain or all(plain != other and jaccard(plain, other) < 0.8 for other in seen):
                kept.append(line)
            if plain:
                seen.append(plain)
        texts[doc_id] = "\n".join(kept)
    for row in rows:
        expected[(row[0], texts.get(row[0]) if row[1] is not None else None)] += 1
    frame = spark.createDataFrame(rows, documents.schema)
    assert Counter((r.doc_id, r.text) for r in remove_repeated_lines(frame).collect()) == expected
    assert remove_repeated_lines(no_documents).count() == 0


def test_lines_go_from_their_own_row_only(spark):
    # Rows without an id and different texts under one id; the repeated line stands at the same number in all.
    again, own = words(900, 12), [words(901 + i, 12) for i in range(12)]
    rows = [(None if i < 6 else 7, f"{own[i]}\n{again if i % 3 else words(950 + i, 12)}") for i in range(12)]
    got = remove_repeated_lines(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).collect()
    assert len(got) == 13
    left = Counter(line for r in got for line in r.text.split("\n") if line)
    assert left == Counter({line for _, text in rows for line in text.split("\n")})
    assert sum(r.removed_lines for r in got) == 7 + 2


def test_tree_links_all_close_fingerprints(spark):
    rng = np.random.default_rng(9)
    values = rng.integers(0, 1 << 63, 300, dtype="uint64")
    close = [v ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for v, a, b in
             zip(values[:150], rng.integers(0, 64, 150), rng.integers(0, 64, 150))]
    values = np.unique(np.concatenate([values, close, np.zeros(1, "uint64")]))
    frame = spark.createDataFrame([(int(v),) for v in values.view("int64")], "fingerprint long")
    pairs = {(i, j) for i in range(len(values)) for j in
             (np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= 2) + i + 1)}

    def components(links):
        names = list(range(len(values)))
        for a, b in links:
            names = [names[a] if n == names[b] else n for n in names]
        return {frozenset(i for i, n in enumerate(names) if n == name) for name in set(names)}

    place = {int(v): i for i, v in enumerate(values.view("int64"))}
    for leaf_rows in (20_000, 40):
        links = [(place[r.src], place[r.dst]) for r in link_fingerprints(frame, 2, leaf_rows).collect()]
        assert components(links) == components(pairs)
    for levels in range(1, 9):
        tree = VantageTree(int(values[5]), levels, 2)
        rows, leaves = tree.visits(values)
        visited, home = set(zip(rows.tolist(), leaves.tolist())), tree.leaves(tree.paths(values))
        assert all((i, home[j]) in visited or (j, home[i]) in visited for i, j in pairs)


def test_near_duplicates_share_the_smallest_id(spark, documents, odd_rows, no_documents):
    marks = [fingerprint(row[1], 3) for row in odd_rows]
    group = [row[0] for row in odd_rows]
    for _ in odd_rows:
        group = [min((g for g, m in zip(group, marks) if g is not None and (m ^ mark).bit_count() <= 2), default=None)
                 for mark in marks]
    got = near_duplicate_groups(documents, 3, 2).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((row[0], g) for row, g in zip(odd_rows, group))
    assert near_duplicate_groups(no_documents, 3, 2).count() == 0


def test_a_text_of_many_lines_is_split_once(spark):
    lines = [f"line{i}" for i in range(40_000)]
    start = time.monotonic()
    got = remove_repeated_lines(spark.createDataFrame(
        [(1, "\n".join([*lines, lines[7], "", lines[9]]))], "doc_id long, text string")).collect()
    assert [(r.text, r.removed_lines) for r in got] == [("\n".join([*lines, ""]), 2)]
    assert time.monotonic() - start < 60  # splitting again for each line takes minutes


def test_short_lines_alone_are_compared(spark):
    # Fewer words in all than a shingle has.
    for text, left in (("two words", "two words"), ("a b\n A  b", "a b"), (" \n\tone\n\nONE ", " \n\tone\n")):
        got = remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert [(r.text, r.removed_lines) for r in got] == [(left, int(text != left))]


def test_lines_of_long_texts_keep_their_numbers():
    texts = ["\n".join(f"{'  ' * (i % 3)}Line\t {i} " if i % 5 else " " for i in range(60_000)), None, "last"]
    got = [found for rows, numbers, lines in line_groups(pa.array(texts)) for found in zip(rows, numbers, lines)]
    assert got == [(0, i, f"line {i}".encode()) for i in range(60_000) if i % 5] + [(2, 0, b"last")]
