"""The stages over odd made-up documents: each keeps the columns, and its decisions take effect."""

from __future__ import annotations

import pytest

import corpus_pipeline
from districtlens.session import materialize
from tests.llm.conftest import words


@pytest.mark.parametrize("empty", [False, True])
def test_stages_follow_one_another(spark, documents, no_documents, empty, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = no_documents if empty else documents, []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        kept.append(docs)
        assert stage is corpus_pipeline.pack_sequences or docs.columns == columns
    identified, lines, single, mixed, packed = kept
    if empty:
        assert packed.count() == 0
        return
    ids = {r.doc_id for r in identified.collect()}
    assert not ids & {100, 101, 102, 110} and {0, 103, 104, 105, None} <= ids
    assert lines.count() == identified.count()
    # Copies and near copies of 105 are gone, and so are the repeated rows of 3.
    left = [r.doc_id for r in single.collect()]
    assert left.count(3) == 1 and 105 in left and 108 not in left and 104 in left
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in packed.collect()} <= set(left)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    nameless, mixed, unrelated = words(1, 200), words(2, 200), [words(3 + i, 200) for i in range(3)]
    rows = [(None, nameless)] * 5 + [(None, mixed), (8, mixed), (9, mixed), (None, words(9, 200))]
    rows += [(7, text) for text in unrelated] + [(7, unrelated[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    expected = [(None, nameless), (8, mixed), (None, words(9, 200)), *((7, text) for text in unrelated)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
