"""The filter audit against SQL that applies the filters one by one, over small made-up rows."""

from __future__ import annotations

import duckdb

from districtlens.llm.filter_audit import FILTER_INTERACTIONS_SQL, audit_filters, judged_documents, potentials
from tests.llm.conftest import words


def test_audit_equals_filters_applied_one_by_one(spark, documents, no_documents, tmp_path):
    varied = [(1000 + i, words(i % 23, 20 + 7 * (i % 9)) + ("", " A#", " SHOUTING " * 20, " same" * 60)[i % 4], f"s{i % 2}")
              for i in range(80)]
    docs = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(
        spark.createDataFrame(varied, "doc_id long, text string, source string"), allowMissingColumns=True)
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(900, 1070)] + [(1, None, 1), (2, 1, None)],
                                   "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    for name, frame in (("documents", docs), ("labels", labels)):
        con.register(name, frame.toArrow())
    expected = con.execute(FILTER_INTERACTIONS_SQL).fetchall()
    got = audit_filters(judged_documents(docs, labels), "ABCDE").collect()
    assert len(got) == 4 * 600 and sorted(map(tuple, got)) == sorted(expected)
    assert audit_filters(judged_documents(no_documents, labels), "ABCDE").count() == 0


def test_rows_without_id_and_repeated_labels(spark):
    docs = spark.createDataFrame([(None, "a", None), (3, "a", None), (3, "b", None), (None, "c", None)],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(3, 0, 0), (3, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = sorted((r.part, r.failed & 16, bool(r.good), bool(r.toxic)) for r in judged_documents(docs, labels).collect())
    assert got == [("", 0, False, False), ("", 0, True, False), ("", 0, True, False), ("", 16, False, False)]


def test_potential_differences_share_out_all_removals():
    # Two filters: 3 rows fail the first alone, 5 the second alone, 4 both.
    found = potentials([0, 7, 9, 12], 2)
    assert (found[3] - found[2], found[3] - found[1]) == (2 * 5, 2 * 7)
