"""How quality filters interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize

STEP_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def coalition_sums(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each set of filters (a number whose bits name them), the rows that fail at least one of them."""
    coalitions = np.arange(1 << filters)
    return np.where(coalitions[:, None] & failed, counts, 0).sum(axis=1)


def potentials(worth: np.ndarray, filters: int) -> list[int]:
    """The Hart-Mas-Colell potential of each coalition, times the number of orders, which makes it whole.

    The potential of the empty coalition is 0. That of any other one is such
    that its members' differences to the potentials without them add up to its worth.
    """
    found = [0]
    for coalition in range(1, 1 << filters):
        without = [coalition ^ 1 << i for i in range(filters) if coalition >> i & 1]
        found.append((factorial(filters) * int(worth[coalition]) + sum(found[rest] for rest in without)) // len(without))
    return found


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """One row for each ``part`` of ``rows``, order of ``filters`` (a letter each) and step.

    ``rows`` has ``part``, ``failed`` (bit i is set if the row fails filter i), and
    whether it is ``good`` and ``toxic``; null there counts as false. A step applies the
    filter at its place in the order to what the earlier ones kept. It counts the rows ``kept`` after it, ``removed``
    by it, ``redundant`` (failing it, but removed before), failing it alone (``unique_fails``), and the good and
    toxic rows among the removed. ``shapley`` is the number of rows that the filter removes, summed over all orders.

    Rows are first counted by part and failed filters, so a part of any size
    comes to one row for each set of filters, and all else follows from these.
    """
    number, orders = len(filters), list(permutations(range(len(filters))))
    names = ["".join(filters[i] for i in order) for order in orders]

    def steps(counts: pd.DataFrame) -> pd.DataFrame:
        failed, rows_in = counts["failed"].to_numpy(), int(counts["rows"].sum())
        worth, good, toxic = (coalition_sums(failed, counts[name].to_numpy(), number) for name in ("rows", "good", "toxic"))
        potential, out = potentials(worth, number), []
        everyone = len(worth) - 1
        for name, order in zip(names, orders):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = worth[after] - worth[before]
                out.append((counts["part"].iloc[0], name, step, rows_in - worth[after], removed, worth[1 << i] - removed,
                            worth[everyone] - worth[everyone ^ 1 << i], good[after] - good[before],
                            toxic[after] - toxic[before], potential[everyone] - potential[everyone ^ 1 << i]))
                before = after
        return pd.DataFrame(out, columns=[column.split()[0] for column in STEP_COLUMNS.split(", ")])

    return rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")) \
        .groupBy("part").applyInPandas(steps, STEP_COLUMNS)


def text_faults(text: Column) -> Column:
    """Bits for a text that has under 50 words (1), under 65% distinct words (2), over 5% capital letters A-Z (4) or
    any of ``#$%&*|`` (8)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    faults = [F.size(words) < 50,
              F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
              F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 5,
              text.rlike(r"[#$%&*|]")]
    return sum((F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(faults)), F.lit(0))


def judged_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` of every row of ``doc_id, source, text``, for ``audit_filters``.

    ``failed`` has the bits of ``text_faults``, and 16 where a row with a smaller id has the same text. A null
    text counts as empty, a null source as the part "", and a row without an id as the last one. A document is good or
    toxic if any of its ``labels`` (``doc_id, quality, toxic``) says so. Texts are compared by 128 bits of hashes.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = materialize(documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_faults(text).alias("faults"),
        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit("again"), text).alias("second_hash")), "judged-texts")
    copied = materialize(narrow.groupBy("hash", "second_hash").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"), "copied-texts")
    known = materialize(labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")), "document-labels")
    repeats = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("first_id").isNotNull())
    return narrow.join(broadcast_if_small(copied), ["hash", "second_hash"], "left") \
        .join(broadcast_if_small(known), F.col("doc_id") == F.col("labelled_id"), "left") \
        .select("part", (F.col("faults") + F.when(repeats, 16).otherwise(0)).alias("failed"), "good", "toxic")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each source, in each of their 120 orders."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(judged_documents(documents, labels), "ABCDE")


# The same by applying the filters to every kind of document, order by order.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part, l.quality = 1 AS good, l.toxic = 1 AS toxic,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), kinds AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic
  FROM judged GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), met AS (
  SELECT *, filter_order[step] AS filter, contains(failed, filter_order[step]) AS fails,
         length(translate(filter_order[1:step - 1], failed, '')) < step - 1 AS gone
  FROM kinds, orders, (SELECT unnest(range(1, 6)) AS step)
), steps AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter,
         CAST(sum(if(gone OR fails, 0, n)) AS BIGINT) AS kept, CAST(sum(if(fails AND NOT gone, n, 0)) AS BIGINT) AS removed,
         CAST(sum(if(fails AND gone, n, 0)) AS BIGINT) AS redundant,
         CAST(sum(if(failed = filter, n, 0)) AS BIGINT) AS unique_fails,
         CAST(sum(if(fails AND NOT gone, good, 0)) AS BIGINT) AS good_lost,
         CAST(sum(if(fails AND NOT gone, toxic, 0)) AS BIGINT) AS toxic_lost
  FROM met GROUP BY ALL
)
SELECT * EXCLUDE filter, CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley FROM steps
"""
