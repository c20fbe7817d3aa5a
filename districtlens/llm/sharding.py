"""Dealing documents into shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm.ordering import running_total
from districtlens.session import materialize


def ring_points(shards: int, points_per_shard: int) -> tuple[np.ndarray, list[int]]:
    """Places of the virtual nodes on the ring (0 to 2^63 - 1) in clockwise order, and the shard of each."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest()) >> 1, shard)
        for shard in range(shards) for i in range(points_per_shard))
    return np.array([place for place, _ in points], dtype="int64"), [shard for _, shard in points]


def shard_limits(rows: int, shards: int) -> list[int]:
    """Most rows of each shard: limits that differ by one at most and add up to ``rows``."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill_shards(counts: dict[int, int], owners: Sequence[int],
                limits: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(arc, first, last, shard, slot)``: rows ``first`` to ``last`` of an arc go to ``shard``.

    ``counts`` has the rows of each arc, the stretch of ring that ends in the
    virtual node of the same number. Every arc first offers its rows to the
    shard of its own node. What a full shard can't take continues clockwise
    to the next node, until some shard has room. ``slot`` is the place of the
    run's first row within its shard. A shard fills up once and then cuts one
    run at most, so there are no more runs than nodes plus shards.
    """
    room, runs = list(limits), []
    waiting = [(arc, arc, 0, count) for arc, count in sorted(counts.items())]
    while waiting:
        moved = []
        for node, arc, first, count in waiting:
            shard = owners[node]
            taken = min(room[shard], count)
            if taken:
                runs.append((arc, first, first + taken - 1, shard, limits[shard] - room[shard]))
                room[shard] -= taken
            if taken < count:
                moved.append(((node + 1) % len(owners), arc, first + taken, count - taken))
        waiting = moved
    return runs


def assign_shards(rows: DataFrame, key: str, order: Sequence[str], shards: int,
                  points_per_shard: int = 64) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``, its place there from 0; shard sizes differ by one row at most.

    A key's hash is its place on the ring, and the next virtual node clockwise
    names its shard. Only counts per arc reach Spark's driver, at most ``shards *
    points_per_shard`` of them, and the runs made from them are as few, which
    bounds the broadcast. Rows of one arc are taken in ring order, ties by
    ``order``, so the same table gives the same shards again. A null key has
    a place of its own. ``rows`` should be narrow.
    """
    places, owners = ring_points(shards, points_per_shard)

    @F.pandas_udf("int")
    def next_node(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy("int64")) % len(places)).astype("int32")

    placed = materialize(rows.withColumn("__ring", F.shiftrightunsigned(F.xxhash64(F.lit("ring"), key), 1))
                         .withColumn("__arc", next_node("__ring")), "ring")
    counts = {r["__arc"]: r["count"] for r in placed.groupBy("__arc").count().collect()}
    runs = fill_shards(counts, owners, shard_limits(sum(counts.values()), shards))
    table = rows.sparkSession.createDataFrame(
        runs, "__arc int, __first long, __last long, shard int, __slot long")
    ranked = running_total(placed, ["__arc"], ["__ring", *order], None, "__rank")
    return ranked.join(F.broadcast(table), "__arc") \
        .where(F.col("__rank").between(F.col("__first"), F.col("__last"))) \
        .withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first")) \
        .drop("__arc", "__ring", "__rank", "__first", "__last", "__slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most (law ``rows``).

    A document counts its UTF-8 bytes plus 16 as ``size``; a null text has
    none, and a null checksum. Documents that repeat an id are told apart by
    their text. An empty table gives no rows.
    """
    text = F.col("text")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, "doc_id", ["doc_id", "text_crc32", "size"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
