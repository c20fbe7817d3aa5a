"""Exact duplicates by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def colliding_hashes(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The ``hash`` values of ``texts`` (``hash, text``) that more than one text has.

    Only rows whose hash is in ``repeated`` can collide. Grouping by the text
    itself compares bytes, and copies are folded before they leave their task.
    """
    return texts.join(broadcast_if_small(repeated), "hash", "left_semi") \
        .groupBy("hash", "text").agg(F.count(F.lit(1)).alias("rows")) \
        .groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("hash")


def group_exact_copies(rows: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``doc_id, text``.

    Rows with the same text form a group, found by a 128-bit hash. Texts that
    share a hash but differ in their bytes are kept apart. The smallest id of
    a group stays; of rows that repeat that id, one stays. A null id counts
    as the largest.
    """
    hashed = rows.withColumn("hash", content_hash(F.col("text")))

    def described(frame: DataFrame) -> DataFrame:
        return materialize(frame.select(
            "doc_id", "hash", F.sha2("text", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("place")), "hashed")

    narrow = described(hashed)
    repeated = narrow.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("hash")
    collisions = materialize(colliding_hashes(hashed.select("hash", "text"), repeated), "collisions")
    if not collisions.isEmpty():
        marked = hashed.join(collisions.withColumn("collides", F.lit(True)), "hash", "left")
        narrow = described(marked.withColumn(
            "hash", F.when(F.col("collides"), F.concat("hash", F.lit(":"), "text")).otherwise(F.col("hash"))))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place"))
    # Written first, so that the join below can split the rows of a hash that a large part of them has.
    groups = materialize(narrow.groupBy("hash").agg(
        first.alias("first"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return narrow.join(groups, "hash").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("first.place")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, white space aside, and whether it is the one that stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return group_exact_copies(documents.select("doc_id", single_spaced(F.col("text")).alias("text")))
