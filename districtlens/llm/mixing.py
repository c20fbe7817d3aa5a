"""Mixing sources to target weights with quality-weighted sampling."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.llm.ordering import running_total
from districtlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """``totals`` (``source``, ``source_size``) plus ``source_no`` from 1 and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn. They
    share ``share`` times all sizes by weight, but none gets more than
    ``most`` times its own size; what that leaves over goes to the others by
    weight, until none is above. Then every source below its ceiling has the
    same target per unit of weight, the level. Sorted by ceiling per weight,
    the sources at their ceiling come first, so one pass finds the level.
    There is one row for each source, which is what the global windows sort.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("source_no", F.row_number().over(every)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                               ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))) \
        .withColumn("ceiling", F.col("source_size") * float(most))
    ratio = F.col("ceiling") / F.col("weight")
    below = Window.orderBy(ratio, "source_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("ceiling").over(below), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    levels = numbered.withColumn("level", left / open_weight).withColumn("ratio", ratio).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no", "level")))
        .over(whole)["level"])
    return levels.select("source", "source_size", "source_no", F.least(
        F.col("ceiling"), F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling"))).alias("target"))


def sampling_key(identity: Column, weight: Column, seed: int) -> Column:
    """Exponential key ``-ln(u) / weight``, with ``u`` in (0, 1) drawn from a hash of ``identity``.

    Taking rows by rising key samples without replacement in proportion to
    ``weight``, and the same rows give the same sample in every run.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def mix_sources(rows: DataFrame, share: float, weights: Sequence[float], most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Each row of ``doc_id, source, size, quality`` plus how often the mix takes it.

    Adds ``source_size``, ``target`` and ``copies``. A source is taken whole as often as its target
    holds it. For the rest its documents are sorted by sampling key, and those whose middle lies within the
    remaining budget are taken once more, so a source misses its target by half a document at most.
    A document without words adds nothing to the mix, but follows the same rule.
    """
    rows = materialize(rows, "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, share, weights, most), "mix-targets")
    same = rows["source"].eqNullSafe(targets["source"])
    keyed = rows.join(F.broadcast(targets), same).select(
        rows["*"], "source_no", sampling_key(F.col("doc_id"), F.col("quality"), seed).alias("__key"))
    placed = running_total(keyed, ["source_no"], ["__key", "doc_id", "size"], "size", "__before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - epochs * F.col("source_size")
    again = (F.col("__before") + F.col("size") / 2 < rest).cast("long")
    return placed.join(F.broadcast(targets.drop("source")), "source_no") \
        .withColumn("copies", (epochs + again).cast("long")).drop("source_no", "__key", "__before")


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality`` from 0.5 (all its labels say poor) to 2 (all say good)."""
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg((F.avg("quality") * 1.5 + 0.5).alias("quality"))


def sized_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality`` of each document; unlabelled ones have quality 1.

    ``size`` counts the words of the text; a null text has none.
    """
    sizes = documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return sizes.join(quality_weights(labels), "doc_id", "left") \
        .withColumn("quality", F.coalesce("quality", F.lit(1.0)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document.

    Sources weigh 5, 2 and 1 in turn. ``taken`` counts repeats. Null sources
    form one source; an empty table gives no rows.
    """
    rows = sized_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
    return mix_sources(rows, share=1.5, weights=(5, 2, 1)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")
