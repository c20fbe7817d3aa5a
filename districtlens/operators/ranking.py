"""Ranks: the first rows of each group, and places in one order of all rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from districtlens.operators.ids import cut_points, slice_number


def top_per_group(frame: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Spark keeps only each task's first ``k`` rows of a group before it
    shuffles, so a group with a large part of all rows is no burden.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int")
    return frame.withColumn(rank_col, place).where(F.col(rank_col) <= k)


def rank_by(frame: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
            slices: int = 64) -> DataFrame:
    """``rank_col`` = 1 + number of rows whose numeric ``value`` is strictly better (ties share a rank).

    Equals ``rank()`` over one global ordering, without sorting every row in
    one task: approximate quantiles cut the values into ``slices`` ordered
    slices, each slice is ranked by its own task, and a slice's offset is the
    number of rows in better slices, read from a table of one row per slice.
    A value's slice only depends on how many cut points lie below it, so
    every row of a better slice has a strictly better value and the result is
    exact however rough the quantiles are. Rows with a null value get a null
    rank.
    """
    key = -F.col(value).cast("double") if descending else F.col(value).cast("double")
    known = frame.where(F.col(value).isNotNull()).withColumn("__key", key)
    cuts = cut_points(known, "__key", slices) if slices > 1 else []
    sliced = known.withColumn("__slice", slice_number("__key", cuts))
    sizes = sliced.groupBy("__slice").agg(F.count(F.lit(1)).alias("__n"))
    # One row per slice, so this ordered window is small.
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = F.rank().over(Window.partitionBy("__slice").orderBy("__key"))
    ranked = sliced.join(offsets, "__slice").withColumn(rank_col, (F.col("__offset") + within).cast("int"))
    unknown = frame.where(F.col(value).isNull()).withColumn(rank_col, F.lit(None).cast("int"))
    return ranked.select(*frame.columns, rank_col).unionByName(unknown)
