"""Kernel density of dated events, as the table behind a density chart.

Gaussian kernel, Silverman's rule-of-thumb bandwidth per group and an evenly
spaced grid over the range of all groups, with the curve scaled to counts
(it integrates to the group's number of events). Events are first reduced
to (group, day, count), so the grid evaluation touches groups x days x grid
points rows whatever the number of events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def silverman_bandwidth(n: Column, sd: Column, iqr: Column, any_x: Column) -> Column:
    """0.9 * min(sd, IQR/1.34) * n^(-1/5); a zero spread falls back to sd, then |x|, then 1."""
    lo = F.least(sd, iqr / 1.34)
    lo = F.when(lo == 0, sd).otherwise(lo)
    lo = F.when(lo == 0, F.abs(any_x)).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    return 0.9 * lo * F.pow(n.cast("double"), F.lit(-0.2))


def kernel_density(frame: DataFrame, group_col: str, x_col: str, points: int = 512) -> DataFrame:
    """``(group, point, x, count)`` on ``points`` grid values; groups of fewer than two rows are left out."""
    xs = frame.select(F.col(group_col).alias("g"), F.col(x_col).cast("double").alias("x")) \
        .where(F.col("x").isNotNull())
    daily = xs.groupBy("g", "x").agg(F.count(F.lit(1)).alias("w"))
    stats = xs.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.75))).alias("q"), F.min("x").alias("x0"),
    ).where(F.col("n") >= 2)
    stats = stats.withColumn("h", silverman_bandwidth(F.col("n"), F.col("sd"),
                                                      F.col("q")[1] - F.col("q")[0], F.col("x0")))
    lo = xs.agg(F.min("x")).scalar()
    hi = xs.agg(F.max("x")).scalar()
    step = (hi - lo) / F.lit(points - 1)
    # Each (group, day) row contributes to every grid point; partial sums are
    # combined inside each task before the shuffle on (group, point).
    # The null group is a group of its own, so the join is null-safe.
    bandwidths = stats.select(F.col("g").alias("__g"), "h")
    terms = daily.join(bandwidths, F.col("g").eqNullSafe(F.col("__g"))) \
        .select("g", "x", "w", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")) \
        .withColumn("gx", lo + (F.col("point") - 1).cast("double") * step)
    norm = math.sqrt(2.0 * math.pi)
    z = (F.col("gx") - F.col("x")) / F.col("h")
    contrib = F.col("w") * F.exp(-0.5 * z * z) / (F.col("h") * F.lit(norm))
    return terms.groupBy("g", "point").agg(F.first("gx").alias("x"), F.sum(contrib).alias("count")) \
        .select(F.col("g").alias(group_col), F.col("point").cast("int").alias("point"), "x", "count")
