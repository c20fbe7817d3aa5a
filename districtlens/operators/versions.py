"""Latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(frame: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep, for each ``key``, the row with the greatest ``version_col``.

    Written as a ``max`` over a struct led by the version, which Spark
    aggregates partially before the shuffle: a key with millions of
    deliveries is reduced inside each task instead of landing whole in one.
    Rows tied on the version must be identical copies, so the choice among
    them does not matter.
    """
    others = [c for c in frame.columns if c not in (key, version_col)]
    best = F.max(F.struct(F.col(version_col).alias("__v"), *[F.col(c) for c in others]))
    reduced = frame.groupBy(key).agg(best.alias("__best"))
    return reduced.select(
        *[F.col(key) if c == key else
          F.col("__best.__v").alias(version_col) if c == version_col else
          F.col(f"__best.{c}").alias(c) for c in frame.columns]
    )
