"""Broadcasting a join side only after measuring it."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in bytes of row data, that a join may copy to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20

_FIXED = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
          T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8}


def _value_bytes(name: str, dtype: T.DataType) -> Column:
    col = F.col(f"`{name}`")
    for kind, size in _FIXED.items():
        if isinstance(dtype, kind):
            return F.lit(size)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    # Nested and other values: the length of their JSON text bounds them well enough.
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))


def _row_bytes(frame: DataFrame) -> Column:
    per_row = F.lit(0)
    for field in frame.schema.fields:
        per_row = per_row + _value_bytes(field.name, field.dataType) + F.lit(8)
    return per_row.cast("long")


def measured_bytes_each(frames: Sequence[DataFrame]) -> list[int]:
    """Bytes of row data of each frame: value sizes plus an 8-byte overhead per value.

    All frames are measured by one aggregation over their union, combined
    inside each task before one row per frame reaches the driver.
    """
    if not frames:
        return []
    tagged = [frame.select(F.lit(i).alias("__side"), _row_bytes(frame).alias("__bytes"))
              for i, frame in enumerate(frames)]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    sizes = {r["__side"]: int(r["b"]) for r in union.groupBy("__side").agg(F.sum("__bytes").alias("b")).collect()}
    return [sizes.get(i, 0) for i in range(len(frames))]


def measured_bytes(frame: DataFrame) -> int:
    """Bytes of row data of ``frame``, as ``measured_bytes_each``."""
    return measured_bytes_each([frame])[0]


def broadcast_each_if_small(frames: Sequence[DataFrame], limit: int = DEFAULT_BROADCAST_BYTES) -> list[DataFrame]:
    """Each frame marked for broadcast when its measured size is at most ``limit`` bytes.

    Above the limit a frame is returned unmarked, and its join falls back to
    a shuffle join that adaptive execution can still split for hot keys.
    """
    return [F.broadcast(frame) if size <= limit else frame
            for frame, size in zip(frames, measured_bytes_each(frames))]


def broadcast_if_small(frame: DataFrame, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``frame`` marked for broadcast when its measured size is at most ``limit`` bytes."""
    return broadcast_each_if_small([frame], limit)[0]
