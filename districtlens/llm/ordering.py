"""Running totals over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Sequence, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.session import materialize


KEPT: dict[str, Any] = {}
T = TypeVar("T")


def running_total(frame: DataFrame, group: Sequence[str], order: Sequence[str], value: str | None,
                  name: str) -> DataFrame:
    """``frame`` plus ``name``: the sum of ``value`` over the rows before this one in its group.

    Without ``value`` every row counts 1, so ``name`` is the row's rank from 0.
    The rows are dealt into slices by ranges of group and order, so a group
    with a third of all rows covers many slices. Each slice adds up its own
    rows and starts from the total of the slices before it. Rows equal in
    ``order`` are told apart by their place in the input, which also lets one
    repeated key spread over slices.

    The columns of ``group`` must not be null. ``frame`` should hold few
    narrow columns: it is written once to the shared state folder.
    """
    weight = F.col(value) if value else F.lit(1)
    sliced = materialize(
        frame.withColumn("__place", F.monotonically_increasing_id())
        .repartitionByRange(*group, *order, "__place")
        .withColumn("__slice", F.spark_partition_id()), "slices")
    totals = sliced.groupBy(*group, "__slice").agg(F.sum(weight).alias("__sum"))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "__slice", _or_zero(F.sum("__sum").over(earlier)).alias("__start"))
    inside = Window.partitionBy(*group, "__slice").orderBy(*order, "__place") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return sliced.withColumn("__inside", _or_zero(F.sum(weight).over(inside))) \
        .join(starts, [*group, "__slice"]) \
        .withColumn(name, F.col("__start") + F.col("__inside")) \
        .drop("__place", "__slice", "__start", "__inside")


def with_row_key(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` plus ``name``, a number that tells apart different documents with the same ``doc_id`` or none.

    Rows that repeat both id and text are one document and share the number.
    Every row without an id is a document of its own; these rows are written
    once with their numbers, so that all later reads agree on them.
    """
    keyed, nameless = documents.withColumn(name, F.xxhash64("text")), documents.where("doc_id is null")
    if nameless.isEmpty():
        return keyed
    numbered = materialize(nameless.withColumn(name, F.monotonically_increasing_id()), "documents-without-id")
    return keyed.where("doc_id is not null").unionByName(numbered)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called so."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


BATCH_SETTINGS = "spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_text_batches(spark: SparkSession, rows: int = 500) -> None:
    """Read Parquet and hand rows to Python workers in batches of ``rows``.

    Spark's defaults of 4,096 and 10,000 suit narrow rows; whole texts take tens of megabytes that way, several times over.
    """
    for name in BATCH_SETTINGS:
        spark.conf.set(name, str(rows))


@contextmanager
def narrow_batches(spark: SparkSession, rows: int = 4096) -> Iterator[None]:
    """Batches of ``rows`` for what runs inside, which must not read texts: small batches cost narrow rows much time."""
    before = {name: spark.conf.get(name) for name in BATCH_SETTINGS}
    bound_text_batches(spark, rows)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def kept_by_worker(key: str, make: Callable[[], T]) -> T:
    """What ``make`` gives, kept for the next tasks of this Python worker until it does other work."""
    if key not in KEPT:
        KEPT.clear()
        KEPT[key] = make()
    return KEPT[key]


def release_memory(done: bool = True) -> None:
    """Give the memory that Arrow keeps for later batches back to the system, and drop what earlier work has kept.

    For use in Python workers once they have read texts: Spark keeps idle workers, and each would hold some 100 MB.
    Where the next task is likely to need what is kept, ``done`` is false.
    """
    if done:
        KEPT.clear()
    pa.default_memory_pool().release_unused()


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))
