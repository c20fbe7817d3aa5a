"""Reshaping: delimited cells to rows, total copies, role unpivots and the period scaffold."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from districtlens.functions.dates import month_name, month_sequence
from districtlens.functions.text import split_items, strip_space


def split_to_rows(frame: DataFrame, col: str, sep: str = ",", strip: bool = True,
                  max_items: Column | int | None = None, drop_empty: bool = False,
                  position_col: str | None = None) -> DataFrame:
    """One row per item of a delimited cell, replacing the cell with the item.

    ``strip`` removes white space of any kind around each item. ``max_items``
    keeps only the first items of each list (a number or a scalar column).
    A null cell gives no rows. ``position_col`` records the 1-based position.
    """
    items = split_items(F.col(col), sep)
    if max_items is not None:
        limit = max_items if isinstance(max_items, Column) else F.lit(max_items)
        items = F.slice(items, 1, limit)
    others = [c for c in frame.columns if c != col]
    if position_col:
        exploded = frame.select(*others, F.posexplode(items).alias("__pos", col)) \
            .withColumn(position_col, (F.col("__pos") + 1).cast("int")).drop("__pos")
    else:
        exploded = frame.select(*others, F.explode(items).alias(col))
    if strip:
        exploded = exploded.withColumn(col, strip_space(F.col(col)))
    if drop_empty:
        exploded = exploded.where(F.col(col) != F.lit(""))
    order = list(frame.columns) + ([position_col] if position_col else [])
    return exploded.select(*order)


def add_total_copy(frame: DataFrame, label_col: str, label: str) -> DataFrame:
    """Emit every row twice: once with its own label and once with ``label``.

    One scan and an in-task explode, where a self-union would read the input twice.
    """
    return frame.withColumn(label_col, F.explode(F.array(F.col(label_col), F.lit(label))))


def unpivot_roles(frame: DataFrame, value_cols: dict[str, str], role_col: str,
                  value_col: str) -> DataFrame:
    """Turn each of ``value_cols`` (column -> role name) into its own row, nulls kept."""
    ids = [c for c in frame.columns if c not in value_cols]
    pairs = F.array(*[
        F.struct(F.lit(role).alias("r"), F.col(c).cast("string").alias("v"))
        for c, role in value_cols.items()
    ])
    return frame.select(*ids, F.inline(pairs)).withColumnsRenamed({"r": role_col, "v": value_col})


def period_scaffold(names: DataFrame, name_col: str, first_month: str, last_month: str,
                    total_label: str, out_name: str = "admin2", label_pattern: str = "MMMM") -> DataFrame:
    """Every distinct name for every month start in range plus one undated total period.

    Periods are generated per name with an explode, not a Cartesian product.
    """
    months = month_sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
    periods = F.array_append(
        F.transform(months, lambda d: F.struct(d.alias("event_date"), month_name(d, label_pattern).alias("month_str"))),
        F.struct(F.lit(None).cast("date").alias("event_date"), F.lit(total_label).alias("month_str")),
    )
    distinct_names = names.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias(out_name)).distinct()
    return distinct_names.select(F.inline(periods), out_name) \
        .select("event_date", out_name, "month_str")


def ordered_levels(col: Column, levels: Sequence[str]) -> tuple[Column, Column]:
    """Keep only listed labels (others become null) and give their display position.

    Returns ``(label, position)``; the position of the null group is past the end.
    """
    kept = F.when(col.isin(*levels), col)
    pos = F.when(kept.isNull(), F.lit(len(levels) + 1)) \
        .otherwise(F.array_position(F.array(*[F.lit(v) for v in levels]), kept))
    return kept, pos


def split_to_columns(frame: DataFrame, col: str, width: int, sep: str = ",", prefix: str = "c") -> DataFrame:
    """Split a delimited cell into columns ``c1..c{width}``; short lists pad with null, extra pieces drop."""
    parts = split_items(F.col(col), sep)
    return frame.withColumns({f"{prefix}{i}": F.get(parts, i - 1) for i in range(1, width + 1)}).drop(col)


def unpivot_non_null(frame: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str,
                     value_col: str) -> DataFrame:
    """Turn ``values`` columns into (name, value) rows, skipping null values."""
    return frame.unpivot(list(ids), list(values), name_col, value_col).where(F.col(value_col).isNotNull())
