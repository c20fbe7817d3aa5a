"""Aggregates with spreadsheet-style null rules.

Spark's ``sum`` skips nulls and returns null over no rows. Reports built on
these tables need the opposite: a total is unknown as soon as one part is
unknown, and an empty total is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_sum(col: Column | str) -> Column:
    """Sum that is null when any input is null and 0 over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0)))


def strict_max(col: Column | str) -> Column:
    """Maximum that is null when any input is null (and over no rows)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))
