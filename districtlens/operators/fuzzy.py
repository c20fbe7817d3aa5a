"""Finding the names nearest to misspelt ones, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """The letters, marks and digits of ``name`` in lower case, so that case, blanks, hyphens and brackets don't count."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}\p{Nd}]", ""))


def _piece(text: str, length: str, shift: Column | int = 0) -> list[Column]:
    """Part ``place`` of ``limit + 1`` nearly equal parts of a text of ``length``, cut from ``text`` at ``shift``, and its bounds."""
    edges = [F.floor(F.col(length) * place / (F.col("limit") + 1)) for place in (F.col("place"), F.col("place") + 1)]
    start, width = (edges[0] + shift).cast("int"), (edges[1] - edges[0]).cast("int")
    return [F.col(text).substr(start + 1, width), start, width]


def nearest_names(values: DataFrame, names: DataFrame, part: int = 4) -> DataFrame:
    """``level, value, suggestion, edits`` for each ``value`` and its nearest names of the same ``level``.

    ``edits`` is the least number of characters to insert, delete or replace
    between the plain forms of ``value`` and ``name``. It may be one ``part``-th of the value's length at most,
    and all names at the least distance are given.

    Cut a name into one more part than edits are allowed, and one part must stand unchanged in the value, moved
    by that many places at most. So names are listed by their parts, values look up theirs, and only names that
    share one are compared.
    """
    sought = values.select("level", "value", plain_name(F.col("value")).alias("plain")).distinct() \
        .withColumn("size", F.char_length("plain")).withColumn("limit", F.floor(F.col("size") / part).cast("int"))
    listed = names.select("level", F.col("name").alias("suggestion"), plain_name(F.col("name")).alias("other")).distinct() \
        .withColumn("length", F.char_length("other"))
    # The limits of all values that may be near a name of this length.
    limits = F.sequence(F.greatest(F.ceil((F.col("length") - part + 1) / (part + 1)), F.lit(0)).cast("int"),
                        F.floor(F.col("length") / (part - 1)).cast("int"))
    index = listed.withColumn("limit", F.explode(limits)).withColumn("place", F.explode(F.sequence(F.lit(0), "limit")))
    index = index.select("level", "limit", "length", "place", _piece("other", "length")[0].alias("piece"), "suggestion", "other")
    lookups = sought.withColumn("length", F.explode(F.sequence(F.col("size") - F.col("limit"), F.col("size") + F.col("limit")))) \
        .withColumn("place", F.explode(F.sequence(F.lit(0), "limit"))) \
        .withColumn("shift", F.explode(F.sequence(-F.col("limit"), "limit")))
    piece, start, width = _piece("plain", "length", F.col("shift"))
    lookups = lookups.where((start >= 0) & (start + width <= F.col("size"))) \
        .select("level", "limit", "length", "place", piece.alias("piece"), "value", "plain").distinct()
    near = lookups.join(index, ["level", "limit", "length", "place", "piece"]).select(
        "level", "value", "suggestion", "limit", "plain", "other").distinct() \
        .withColumn("edits", F.levenshtein("plain", "other")).where("edits <= limit")
    least = near.groupBy("level", "value").agg(F.min("edits").alias("edits"))
    return near.join(least, ["level", "value", "edits"]).select("level", "value", "suggestion", "edits")
