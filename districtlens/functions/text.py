"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of Unicode white space: the separator categories plus the
# control characters tab, line feed, vertical tab, form feed, carriage return
# and next line.
WHITE_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"

_EDGE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_space(col: Column) -> Column:
    """Remove white space of any kind (tabs, Unicode spaces) from both ends.

    ``F.trim`` only removes the ASCII space character.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_items(col: Column, sep: str = ",") -> Column:
    """Split a delimited cell into an array of raw pieces; null stays null."""
    return F.split(col, sep, -1)


def count_matches(col: Column, pattern: str) -> Column:
    """Number of regex matches of ``pattern`` in ``col``."""
    return F.regexp_count(col, F.lit(pattern))


def letter_words(col: Column, min_len: int = 1) -> Column:
    """Maximal runs of Unicode letters, lower-cased, at least ``min_len`` long."""
    words = F.regexp_extract_all(F.lower(col), F.lit(r"\p{L}+"), 0)
    if min_len <= 1:
        return words
    return F.filter(words, lambda w: F.char_length(w) >= min_len)


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Replace listed values and pass every other value (and null) through."""
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == F.lit(old), F.lit(new)) if expr is None
                else expr.when(col == F.lit(old), F.lit(new)))
    return expr.otherwise(col)
