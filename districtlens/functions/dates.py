"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading day/month/year date: one- or two-digit day and month, four-digit year.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def iso_date(col: Column) -> Column:
    """ISO ``yyyy-mm-dd`` text (or a timestamp) as a date; unreadable text gives null."""
    return col.try_cast("date")


def day_first_date(col: Column) -> Column:
    """Leading ``d/m/yyyy`` date of the text; trailing text such as `` 00:00`` is ignored.

    Text without such a date, or with an impossible one (31/02), gives null.
    """
    day = F.regexp_extract(col, DAY_FIRST, 1)
    month = F.regexp_extract(col, DAY_FIRST, 2)
    year = F.regexp_extract(col, DAY_FIRST, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(col.rlike(DAY_FIRST), iso.try_cast("date"))


def serial_to_date(col: Column, origin: str) -> Column:
    """Spreadsheet day serial as a date counted from ``origin``; fractions are dropped."""
    return F.date_add(F.lit(origin).cast("date"), F.floor(col).cast("int"))


def spreadsheet_day(col: Column, dtype: T.DataType, origin: str) -> Column:
    """A spreadsheet date cell as a date, whatever the export made of it.

    Day serials count from ``origin``; cells already holding a date or a
    timestamp keep their day (the origin does not apply); text is read as a
    serial when it is a number and as an ISO date otherwise.
    """
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    if isinstance(dtype, T.StringType):
        return F.coalesce(serial_to_date(col.try_cast("double"), origin), col.try_cast("date"))
    return serial_to_date(col, origin)


def month_name(col: Column, pattern: str = "MMMM") -> Column:
    """Month label of a date: by default the full English month name, without the year.

    ``pattern`` is a Spark datetime pattern, e.g. ``yyyy-MM`` for labels that
    keep months of different years apart.
    """
    return F.date_format(col, pattern)


def month_start(col: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col, "month")


def week_start(col: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(col, ((F.dayofweek(col) + 5) % 7).cast("int"))


def epoch_seconds_to_utc_date(col: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col / 86400).cast("int"))


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
