"""Date text validation and conversion to calendar dates.

Valid date text, once outer white space and control characters are removed, is
a four-digit year, optionally ``-`` and a one- or two-digit month, optionally
``-`` and a one- or two-digit day, and must name a real calendar date. A full
year-month-day may be followed by a space or ``T`` and any further text.
A year alone means January 1 and a year-month the first of that month.

Spark's own ``try_to_date`` is close but also accepts signed and five- to
seven-digit years and does not strip a leading tab, so the shape is checked
with a regular expression first and only the date head is handed to Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date text shape, allowing outer white space and control characters, and the
# date head (year, optional month, optional day) captured as group 1.
_DATE_SHAPE = r"(?s)^[\s\p{Cntrl}]*\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?[\s\p{Cntrl}]*$"
_DATE_HEAD = r"^[\s\p{Cntrl}]*(\d{4}(-\d{1,2}(-\d{1,2})?)?)"

_MICROS_PER_DAY = 86_400_000_000


def date_from_text(c: Column) -> Column:
    """The date named by valid date text, else null (never raises)."""
    head = F.regexp_extract(c, _DATE_HEAD, 1)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(head))


def is_invalid_date_text(c: Column) -> Column:
    """True for non-null text that is not valid date text."""
    return c.isNotNull() & date_from_text(c).isNull()


def utc_date(c: Column) -> Column:
    """Calendar date of a zoned timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def to_calendar_date(c: Column, data_type: T.DataType) -> Column:
    """Convert a column of any supported type to a date.

    Strings go through :func:`date_from_text`; zoned timestamps are cut in
    UTC; timestamps without zone keep their wall-clock date; dates are kept.
    Other atomic types are rendered as text first.
    """
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, T.TimestampType):
        return utc_date(c)
    if isinstance(data_type, T.TimestampNTZType):
        return c.cast("date")
    if isinstance(data_type, T.StringType):
        return date_from_text(c)
    return date_from_text(c.cast("string"))


def is_invalid_date_value(c: Column, data_type: T.DataType) -> Column:
    """Date rule for any type: dates and timestamps always pass."""
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(False)
    text = c if isinstance(data_type, T.StringType) else c.cast("string")
    return is_invalid_date_text(text)
