"""Day parsing for landed date text and UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def day_or_null(text: Column) -> Column:
    """The calendar day written at the start of ``text`` (``yyyy-mm-dd``),
    ignoring a time of day after a space or ``T``; NULL if it is not a
    valid day.

    The shape is checked exactly by mapping every digit of the first ten
    characters to ``d`` (``dddd-dd-dd``), with nothing or a space or ``T``
    after them; the ten characters are then cast to a date, which rejects
    days that do not exist. This is much cheaper per row than a pattern
    match and a date formatter.
    """
    head = F.substring(text, 1, 10)
    shaped = (F.translate(head, "0123456789", "dddddddddd") == F.lit("dddd-dd-dd")) & (
        (F.length(text) == 10) | F.substring(text, 11, 1).isin(" ", "T")
    )
    return F.when(shaped, head.try_cast("date"))


def day_or_fail(text: Column, what: str = "date") -> Column:
    """As :func:`day_or_null`, but the query fails on a value that is not a
    valid day."""
    day = day_or_null(text)
    return F.when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(text, F.lit("NULL"))))
    ).cast("date")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")
