"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a `YYYY-MM-DD HH:MM:SS` timestamp, returning null for invalid input.

    The cast alone would also accept bare dates, padding and time zone suffixes.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days between two timestamps, negative if `end` precedes `start`."""
    return (end - start).cast("bigint") / SECONDS_PER_DAY


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days between two dates."""
    return F.datediff(end, start).cast("bigint")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def add_weeks(date: Column, weeks: Column) -> Column:
    """Add a number of weeks to a date."""
    return F.date_add(date, (weeks * DAYS_PER_WEEK).cast("int"))


def month_label(date: Column) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring(date.cast("string"), 1, 7)
