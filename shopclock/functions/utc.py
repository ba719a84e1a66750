"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    when,
    window,
)

from shopclock.domain import MINUTES_PER_DAY

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_DAY = MINUTES_PER_DAY * _MICROS_PER_MINUTE

# The Unix epoch falls on a Thursday.
_FIRST_MONDAY_OFFSET = "4 days"


def date_of(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    midnight_micros = unix_micros(timestamp) - _micros_of_day(timestamp)
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def minute_of_day(timestamp: Column) -> Column:
    """Return the minutes since midnight UTC, from 0 (00:00) to 1439 (23:59)."""
    return (_micros_of_day(timestamp) / _MICROS_PER_MINUTE).cast("int")


def weekly_windows(timestamp: Column, weeks: int = 1) -> Column:
    """Assign the timestamp to sliding windows of ``weeks`` weeks that start every Monday at 00:00 UTC."""
    return window(timestamp, f"{weeks} weeks", "1 week", _FIRST_MONDAY_OFFSET)


def parse(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly like ``2021-03-04 18:05:09``, or return null if it is invalid."""
    matches_format = text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp_ltz"))


def _micros_of_day(timestamp: Column) -> Column:
    return pmod(unix_micros(timestamp), lit(_MICROS_PER_DAY))
