"""Column expressions for parsing schedules such as ``8:30-17:0``.

A time is ``H:M`` with one or two ASCII digits each; trailing colons are ignored, and whitespace is not
trimmed. It is encoded as a *clock* value: the integer ``100 * H + M``. Clock values sort by hour and then
minute and, unlike minutes since midnight, distinguish mistyped times such as ``7:75`` from ``8:15``.
A *span* is an ``(opens, closes)`` struct of clock values.

Malformed input yields null or false and never raises an error.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    get,
    isnotnull,
    least,
    lit,
    lpad,
    overlay,
    pmod,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from shopclock.domain import MINUTES_PER_DAY, WEEKDAYS
from shopclock.functions.evaluation import evaluate_once

_TIME = "[0-9][0-9]?:[0-9][0-9]?:*"
_VALID_TIME = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:*"

_HAS_OPENING = rf"^{_TIME}(-|\z)"
_HAS_CLOSING = rf"^[^-]*-{_TIME}(-|\z)"
_IS_WELL_FORMED = rf"^{_TIME}-{_TIME}-*\z"
_IS_VALID = rf"^{_VALID_TIME}-{_VALID_TIME}-*\z"

_DAY_COLUMNS = tuple(f"hours.{day}" for day in WEEKDAYS)


def parse_clock(time: str) -> int | None:
    """Parse a time given as a job parameter into a clock value, or return None if it is not ``H:M``."""
    if not re.fullmatch(_TIME, time):
        return None
    hour, minute = time.split(":")[:2]
    return int(hour) * 100 + int(minute)


def opening(schedule: Column) -> Column:
    """Parse the first dash-separated field as a clock value, even if the rest is malformed."""
    return when(schedule.rlike(_HAS_OPENING), _to_clock(_first_field(schedule, "-")))


def closing(schedule: Column) -> Column:
    """Parse the second dash-separated field as a clock value, even if the rest is malformed."""
    return when(schedule.rlike(_HAS_CLOSING), _to_clock(_second_field(schedule, "-")))


def is_whole(schedule: Column) -> Column:
    """Check whether the schedule is well-formed: exactly two times, ignoring trailing dashes."""
    return schedule.rlike(_IS_WELL_FORMED)


def is_valid_schedule(schedule: Column) -> Column:
    """Check whether the schedule is well-formed, with hours up to 23 and minutes up to 59."""
    return schedule.rlike(_IS_VALID)


def span_of(schedule: Column) -> Column:
    """Parse the schedule into a span, or return null if it is malformed."""
    return when(is_whole(schedule), _parse_span(schedule))


def validation_error(schedule: Column) -> Column:
    """Return the schedule's first validation error, or null if it is valid or missing."""
    return (
        when(schedule.isNull() | is_valid_schedule(schedule), None)
        .when(schedule.rlike(r"^-*\z"), "empty")
        .when(~schedule.rlike(r"^[^-]*-[^-]+-*\z"), "piece_count")
        .when(~schedule.rlike(_HAS_OPENING), "bad_opening")
        .when(~schedule.rlike(_HAS_CLOSING), "bad_closing")
        .otherwise("out_of_range")
    )


def weekly_schedules() -> Column:
    """Return the seven schedules in the ``hours`` column as an array, starting with Monday."""
    return array(*_DAY_COLUMNS)


def map_week(func: Callable[[Column], Column]) -> Column:
    """Return an array of ``func(schedule)`` for the seven days, with null for days without hours.

    Most days have the same schedule, so ``func`` is evaluated only once per distinct schedule.
    """

    def look_up_days(schedules: Column, values: Column) -> Column:
        return transform(
            weekly_schedules(),
            lambda text: get(values, array_position(schedules, text) - 1),
        )

    def map_distinct(schedules: Column) -> Column:
        return evaluate_once(
            transform(schedules, func), lambda values: look_up_days(schedules, values)
        )

    return evaluate_once(array_distinct(weekly_schedules()), map_distinct)


def map_valid_spans(func: Callable[[Column], Column]) -> Column:
    """Return an array of ``func(span)`` for the seven days, with null for days without a valid schedule."""
    return map_week(
        lambda text: when(
            is_valid_schedule(text), evaluate_once(_parse_span(text), func)
        )
    )


def has_any_schedule() -> Column:
    """Check whether any day in ``hours`` has a non-null schedule, even an empty or malformed one."""
    return isnotnull(coalesce(*_DAY_COLUMNS))


def is_open_at(span: Column, clock: Column | int | None) -> Column:
    """Check whether a day's span covers ``clock`` on that same day. Never returns null.

    The opening time is inclusive and the closing time is exclusive. A span that closes before it opens
    runs overnight, so it counts as open until midnight. Equal opening and closing times mean closed.
    """
    opens, closes = span["opens"], span["closes"]
    return coalesce(
        (opens <= clock) & ((closes > clock) | (closes < opens)), lit(False)
    )


def schedules_open_at(time: str) -> Column:
    """Return the distinct schedules in ``hours`` that are open at ``time``."""

    def is_open(text: Column) -> Column:
        return is_whole(text) & evaluate_once(
            _parse_span(text), lambda span: is_open_at(span, parse_clock(time))
        )

    return F.filter(array_distinct(weekly_schedules()), is_open)


def is_open_any_day(time: str) -> Column:
    """Check whether ``hours`` is open at ``time`` on at least one day of the week."""
    return size(schedules_open_at(time)) > 0


def minutes(clock: Column) -> Column:
    """Convert a clock value to minutes since midnight: ``60 * H + M``."""
    return _hour(clock) * 60 + clock % 100


def minute_to_clock(minute: Column) -> Column:
    """Convert minutes since midnight to a clock value."""
    return (minute / 60).cast("int") * 100 + minute % 60


def minute_range(span: Column) -> tuple[Column, Column]:
    """Return the span's bounds in minutes from the start of the opening day: ``18:0-2:0`` gives 1080 and 1560."""
    start = minutes(span["opens"])
    stop = minutes(span["closes"])
    return start, when(stop < start, stop + MINUTES_PER_DAY).otherwise(stop)


def weekly_minutes() -> Column:
    """Sum the durations of the valid schedules in ``hours``. Equal opening and closing times count as zero."""

    def duration(span: Column) -> Column:
        return pmod(
            minutes(span["closes"]) - minutes(span["opens"]), lit(MINUTES_PER_DAY)
        )

    return aggregate(
        map_valid_spans(duration),
        lit(0),
        lambda acc, day_minutes: acc + zeroifnull(day_minutes),
    )


def same_day_range(span: Column) -> tuple[Column, Column]:
    """Return the range ``[start, stop)`` of minutes since midnight for which :func:`is_open_at` is true.

    If there are no such minutes, the range is empty rather than null.
    """
    midnight = lit(MINUTES_PER_DAY)

    def ceil_to_valid_minute(clock: Column) -> Column:
        return least(_hour(clock) * 60 + least(clock % 100, lit(60)), midnight)

    opens, closes = span["opens"], span["closes"]
    return ceil_to_valid_minute(opens), when(closes < opens, midnight).otherwise(
        ceil_to_valid_minute(closes)
    )


def padded(clock: Column) -> Column:
    """Format a clock value as ``HH:MM``."""
    return overlay(lpad(clock.cast("string"), 4, "0"), lit(":"), 3, 0)


def format_span(span: Column) -> Column:
    """Format a span as ``HH:MM-HH:MM``."""
    return concat(padded(span["opens"]), lit("-"), padded(span["closes"]))


def weekday_name(day: Column) -> Column:
    """Return the weekday name for an index from 0 (Monday) to 6 (Sunday)."""
    return get(lit(list(WEEKDAYS)), day)


def _first_field(text: Column, separator: str) -> Column:
    return substring_index(text, separator, 1)


def _second_field(text: Column, separator: str) -> Column:
    return substring_index(substring_index(text, separator, 2), separator, -1)


def _to_clock(time: Column) -> Column:
    return _first_field(time, ":").try_cast("int") * 100 + _second_field(
        time, ":"
    ).try_cast("int")


def _parse_span(schedule: Column) -> Column:
    opens = _to_clock(_first_field(schedule, "-"))
    closes = _to_clock(_second_field(schedule, "-"))
    return struct(opens.alias("opens"), closes.alias("closes"))


def _hour(clock: Column) -> Column:
    return (clock / 100).cast("int")
