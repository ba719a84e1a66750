"""Filter listings and reshape their weekly schedules between wide and long format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    named_struct,
    posexplode,
    when,
)

from shopclock.domain import WEEKDAYS
from shopclock.functions import schedule


def filter_active_businesses(businesses: DataFrame) -> DataFrame:
    """Return businesses that are not permanently closed according to ``is_open``, a boolean or numeric flag."""
    is_boolean = dict(businesses.dtypes)["is_open"] == "boolean"
    return businesses.filter("is_open" if is_boolean else "is_open <> 0")


def filter_open_listings(businesses: DataFrame) -> DataFrame:
    """Return the reporting population: active businesses with non-null ``hours``, even if every day is null."""
    return filter_active_businesses(businesses).filter("hours IS NOT NULL")


def filter_closed_on(listings: DataFrame, weekday: str) -> DataFrame:
    """Return listings with a null schedule for ``weekday``. Any string, even an empty one, counts as a schedule."""
    if weekday not in WEEKDAYS:
        raise ValueError(
            f"weekday must be one of {', '.join(WEEKDAYS)}, not {weekday!r}"
        )
    return listings.filter(isnull(f"hours.{weekday}"))


def explode_by_day(
    listings: DataFrame, week: Column | str | None = None, value: str = "schedule"
) -> DataFrame:
    """Explode each listing into seven rows with ``day`` (0 is Monday), ``weekday`` and that day's ``schedule``.

    Pass a seven-element array as ``week`` to explode it instead, into the column named by ``value``.
    """
    days = listings.select(
        "*",
        posexplode(schedule.weekly_schedules() if week is None else week).alias(
            "day", value
        ),
    )
    return days.withColumn("weekday", schedule.weekday_name(col("day")))


def explode_by_schedule(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per distinct daily ``schedule``, including null, with the parsed ``span``.

    Most listings have two or three, so aggregations over these rows parse and shuffle about a third
    as much data as they would with :func:`explode_by_day`.
    """
    exploded = listings.withColumn(
        "schedule", explode(array_distinct(schedule.weekly_schedules()))
    )
    return exploded.withColumn("span", schedule.span_of(col("schedule")))


def applies_on(weekday: str) -> Column:
    """Return whether a row from :func:`explode_by_schedule` applies to ``weekday``."""
    return equal_null(f"hours.{weekday}", "schedule")


def sums_by_weekday(amount: Column | int = 1) -> list[Column]:
    """Build aggregates ``monday`` to ``sunday`` that sum ``amount`` over rows from :func:`explode_by_schedule`."""
    return [
        F.sum(when(applies_on(day), amount).otherwise(0)).alias(day) for day in WEEKDAYS
    ]


def explode_entries(
    values: Mapping[str | int, Column | str], key_col: str, value_col: str
) -> Column:
    """Build a generator expression that emits one row per entry, with columns ``key_col`` and ``value_col``."""
    entries = (
        named_struct(lit(key_col), lit(key), lit(value_col), value)
        for key, value in values.items()
    )
    return inline(array(*entries))


def unpivot_weekdays(df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the columns ``monday`` to ``sunday`` into seven rows of ``weekday`` and ``value_col``."""
    return explode_by_day(df, array(*WEEKDAYS), value_col).drop("day", *WEEKDAYS)
