"""Opening hours per business, and counts of open businesses by location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    negative,
    sequence,
    struct,
)

from shopclock.domain import AREA_KEYS, CITY_KEYS, LATE_TIME, WEEKDAYS
from shopclock.functions import schedule
from shopclock.operators.listings import explode_by_day, unpivot_weekdays
from shopclock.operators.open_counts import (
    find_coverage_gaps,
    count_open_at,
    count_open_by_interval,
)
from shopclock.operators.rollup import roll_up_places
from shopclock.plans.inputs import read_open_listings
from shopclock.sources.tables import read_table


def schedule_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weekday for each business with hours, with its times as ``HH:MM`` and as minutes."""
    schedule_text = col("schedule")
    opens = col("opens")
    closes = col("closes")
    return (
        explode_by_day(
            read_table(spark, data_dir, "businesses").filter("hours IS NOT NULL")
        )
        .withColumns(
            {
                "opens": schedule.opening(schedule_text),
                "closes": schedule.closing(schedule_text),
            }
        )
        .select(
            "business_id",
            "weekday",
            "schedule",
            schedule.padded(opens).alias("opening"),
            schedule.padded(closes).alias("closing"),
            schedule.minutes(opens).alias("open_min"),
            schedule.minutes(closes).alias("close_min"),
        )
    )


def business_open_flags(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Flag whether each open business has any hours, and on which weekdays it is open at ``time``.

    All weekday flags are false if ``time`` is not in ``H:M`` format.
    """
    day_flags = (
        coalesce(array_contains("open_then", col(f"hours.{day}")), lit(False)).alias(
            day
        )
        for day in WEEKDAYS
    )
    return (
        read_open_listings(spark, data_dir)
        .withColumn("open_then", schedule.schedules_open_at(time))
        .select(
            "business_id", schedule.has_any_schedule().alias("has_hours"), *day_flags
        )
    )


def open_past_rollup(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Count businesses open at ``time`` per weekday, rolled up from postal code to city, state and grand total."""
    area_counts = count_open_at(read_open_listings(spark, data_dir), AREA_KEYS, time)
    return roll_up_places(area_counts, ["business_count", *WEEKDAYS])


def open_after_midnight(
    spark: SparkSession, data_dir: str, time: str = "01:00"
) -> DataFrame:
    """Count businesses open at ``time`` per city and calendar day.

    Unlike the standard report, this includes overnight hours from the previous day, treats equal opening
    and closing times as open 24 hours, and ignores schedules with out-of-range times.
    """
    target_time = schedule.parse_clock(time)

    def build_open_flags(span: Column) -> Column:
        opens, closes = span["opens"], span["closes"]
        is_overnight = closes <= opens
        closes_later = closes > target_time
        return struct(
            ((opens <= target_time) & (closes_later | is_overnight)).alias("same_day"),
            (is_overnight & closes_later).alias("next_day"),
        )

    counts = (
        count_if(
            get("week", i)["same_day"] | get("week", (i - 1) % 7)["next_day"]
        ).alias(day)
        for i, day in enumerate(WEEKDAYS)
    )
    return (
        read_open_listings(spark, data_dir)
        .withColumn("week", schedule.map_valid_spans(build_open_flags))
        .groupBy(*CITY_KEYS)
        .agg(*counts)
    )


def open_by_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses open at the start of each hour, per city and weekday."""
    start_hour, stop_hour = (
        ceil(col(bound) / 60).cast("int") for bound in ("start", "stop")
    )
    return (
        count_open_by_interval(read_open_listings(spark, data_dir), CITY_KEYS)
        .filter(start_hour < stop_hour)
        .select(
            *CITY_KEYS,
            explode(sequence(start_hour, stop_hour - 1)).alias("hour_of_day"),
            *WEEKDAYS,
        )
    )


def peak_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest minute at which the most businesses are open, per city and weekday."""
    peak_aggs = (
        F.min(struct(negative(day).alias("negated"), "start")).alias(day)
        for day in WEEKDAYS
    )
    peaks = (
        count_open_by_interval(read_open_listings(spark, data_dir), CITY_KEYS)
        .groupBy("city", "state")
        .agg(*peak_aggs)
    )
    peak_time = schedule.padded(schedule.minute_to_clock(col("peak.start")))
    return (
        unpivot_weekdays(peaks, "peak")
        .select(
            *CITY_KEYS,
            "weekday",
            peak_time.alias("peak_time"),
            negative("peak.negated").alias("open_count"),
        )
        .filter("open_count > 0")
    )


def area_closed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals, in minutes from Monday 00:00, when no business in a postal area is open."""
    return find_coverage_gaps(read_open_listings(spark, data_dir), AREA_KEYS)
