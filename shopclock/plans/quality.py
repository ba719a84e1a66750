"""Data quality checks for listings and reviews that are dropped from the reports or distort them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    negative,
    struct,
)

from shopclock.domain import CITY_KEYS, LATE_TIME, WEEKDAYS
from shopclock.functions import schedule
from shopclock.functions.names import normalize_name
from shopclock.operators.joins import join_null_safe
from shopclock.operators.listings import explode_by_day, filter_active_businesses
from shopclock.operators.open_counts import count_open_at
from shopclock.operators.votes import sum_votes
from shopclock.plans.inputs import read_open_listings
from shopclock.sources.tables import read_table


def malformed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily schedules that are unparseable or out of range, with the reason."""
    return (
        explode_by_day(
            read_table(spark, data_dir, "businesses").filter("hours IS NOT NULL")
        )
        .select(
            "business_id",
            "weekday",
            "schedule",
            schedule.validation_error(col("schedule")).alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and cool votes that the reports drop because their business id has no listing."""
    review_totals = (
        read_table(spark, data_dir, "reviews")
        .groupBy("business_id")
        .agg(count("*").alias("review_rows"), sum_votes())
    )
    return review_totals.join(
        read_table(spark, data_dir, "businesses"), "business_id", "left_anti"
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city across report rows, and map each to the most common spelling.

    Listings are aggregated by spelling first, so only distinct spellings are normalized and compared.
    """
    spellings = (
        read_table(spark, data_dir, "businesses")
        .filter("trim(city) <> ''")
        .groupBy(*CITY_KEYS)
        .agg(count("*").alias("business_count"))
        .withColumn("folded", normalize_name(col("city")))
    )
    city_window = Window.partitionBy("state", "folded")
    canonical_city = min_by("city", struct(negative("business_count"), "city"))
    return (
        spellings.withColumns(
            {
                "usual_city": canonical_city.over(city_window),
                "spellings": count("*").over(city_window),
            }
        )
        .filter("spellings > 1")
        .drop("folded", "spellings")
    )


def open_past_by_usual_city(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Count businesses open at ``time``, grouping each city's variants under its most common spelling.

    ``spellings`` is the number of standard report rows merged into each output row.
    """
    counts_by_spelling = count_open_at(
        read_open_listings(spark, data_dir), CITY_KEYS, time
    )
    city_lookup = city_spelling_variants(spark, data_dir).drop("business_count")
    return (
        join_null_safe(counts_by_spelling, city_lookup, CITY_KEYS, "left")
        .groupBy("state", coalesce("usual_city", "city").alias("city"))
        .agg(
            count("*").alias("spellings"), *(F.sum(day).alias(day) for day in WEEKDAYS)
        )
    )


def hours_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active businesses per city with null hours, no schedule on any day, or no schedule on each weekday."""
    has_hours = isnotnull("hours")
    return (
        filter_active_businesses(read_table(spark, data_dir, "businesses"))
        .groupBy(*CITY_KEYS)
        .agg(
            count("*").alias("business_count"),
            count_if(~has_hours).alias("no_hours"),
            count_if(has_hours & ~schedule.has_any_schedule()).alias("empty_week"),
            *(
                count_if(has_hours & isnull(f"hours.{day}")).alias(f"closed_{day}")
                for day in WEEKDAYS
            ),
        )
    )
