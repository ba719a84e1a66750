"""Reports that relate opening hours to reviews, by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    nullifzero,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from shopclock.domain import AREA_KEYS, CITY_KEYS, LATE_TIME
from shopclock.functions import schedule, utc
from shopclock.operators.joins import SALT_COLUMN, assign_slices, replicate_for_salts
from shopclock.operators.ranking import best_business
from shopclock.operators.votes import sum_votes, with_vote_counts_or_zero
from shopclock.plans.inputs import read_open_listings
from shopclock.sources.tables import read_table


def area_scorecard(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Summarize each postal area's business count, Sunday closures, late opening and cool votes."""
    listings = read_open_listings(spark, data_dir).withColumns(
        {
            "skips_sunday": isnull("hours.sunday"),
            "is_late": schedule.is_open_any_day(time),
        }
    )
    return (
        with_vote_counts_or_zero(listings, read_table(spark, data_dir, "reviews"))
        .groupBy(*AREA_KEYS)
        .agg(
            count("*").alias("business_count"),
            count_if("skips_sunday").alias("no_sunday"),
            count_if("is_late").alias("open_late"),
            (count_if("is_late") / count("*")).alias("late_share"),
            F.sum("cool_count").alias("area_cool"),
            best_business(nullifzero("cool_count")).alias("coolest_id"),
        )
    )


def late_vs_early_reviews(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Compare stars and cool votes per city by whether a business is open at ``time`` (default 21:00) on any day."""
    valid_stars = when(col("stars").between(1, 5), col("stars"))
    per_business = (
        read_table(spark, data_dir, "reviews")
        .groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            count(valid_stars).alias("ratings"),
            F.sum(valid_stars).alias("star_sum"),
            sum_votes(),
        )
    )
    return (
        read_open_listings(spark, data_dir)
        .withColumn("open_late", schedule.is_open_any_day(time))
        .join(per_business, "business_id", "left")
        .groupBy(*CITY_KEYS, "open_late")
        .agg(
            count("*").alias("business_count"),
            zeroifnull(F.sum("reviews")).alias("review_rows"),
            try_divide(F.sum("star_sum"), F.sum("ratings")).alias("mean_stars"),
            try_divide(F.sum("cool_count"), F.sum("reviews")).alias("cool_per_review"),
        )
    )


def reviews_during_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's reviews written during opening hours and those written on a day without hours.

    Each review is shuffled once, projected to its business and time of week. Skewed businesses are
    salted by each review's row index in its file, so even duplicate reviews are spread across tasks.
    """
    review_time = col("date")
    reviews = read_table(spark, data_dir, "reviews").filter(
        "date IS NOT NULL AND business_id IS NOT NULL"
    )
    weekly_hours = read_open_listings(spark, data_dir).select(
        "business_id",
        *CITY_KEYS,
        schedule.map_week(schedule.span_of).alias("spans"),
        transform(
            schedule.weekly_schedules(), lambda day_hours: day_hours.isNull()
        ).alias("is_closed"),
    )
    review_counts = reviews.groupBy("business_id").count()
    review_events = reviews.select(
        "business_id",
        weekday(utc.date_of(review_time)).alias("day"),
        utc.minute_of_day(review_time).alias("minute"),
        col("_metadata.row_index").alias("position"),
    )
    was_open = schedule.is_open_at(
        get("spans", "day"), schedule.minute_to_clock(col("minute"))
    )
    return (
        assign_slices(
            review_events,
            review_counts,
            ["business_id"],
            size="count",
            spread_by="position",
        )
        .join(
            replicate_for_salts(
                weekly_hours.join(review_counts, "business_id"), "count"
            ),
            ["business_id", SALT_COLUMN],
        )
        .groupBy(*CITY_KEYS)
        .agg(
            count("*").alias("review_rows"),
            count_if(was_open).alias("while_open"),
            count_if(get("is_closed", "day")).alias("on_closed_day"),
        )
    )
