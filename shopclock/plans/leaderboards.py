"""Business rankings by vote count. Duplicate review rows are counted, and ties go to the smallest business id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    first,
    get,
    lit,
    row_number,
    try_divide,
    when,
    year,
    zeroifnull,
)

from shopclock.domain import AREA_KEYS, CITY_KEYS, LATE_TIME, VOTE_KINDS
from shopclock.functions import schedule, utc
from shopclock.functions.names import parse_categories
from shopclock.operators.joins import join_group_summary
from shopclock.operators.listings import explode_by_day, filter_closed_on
from shopclock.operators.percentiles import value_percentiles
from shopclock.operators.ranking import best_per_group, rank_in_group, top_per_group
from shopclock.operators.votes import (
    sum_votes,
    aggregate_votes,
    with_vote_counts_or_zero,
)
from shopclock.plans.inputs import read_cool_listings, read_open_listings
from shopclock.runtime import checkpoint
from shopclock.sources.tables import read_table


def business_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and sum cool, useful and funny votes per reviewed business, including unlisted ones."""
    return (
        read_table(spark, data_dir, "reviews")
        .groupBy("business_id")
        .agg(
            F.count("*").alias("review_rows"), *(sum_votes(kind) for kind in VOTE_KINDS)
        )
    )


def coolest_per_city(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` businesses by cool votes in each city."""
    return top_per_group(
        read_cool_listings(spark, data_dir), CITY_KEYS, "cool_count", count
    )


def coolest_ties(
    spark: SparkSession, data_dir: str, closed_day: str = "sunday"
) -> DataFrame:
    """Return businesses tied for first in the coolest-business report; ``chosen`` flags the one it selects."""
    candidates = filter_closed_on(read_cool_listings(spark, data_dir), closed_day)
    scored = checkpoint(candidates.select("business_id", *AREA_KEYS, "cool_count"))
    tie_groups = scored.groupBy(*AREA_KEYS, "cool_count").agg(
        F.count("*").alias("tied"), F.min("business_id").alias("pick")
    )
    rank_window = Window.partitionBy(*AREA_KEYS).orderBy(desc("cool_count"))
    ranked_groups = tie_groups.withColumn("is_top", row_number().over(rank_window) == 1)
    return (
        join_group_summary(
            scored, ranked_groups, [*AREA_KEYS, "cool_count"], size="tied"
        )
        .filter("is_top AND tied > 1")
        .select(
            "business_id",
            *AREA_KEYS,
            "cool_count",
            "tied",
            (col("business_id") == col("pick")).alias("chosen"),
        )
    )


def coolest_margins(
    spark: SparkSession, data_dir: str, closed_day: str = "sunday"
) -> DataFrame:
    """Return each winner of the coolest-business report with its runner-up, if any, and its ``lead`` in votes."""
    candidates = filter_closed_on(read_cool_listings(spark, data_dir), closed_day)

    def get_value_at(position: int, column: str) -> Column:
        return F.max(when(col("position") == position, col(column)))

    return (
        top_per_group(candidates, AREA_KEYS, "cool_count", 2)
        .groupBy(*AREA_KEYS)
        .agg(
            get_value_at(1, "business_id").alias("business_id"),
            get_value_at(1, "cool_count").alias("cool_count"),
            get_value_at(2, "business_id").alias("runner_up_id"),
            (
                get_value_at(1, "cool_count")
                - zeroifnull(get_value_at(2, "cool_count"))
            ).alias("lead"),
        )
    )


def coolest_by_closed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coolest business per postal area and weekday, among those with no hours that day."""
    closed = explode_by_day(read_cool_listings(spark, data_dir)).filter(
        "schedule IS NULL"
    )
    return best_per_group(closed, [*AREA_KEYS, "weekday"], "cool_count")


def coolest_open_late(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Return the coolest business per city and weekday, among those open at ``time``."""
    listings = read_cool_listings(spark, data_dir).withColumn(
        "open_then", schedule.schedules_open_at(time)
    )
    open_late = explode_by_day(listings).filter(
        coalesce(array_contains("open_then", col("schedule")), lit(False))
    )
    return best_per_group(open_late, [*CITY_KEYS, "weekday"], "cool_count")


def top_business_by_vote_kind(
    spark: SparkSession, data_dir: str, closed_day: str = "sunday"
) -> DataFrame:
    """Return the top business per postal area and vote kind, among those with no hours on ``closed_day``."""
    totals = aggregate_votes(read_table(spark, data_dir, "reviews"), VOTE_KINDS)
    scored = (
        filter_closed_on(read_open_listings(spark, data_dir), closed_day)
        .join(totals.toDF("business_id", *VOTE_KINDS), "business_id")
        .unpivot(["business_id", *AREA_KEYS], VOTE_KINDS, "vote_kind", "vote_count")
        .filter("vote_count > 0")
    )
    return best_per_group(scored, [*AREA_KEYS, "vote_kind"], "vote_count")


def coolest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coolest business per city and category, with the number of businesses ranked."""
    category = explode(parse_categories(col("categories")))
    scored = read_cool_listings(spark, data_dir).withColumn("category", category)
    return best_per_group(
        scored,
        [*CITY_KEYS, "category"],
        "cool_count",
        F.count("*").alias("competitors"),
    )


def coolest_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coolest business per city and UTC review year, and whether it also led the previous year."""
    dated_reviews = (
        read_table(spark, data_dir, "reviews")
        .filter("date IS NOT NULL")
        .withColumn("review_year", year(utc.date_of(col("date"))))
    )
    scored = read_open_listings(spark, data_dir).join(
        aggregate_votes(dated_reviews, per=["review_year"]), "business_id"
    )
    previous_year_window = (
        Window.partitionBy(*CITY_KEYS).orderBy("review_year").rangeBetween(-1, -1)
    )
    is_repeat_winner = equal_null(
        first("business_id").over(previous_year_window), "business_id"
    )
    return best_per_group(scored, [*CITY_KEYS, "review_year"], "cool_count").withColumn(
        "kept_title", is_repeat_winner
    )


def cool_rank_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open businesses by cool votes within each city and compute their share of the city total."""
    listings = read_open_listings(spark, data_dir).select("business_id", *CITY_KEYS)
    scored = checkpoint(
        with_vote_counts_or_zero(listings, read_table(spark, data_dir, "reviews"))
    )
    return rank_in_group(scored, CITY_KEYS, "cool_count").select(
        "business_id",
        *CITY_KEYS,
        "cool_count",
        col("rank").alias("city_rank"),
        try_divide("cool_count", "group_total").alias("cool_share"),
    )


def cool_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile of cool votes per business in each city."""
    return value_percentiles(
        read_cool_listings(spark, data_dir), CITY_KEYS, "cool_count"
    ).select(
        *CITY_KEYS,
        col("ranked_total").alias("business_count"),
        get("ranked", 0).alias("cool_p50"),
        get("ranked", 1).alias("cool_p95"),
    )
