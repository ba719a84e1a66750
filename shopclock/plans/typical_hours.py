"""Typical business hours by location, category and chain, and the businesses that deviate from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode_outer,
    get,
    min_by,
    negative,
    nullifzero,
    struct,
    when,
)

from shopclock.domain import AREA_KEYS, LATE_TIME, WEEKDAYS
from shopclock.functions import schedule
from shopclock.functions.evaluation import evaluate_once
from shopclock.functions.names import parse_categories
from shopclock.operators.joins import join_group_summary
from shopclock.operators.listings import (
    explode_by_day,
    explode_by_schedule,
    explode_entries,
    sums_by_weekday,
    unpivot_weekdays,
)
from shopclock.operators.percentiles import (
    OPENING,
    OPENING_AND_CLOSING,
    nearest_rank,
    explode_percentiles,
    histogram_percentiles,
    time_histogram,
)
from shopclock.operators.ranking import reorder_sort_keys
from shopclock.operators.rollup import roll_up_places
from shopclock.plans.inputs import read_open_listings
from shopclock.runtime import checkpoint


def time_percentiles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 95th-percentile opening and closing times per postal code, city, state and overall.

    Histograms are additive, unlike percentiles, so one pass over the listings gives exact results at every level.
    """
    place_keys = ["level", *AREA_KEYS]
    area_histogram = time_histogram(read_open_listings(spark, data_dir), AREA_KEYS)
    # Repartition by place so the percentile ranking and the opening/closing pivot share one shuffle.
    rollup_histogram = roll_up_places(
        area_histogram, WEEKDAYS, within=["kind", "time"]
    ).repartition(*place_keys)
    percentiles = histogram_percentiles(
        rollup_histogram, ["kind", *place_keys], "time", WEEKDAYS
    )
    time_cols = (
        schedule.padded(_first_value_for_kind(kind, get("times", i))).alias(
            f"{kind}_{name}"
        )
        for kind in OPENING_AND_CLOSING
        for i, name in enumerate(("p50", "p95"))
    )
    return (
        unpivot_weekdays(percentiles, "times")
        .groupBy(*place_keys, "weekday")
        .agg(*time_cols)
    )


def state_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 95th-percentile opening and closing times, in minutes, per state and weekday.

    Results are exact. Times have such low cardinality that a histogram is cheaper than a quantile sketch.
    """
    keys = ["state", "weekday", "kind"]
    histogram = (
        unpivot_weekdays(
            time_histogram(read_open_listings(spark, data_dir), ["state"]), "ranked"
        )
        .filter("time IS NOT NULL AND ranked > 0")
        .withColumn("time", schedule.minutes(col("time")))
    )
    return histogram_percentiles(histogram, keys, "time", ["ranked"]).select(
        *keys,
        col("ranked_total").alias("time_count"),
        get("ranked", 0).alias("minutes_p50"),
        get("ranked", 1).alias("minutes_p95"),
    )


def closing_percentiles_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing-time percentiles per postal area, in minutes, ranking closings after midnight last."""
    _, closing_minute = schedule.minute_range(col("span"))
    spans = explode_by_schedule(read_open_listings(spark, data_dir))
    histogram = spans.groupBy(*AREA_KEYS, closing_minute.alias("minute")).agg(
        *sums_by_weekday()
    )
    return explode_percentiles(
        histogram_percentiles(histogram, AREA_KEYS, "minute", WEEKDAYS),
        AREA_KEYS,
        show=lambda minute: minute,
    )


def weekly_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile of weekly open minutes per postal area."""
    return (
        read_open_listings(spark, data_dir)
        .withColumn(
            "weekly_minutes", evaluate_once(schedule.weekly_minutes(), nullifzero)
        )
        .groupBy(*reorder_sort_keys(AREA_KEYS))
        .agg(
            count("weekly_minutes").alias("business_count"),
            nearest_rank("weekly_minutes").alias("ranked"),
        )
        .filter("business_count > 0")
        .select(
            *AREA_KEYS,
            "business_count",
            get("ranked", 0).alias("minutes_p50"),
            get("ranked", 1).alias("minutes_p95"),
        )
    )


def category_hours_summary(
    spark: SparkSession, data_dir: str, time: str = LATE_TIME
) -> DataFrame:
    """Compute median opening and closing times and the number open at ``time``, per category and weekday."""
    listings = read_open_listings(spark, data_dir).withColumn(
        "categories", parse_categories(col("categories"))
    )
    span_counts = (
        explode_by_schedule(listings)
        .filter(schedule.is_whole(col("schedule")))
        .withColumn("category", explode_outer("categories"))
        .filter("category IS NOT NULL")
        .groupBy("category", "span")
        .agg(*sums_by_weekday())
    )
    # Encode the open-late flag as a third measure (1 or null) so one histogram covers all three.
    span = col("span")
    is_open_late = schedule.is_open_at(span, schedule.parse_clock(time))
    measures = {
        "opening": span["opens"],
        "closing": span["closes"],
        "late": when(is_open_late, 1),
    }
    keys = ["kind", "weekday", "category"]
    histogram = (
        unpivot_weekdays(span_counts, "listings")
        .filter("listings > 0")
        .select("*", explode_entries(measures, "kind", "value"))
        .groupBy(*keys, "value")
        .agg(F.sum("listings").alias("listings"))
    )
    median = get("listings", 0)
    total = col("listings_total")
    return (
        histogram_percentiles(
            histogram.repartition("category", "weekday"),
            keys,
            "value",
            ["listings"],
            [0.5],
        )
        .groupBy("category", "weekday")
        .agg(
            _first_value_for_kind("opening", total).alias("business_count"),
            _first_value_for_kind("late", total).alias("open_late"),
            schedule.padded(_first_value_for_kind("opening", median)).alias(
                "median_opening"
            ),
            schedule.padded(_first_value_for_kind("closing", median)).alias(
                "median_closing"
            ),
        )
    )


def latest_openers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses that open at or after their area's 95th percentile and later than its median."""
    listings = read_open_listings(spark, data_dir)
    histogram = time_histogram(listings, AREA_KEYS, OPENING)
    percentiles = histogram_percentiles(
        histogram,
        AREA_KEYS,
        "time",
        WEEKDAYS,
        also=[F.sum("monday").alias("business_count")],
    )
    area_stats = checkpoint(
        percentiles.select(
            *AREA_KEYS, "business_count", array(*WEEKDAYS).alias("usual")
        )
    )
    openings = listings.select(
        "business_id", *AREA_KEYS, schedule.map_week(schedule.opening).alias("openings")
    )
    daily_values = arrays_zip("openings", "usual")
    time_cols = {
        "opening": col("today.openings"),
        "area_p50": get("today.usual", 0),
        "area_p95": get("today.usual", 1),
    }
    return (
        explode_by_day(
            join_group_summary(openings, area_stats, AREA_KEYS, size="business_count"),
            daily_values,
            "today",
        )
        .filter(
            (time_cols["opening"] >= time_cols["area_p95"])
            & (time_cols["opening"] > time_cols["area_p50"])
        )
        .select(
            "business_id",
            "weekday",
            *AREA_KEYS,
            *(schedule.padded(time).alias(name) for name, time in time_cols.items()),
        )
    )


def chain_hours_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches whose hours on a weekday differ from their chain's most frequent hours.

    Businesses with the same name form a chain. Most have a unique name and are filtered out before parsing hours.
    """
    named_listings = (
        read_open_listings(spark, data_dir)
        .filter("name IS NOT NULL")
        .select("business_id", "name", "hours")
    )
    chain_sizes = (
        named_listings.groupBy("name")
        .agg(count("*").alias("chain_size"))
        .filter("chain_size > 1")
    )
    branches = checkpoint(
        join_group_summary(named_listings, chain_sizes, ["name"], size="chain_size")
    )
    daily_modes = (
        struct(
            min_by("span", struct(negative(day), "span")).alias("span"),
            F.sum(day).alias("branches"),
        )
        for day in WEEKDAYS
    )
    chain_hours = (
        explode_by_schedule(branches)
        .filter(schedule.is_whole(col("schedule")))
        .groupBy("name", "chain_size", "span")
        .agg(*sums_by_weekday())
        .groupBy("name", "chain_size")
        .agg(array(*daily_modes).alias("usual"))
    )
    span = col("span")
    usual_hours = get("usual", "day")
    return (
        explode_by_day(
            join_group_summary(branches, chain_hours, ["name"], size="chain_size")
        )
        .withColumn("span", schedule.span_of(col("schedule")))
        .filter(span != usual_hours["span"])
        .select(
            "business_id",
            "weekday",
            "name",
            schedule.format_span(span).alias("schedule"),
            schedule.format_span(usual_hours["span"]).alias("usual_schedule"),
            usual_hours["branches"].alias("branches"),
        )
    )


def _first_value_for_kind(kind: str, value: Column) -> Column:
    """Build an aggregate that selects ``value`` from the group's single row of the given ``kind``."""
    return F.max(when(col("kind") == kind, value))
