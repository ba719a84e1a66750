"""Count open listings at a given time or across the day, and find gaps in opening-hours coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lead,
    lit,
    stack,
    struct,
    when,
)

from shopclock.domain import LATE_TIME, MINUTES_PER_DAY, MINUTES_PER_WEEK, WEEKDAYS
from shopclock.functions import schedule
from shopclock.operators.listings import (
    applies_on,
    explode_by_schedule,
    sums_by_weekday,
)
from shopclock.operators.ranking import reorder_sort_keys


def count_open_at(
    listings: DataFrame,
    keys: Sequence[str],
    time: str = LATE_TIME,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's ``business_count`` and the number open at ``time`` on ``monday`` to ``sunday``.

    Groups with no open listings are kept with open counts of zero. A time not in ``H:M`` format matches nothing.
    Each listing contributes ``weight`` to the counts; use -1 to retract a previously counted listing.
    """
    is_open = schedule.is_open_at(col("span"), schedule.parse_clock(time))
    business_count = F.sum(when(applies_on("monday"), weight)).alias("business_count")
    return (
        explode_by_schedule(listings)
        .withColumn("_open", when(is_open, weight).otherwise(0))
        .groupBy(*keys)
        .agg(business_count, *sums_by_weekday(col("_open")))
    )


def count_open_by_interval(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each group's day into minute intervals ``[start, stop)`` with constant open counts.

    ``monday`` to ``sunday`` match :func:`count_open_at` for any minute in the interval. Opening and
    closing events are pre-aggregated per minute before the shuffle, so a group has at most 1,440 rows.
    """
    opens, closes = schedule.same_day_range(col("span"))
    midnight_event = lit(0), lit(0)
    events = stack(lit(3), *midnight_event, opens, lit(1), closes, lit(-1)).alias(
        "start", "change"
    )
    window = Window.partitionBy(*reorder_sort_keys(keys)).orderBy("start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        explode_by_schedule(listings)
        .select("*", events)
        .filter(col("start") < MINUTES_PER_DAY)
        .groupBy(*keys, "start")
        .agg(*sums_by_weekday(col("change")))
        .select(
            *keys,
            "start",
            lead("start", default=MINUTES_PER_DAY).over(window).alias("stop"),
            *(F.sum(day).over(cumulative_window).alias(day) for day in WEEKDAYS),
        )
    )


def find_coverage_gaps(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's minute-of-week intervals ``[gap_start, gap_end)`` that no valid schedule covers.

    Overnight hours extend into the next day, and Sunday wraps around to Monday. Only the longest
    schedule per opening minute is shuffled, so a group has at most 1,440 rows.
    """
    opens, closes = schedule.minute_range(col("span"))
    is_valid_interval = schedule.is_valid_schedule(col("schedule")) & (opens < closes)
    longest_spans = (
        explode_by_schedule(listings)
        .withColumns({"opens": opens, "closes": when(is_valid_interval, closes)})
        .groupBy(*keys, "opens")
        .agg(
            *(
                F.max(when(applies_on(day), col("closes"))).alias(day)
                for day in WEEKDAYS
            )
        )
        .repartition(*keys)
    )

    def make_interval(start: Column, stop: Column) -> Column:
        return struct(start.alias("start"), stop.alias("stop"))

    day_offsets = zip(
        WEEKDAYS, range(0, MINUTES_PER_WEEK, MINUTES_PER_DAY), strict=True
    )
    daily_intervals = (
        make_interval(col("opens") + offset, col(day) + offset)
        for day, offset in day_offsets
    )
    # Sunday's wraparound interval is usually empty, but it anchors every group's week at minute 0.
    wraparound = make_interval(
        lit(0), greatest(col("sunday") - MINUTES_PER_DAY, lit(0))
    )
    window = Window.partitionBy(*reorder_sort_keys(keys)).orderBy("start")
    return (
        longest_spans.select(*keys, inline(array(wraparound, *daily_intervals)))
        .filter("stop IS NOT NULL")
        .select(
            *keys,
            F.max("stop")
            .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            .alias("gap_start"),
            lead("start", default=MINUTES_PER_WEEK).over(window).alias("gap_end"),
        )
        .filter("gap_start < gap_end")
    )
