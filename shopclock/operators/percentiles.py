"""Exact nearest-rank percentiles: the ``ceil(p * n)``-th smallest of ``n`` values, without interpolation.

A group's rows are never buffered or sorted. Values are pre-aggregated before the shuffle, so a task
sees only a group's distinct values, regardless of group size (at most 10,000 for times). The
histograms are additive, so rollups can reuse them and incremental jobs can apply deltas to them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from shopclock.domain import MEDIAN_AND_P95, WEEKDAYS
from shopclock.functions import schedule
from shopclock.operators.listings import (
    explode_by_schedule,
    explode_entries,
    sums_by_weekday,
)
from shopclock.operators.ranking import reorder_sort_keys

# Maps each kind of time to a function that extracts it from a schedule as a small integer.
TimeKinds = Mapping[str, Callable[[Column], Column]]

OPENING: TimeKinds = {"opening": schedule.opening}
CLOSING: TimeKinds = {"closing": schedule.closing}
OPENING_AND_CLOSING: TimeKinds = {**OPENING, **CLOSING}


def validate_percentiles(percentiles: Sequence[float]) -> list[float]:
    """Check that each percentile is in (0, 1] and return them deduplicated, preserving order."""
    if not percentiles or not all(0 < p <= 1 for p in percentiles):
        raise ValueError(
            f"need one or more percentiles in (0, 1], got {list(percentiles)}"
        )
    return list(dict.fromkeys(float(p) for p in percentiles))


def time_percentiles(
    listings: DataFrame,
    keys: Sequence[str],
    kinds: TimeKinds = OPENING_AND_CLOSING,
    percentiles: Sequence[float] = MEDIAN_AND_P95,
    show: Callable[[Column], Column] = schedule.padded,
) -> DataFrame:
    """Compute percentiles of the listings' times, with one row per ``kind``, group and ``p``.

    Times are formatted as ``HH:MM`` by default. A weekday is null if the group has no time for it.
    """
    percentiles_df = histogram_percentiles(
        time_histogram(listings, keys, kinds),
        ["kind", *keys],
        "time",
        WEEKDAYS,
        percentiles,
    )
    return explode_percentiles(percentiles_df, ["kind", *keys], percentiles, show)


def value_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float] = MEDIAN_AND_P95,
) -> DataFrame:
    """Compute each group's percentile array ``ranked`` and value count ``ranked_total`` for any sortable column."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("ranked"))
    return histogram_percentiles(histogram, keys, value_col, ["ranked"], percentiles)


def time_histogram(
    listings: DataFrame,
    keys: Sequence[str],
    kinds: TimeKinds = OPENING_AND_CLOSING,
    weight: Column | int = 1,
) -> DataFrame:
    """Count listings per group, ``kind`` and ``time``, in the columns ``monday`` to ``sunday``.

    Days without a time are counted under a null time, so no group is dropped.
    """
    times = {
        kind: extract_time(col("schedule")) for kind, extract_time in kinds.items()
    }
    return (
        explode_by_schedule(listings)
        .select("*", explode_entries(times, "kind", "time"))
        .groupBy(*keys, "kind", "time")
        .agg(*sums_by_weekday(weight))
    )


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    percentiles: Sequence[float] = MEDIAN_AND_P95,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute percentiles of ``value_col`` per group, weighted by each of the histogram's ``count_cols``.

    Each count column becomes an array with one entry per percentile; entries are null if the group
    has no values. ``<column>_total`` holds the number of values. ``also`` lists extra aggregates.
    """
    fractions = [lit(p) for p in validate_percentiles(percentiles)]
    value_window = Window.partitionBy(*reorder_sort_keys(keys)).orderBy(value_col)
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_value = isnotnull(value_col)
    window_exprs = {}
    agg_exprs = []
    for count_col in count_cols:
        non_null_count = F.sum(when(has_value, col(count_col)).otherwise(0))
        window_exprs[f"{count_col}_reached"] = non_null_count.over(cumulative_window)
        window_exprs[f"{count_col}_total"] = non_null_count.over(group_window)
        cumulative_count, total = col(f"{count_col}_reached"), col(f"{count_col}_total")
        candidate = when(col(count_col) > 0, col(value_col))
        percentile_exprs = (
            F.min(when(cumulative_count >= total * p, candidate)) for p in fractions
        )
        agg_exprs += [
            array(*percentile_exprs).alias(count_col),
            F.max(total).alias(f"{count_col}_total"),
        ]
    return histogram.withColumns(window_exprs).groupBy(*keys).agg(*agg_exprs, *also)


def nearest_rank(column: str, percentiles: Sequence[float] = MEDIAN_AND_P95) -> Column:
    """Return the percentiles of a low-cardinality integer column as a single aggregate, as streaming requires.

    Spark keeps the histogram in the aggregation buffer. For a full week this is slower than
    :func:`histogram_percentiles`.
    """
    fractions = ", ".join(f"{p!r}D" for p in validate_percentiles(percentiles))
    return expr(
        f"percentile_disc(array({fractions})) WITHIN GROUP (ORDER BY {column})"
    ).cast("array<int>")


def explode_percentiles(
    percentiles_df: DataFrame,
    keep_cols: Sequence[str],
    percentiles: Sequence[float] = MEDIAN_AND_P95,
    show: Callable[[Column], Column] = schedule.padded,
) -> DataFrame:
    """Explode the percentile arrays in ``monday`` to ``sunday`` into one row per ``p``."""
    exploded_percentiles = posexplode(lit(validate_percentiles(percentiles))).alias(
        "_position", "p"
    )
    day_cols = (show(get(day, "_position")).alias(day) for day in WEEKDAYS)
    return percentiles_df.select("*", exploded_percentiles).select(
        *keep_cols, "p", *day_cols
    )
