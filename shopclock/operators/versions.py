"""Operators for versioned records: update batches, latest versions and validity periods."""

import math
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopclock.runtime import get_shuffle_partitions


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_buckets: int
) -> list[int]:
    """Return inclusive upper bounds, in microseconds, of up to ``num_buckets`` time ranges with similar row counts."""
    if num_buckets < 1:
        raise ValueError(f"need at least one span of {time_col}, not {num_buckets}")
    micros = unix_micros(time_col)
    fractions = [i / num_buckets for i in range(1, num_buckets + 1)]
    bounds, max_time = df.agg(
        percentile_approx(micros, fractions), F.max(micros)
    ).first()
    return (
        []
        if max_time is None
        else sorted({*(bound for bound in bounds[:-1] if bound < max_time), max_time})
    )


def split_into_batches(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the updates into up to ``num_batches`` batches by ``received_at``, oldest first."""
    pending = updates
    for cutoff in compute_time_boundaries(updates, "received_at", num_batches):
        within_cutoff = col("received_at") <= timestamp_micros(lit(cutoff))
        yield pending.filter(within_cutoff)
        pending = updates.filter(~within_cutoff)


def get_old_and_new_rows(
    existing: DataFrame, updates: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the existing row ``old``, if any, and the latest row ``new`` for each key that an update changes.

    Rows are ordered by ``order_cols``, nulls first. Late or duplicate updates that are no newer than the
    existing row produce no output. Each task shuffles one row per key, regardless of the number of updates.
    """
    row = struct(*existing.columns)
    return (
        existing.withColumn("old", row)
        .unionByName(updates.select(*existing.columns), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            any_value("old", True).alias("old"),
            max_by(row, struct(*order_cols)).alias("new"),
        )
        .filter(~equal_null("old", "new"))
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive versions with equal ``tracked_cols`` into SCD Type 2 rows.

    Each row spans ``valid_from`` to ``valid_to``. A key must have at most one version per ``time_col``
    value, and a null time sorts first. To avoid sorting a key's full history in one task, runs are
    detected within time buckets of similar row counts, and only the first and last run of each
    bucket are compared across buckets.
    """
    bucket_window = Window.partitionBy(key, "_era").orderBy(time_col)
    same_as_previous = equal_null(lag("_state").over(bucket_window), "_state")
    next_time = lead(time_col).over(bucket_window)
    is_inner_run = (row_number().over(bucket_window) > 1) & next_time.isNotNull()
    runs = (
        _with_time_buckets(versions, time_col)
        .withColumn("_state", struct(*tracked_cols))
        .withColumn("_repeats", same_as_previous)
        .filter("NOT _repeats")
        .withColumns({"_next": next_time, "_alone": when(is_inner_run, col(time_col))})
    )

    merge_window = Window.partitionBy(key, "_alone").orderBy(time_col)
    continues = isnull("_next") & equal_null(
        lead("_state").over(merge_window), "_state"
    )
    starts_period = ~lag("_goes_on", default=False).over(merge_window)
    return (
        runs.withColumns(
            {
                "_goes_on": continues,
                "valid_to": coalesce("_next", lead(time_col).over(merge_window)),
            }
        )
        .withColumn("_start", when(starts_period, col(time_col)))
        .withColumn("valid_from", F.max("_start").over(merge_window))
        .filter("NOT _goes_on")
        .select(key, "valid_from", "valid_to", "_state.*")
    )


def _with_time_buckets(df: DataFrame, time_col: str) -> DataFrame:
    bounds = compute_time_boundaries(
        df, time_col, 4 * get_shuffle_partitions(df.sparkSession)
    )
    splits = sorted({-math.inf, *map(float, bounds or [0]), math.inf})
    with_micros = df.withColumn(
        "_instant", coalesce(unix_micros(time_col), lit(-math.inf))
    )
    return Bucketizer(splits=splits, inputCol="_instant", outputCol="_era").transform(
        with_micros
    )
