"""Compute per-group running totals in a seeded random order, without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from shopclock.runtime import get_shuffle_partitions

RANGES_PER_PARTITION = 8


def total_before(
    rows: DataFrame, group: str, draw: str, weight: Column, *tie_breaks: str
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``weight`` within each ``group``, ordered by ``draw``.

    ``draw`` is a 64-bit hash, so its leading bits split a group of any size into evenly sized ranges. Each range
    is sorted independently, and only the range totals are combined per group. ``group`` must not be null.
    """
    range_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    bucketed = rows.withColumns(
        {"_stretch": shiftright(draw, 64 - range_bits), "_weight": weight}
    )
    range_offsets = (
        bucketed.groupBy(group, "_stretch")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            group,
            "_stretch",
            _exclusive_prefix_sum(Window.partitionBy(group).orderBy("_stretch")).alias(
                "_start"
            ),
        )
    )
    offset_in_range = _exclusive_prefix_sum(
        Window.partitionBy(group, "_stretch").orderBy(draw, *tie_breaks)
    )
    return bucketed.join(range_offsets, [group, "_stretch"]).select(
        *rows.columns, (col("_start") + offset_in_range).alias("before")
    )


def _exclusive_prefix_sum(window) -> Column:
    return F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("_weight")
