"""Select and rank rows within groups. Ties between businesses are broken by the smallest id in byte order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, row_number, struct, when

from shopclock.operators.joins import join_group_summary

# Spark's default threshold for pushing a per-group limit below the ranking shuffle (window group limit).
MAX_TOP_ROWS = 1000


def reorder_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so that the finest comes first, which Spark sorts fastest.

    The sort compares the first key in place and has to fetch both rows whenever it is tied.
    """
    return list(reversed(keys))


def best_business(score: Column) -> Column:
    """Return an aggregate that selects the ``business_id`` with the highest ``score``, ignoring null scores."""
    return min_by("business_id", when(score.isNotNull(), struct(-score, "business_id")))


def best_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's highest-scoring ``business_id``, its score and any extra aggregates."""
    top_business = best_business(col(score_col)).alias("business_id")
    return df.groupBy(*keys).agg(
        top_business, F.max(score_col).alias(score_col), *extra_aggs
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` businesses per group by ``score_col``, numbered by ``position``.

    Each task shuffles only its local top ``count`` rows per group, which avoids skew from large groups.
    """
    if not 1 <= count <= MAX_TOP_ROWS:
        raise ValueError(
            f"count must be 1 to {MAX_TOP_ROWS}; use rank_in_group for longer lists"
        )
    rank_window = Window.partitionBy(*keys).orderBy(desc(score_col), "business_id")
    position = row_number().over(rank_window).alias("position")
    return df.select(*keys, position, "business_id", score_col).filter(
        col("position") <= count
    )


def rank_in_group(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add each business's ``rank`` by descending ``score_col`` and its group's score sum as ``group_total``.

    Ties share a rank. Only a group's distinct scores are sorted, not its businesses: non-negative
    integers that sum to T have fewer than sqrt(2T) + 1 distinct values.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(score_col))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_count = col("_tied")
    score_ranks = (
        df.groupBy(*keys, score_col)
        .agg(F.count("*").alias("_tied"))
        .select(
            "*",
            (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("rank"),
            F.sum(col(score_col) * tie_count).over(group_window).alias("group_total"),
        )
    )
    return join_group_summary(df, score_ranks, [*keys, score_col], size="_tied").drop(
        "_tied"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_cols``. Each task shuffles one row per key."""
    recency_window = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in order_cols)
    )
    return (
        df.withColumn("_position", row_number().over(recency_window))
        .filter("_position = 1")
        .drop("_position")
    )
