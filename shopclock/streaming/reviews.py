"""Review streaming jobs. There are no watermarks, because late-arriving reviews must always be counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from shopclock.domain import AREA_KEYS, CITY_KEYS
from shopclock.functions import utc
from shopclock.operators.listings import filter_closed_on
from shopclock.operators.ranking import best_per_group
from shopclock.operators.votes import sum_votes, aggregate_votes
from shopclock.plans.inputs import read_open_listings
from shopclock.runtime import cached, generate_run_dir, get_shuffle_partitions
from shopclock.sinks.keyed_table import KeyedTable, MergeRule
from shopclock.sinks.parquet_tables import append_batch, read_batches
from shopclock.sources.exports import REVIEW_FORMAT
from shopclock.sources.json_lines import (
    get_accepted_records,
    parse_lines,
    get_rejected_lines,
)
from shopclock.sources.tables import stream_table
from shopclock.streaming.runner import run_stream

_TOTALS_SCHEMA = (
    "business_id string, cool_reviews bigint, cool_count bigint, last_cool_at timestamp"
)
_WINNERS_SCHEMA = "state string, city string, postal_code string, business_id string, cool_count bigint"
_WINDOWS_SCHEMA = "state string, city string, window_start timestamp, review_rows bigint, cool_count bigint"

# Each batch commits only its delta. The tables merge the deltas with existing data on read.
_TOTALS_RULE = MergeRule(
    ["business_id"],
    totals={"cool_reviews": "sum", "cool_count": "sum", "last_cool_at": "max"},
)
_WINNERS_RULE = MergeRule(AREA_KEYS, best_first="cool_count DESC, business_id")
_WINDOWS_RULE = MergeRule(
    [*CITY_KEYS, "window_start"], totals={"review_rows": "sum", "cool_count": "sum"}
)


def stream_review_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming review lines into ``ingested_reviews`` and write rejected lines to ``review_quarantine``."""
    base_dir = output_dir or generate_run_dir(spark, "review_ingest")
    reviews_path = f"{base_dir}/ingested_reviews"
    quarantine_path = f"{base_dir}/review_quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(get_rejected_lines(batch), quarantine_path, batch_id)
            append_batch(get_accepted_records(batch, "line_id"), reviews_path, batch_id)

    parsed = parse_lines(stream_table(spark, data_dir, "review_lines"), REVIEW_FORMAT)
    run_stream(parsed, write_batch, [reviews_path, quarantine_path], interval)
    return read_batches(
        spark, reviews_path, get_accepted_records(parsed, "line_id").schema
    )


def stream_cool_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain cool review and vote counts per business in ``cool_totals``, deduplicating reviews first."""
    base_dir = output_dir or generate_run_dir(spark, "cool_totals")
    totals = KeyedTable(spark, f"{base_dir}/cool_totals", _TOTALS_SCHEMA, _TOTALS_RULE)

    def write_batch(new_reviews: DataFrame, batch_id: int) -> None:
        with cached(_TOTALS_RULE.merge(new_reviews)) as deltas:
            totals.commit(batch_id, deltas)

    cool_reviews = stream_table(spark, data_dir, "reviews").filter(
        "cool > 0 AND business_id IS NOT NULL"
    )
    deduplicated = _deduplicate_stream(
        cool_reviews.select("review_id", "business_id", "cool", "date")
    ).select(
        "business_id",
        lit(1).alias("cool_reviews"),
        col("cool").alias("cool_count"),
        col("date").alias("last_cool_at"),
    )
    run_stream(deduplicated, write_batch, [totals.path], interval)
    return totals.read()


def stream_coolest_closed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    closed_day: str = "sunday",
) -> DataFrame:
    """Maintain each postal area's top business by cool votes, among those with no hours on ``closed_day``.

    Results are written to ``coolest_closed_<closed_day>``. Running totals never decrease, so an area's
    next winner is either the current winner or a business whose total just increased.
    """
    base_dir = output_dir or generate_run_dir(spark, "coolest_closed")
    winners = KeyedTable(
        spark, f"{base_dir}/coolest_closed_{closed_day}", _WINNERS_SCHEMA, _WINNERS_RULE
    )
    eligible = _partition_by_business(
        filter_closed_on(read_open_listings(spark, data_dir), closed_day), AREA_KEYS
    )

    def write_batch(changed_totals: DataFrame, batch_id: int) -> None:
        with cached(changed_totals):
            candidates = eligible.join(changed_totals, "business_id")
            winners.commit(
                batch_id, best_per_group(candidates, AREA_KEYS, "cool_count")
            )

    with cached(eligible):
        run_stream(
            aggregate_votes(stream_table(spark, data_dir, "reviews")),
            write_batch,
            [winners.path],
            interval,
        )
    return winners.read()


def stream_city_cool_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Maintain review and cool vote counts per city and sliding window in ``city_windows_<weeks>w``.

    A window starts every Monday at 00:00 UTC. Windows never close, so their counts are stored in the table
    rather than in streaming state. Each batch is pre-aggregated by business and week before the join with
    listings, then by city and week before it is expanded into the overlapping windows.
    """
    base_dir = output_dir or generate_run_dir(spark, "city_windows")
    windows = KeyedTable(
        spark, f"{base_dir}/city_windows_{weeks}w", _WINDOWS_SCHEMA, _WINDOWS_RULE
    )
    listings = _partition_by_business(read_open_listings(spark, data_dir), CITY_KEYS)
    sum_exprs = [
        F.sum(column).alias(column) for column in ("review_rows", "cool_count")
    ]

    def write_batch(reviews: DataFrame, batch_id: int) -> None:
        week = utc.weekly_windows(col("date"))["start"].alias("week")
        per_business = reviews.groupBy("business_id", week).agg(
            count("*").alias("review_rows"), sum_votes()
        )
        per_city = (
            listings.join(per_business, "business_id")
            .groupBy(*CITY_KEYS, "week")
            .agg(*sum_exprs)
        )
        deltas = per_city.withColumn(
            "window_start", utc.weekly_windows(col("week"), weeks)["start"]
        )
        windows.commit(batch_id, _WINDOWS_RULE.merge(deltas))

    dated_reviews = stream_table(spark, data_dir, "reviews").filter("date IS NOT NULL")
    with cached(listings):
        run_stream(
            dated_reviews.select("business_id", "date", "cool"),
            write_batch,
            [windows.path],
            interval,
        )
    return windows.read()


def _partition_by_business(
    listings: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Partition and sort listing locations by ``business_id`` so that, once cached, no batch rescans or shuffles them."""
    locations = listings.select("business_id", *location_cols)
    num_partitions = get_shuffle_partitions(listings.sparkSession)
    return locations.repartition(num_partitions, "business_id").sortWithinPartitions(
        "business_id"
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even when the batch is replayed.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
