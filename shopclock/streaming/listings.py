"""Streaming jobs over listings and listing updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopclock.domain import AREA_KEYS, CITY_KEYS, LATE_TIME, WEEKDAYS, WEIGHT_COLUMN
from shopclock.functions import schedule
from shopclock.operators.listings import filter_open_listings
from shopclock.operators.open_counts import count_open_at
from shopclock.operators.percentiles import nearest_rank, explode_percentiles
from shopclock.operators.ranking import reorder_sort_keys
from shopclock.plans.reports import get_open_past_report_name
from shopclock.plans.stored_listings import (
    upsert_listings,
    read_open_listing_changes,
    open_listing_table,
)
from shopclock.runtime import cached, generate_run_dir
from shopclock.sinks.keyed_table import KeyedTable, MergeRule
from shopclock.sources.tables import stream_table
from shopclock.streaming.runner import run_stream

_COUNTS = ("business_count", *WEEKDAYS)
_COUNTS_SCHEMA = "state string, city string, " + ", ".join(
    f"{count} bigint" for count in _COUNTS
)
_COUNTS_RULE = MergeRule(
    CITY_KEYS, totals=dict.fromkeys(_COUNTS, "sum"), exists="business_count > 0"
)


def stream_open_past(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    time: str = LATE_TIME,
) -> DataFrame:
    """Maintain per-city counts of businesses open at ``time`` (by default 21:00, in the table ``openpast-2100``).

    Each micro-batch is first upserted into the listings table. The counts are then updated by retracting
    the replaced versions and adding the new ones, so unchanged listings are never recounted.
    """
    path = f"{output_dir or generate_run_dir(spark, 'open_past')}/{get_open_past_report_name(time)}"
    listings = open_listing_table(spark, data_dir, f"{path}_listings")
    counts = KeyedTable(spark, path, _COUNTS_SCHEMA, _COUNTS_RULE)

    def refresh_counts() -> None:
        changes = read_open_listing_changes(listings, since=counts.version())
        counts.commit(
            listings.version(),
            count_open_at(changes, CITY_KEYS, time, weight=col(WEIGHT_COLUMN)),
        )

    def process_batch(updates: DataFrame, _: int) -> None:
        with cached(updates):
            upsert_listings(listings, updates)
        refresh_counts()

    refresh_counts()
    run_stream(
        stream_table(spark, data_dir, "business_updates"),
        process_batch,
        [counts.path, listings.path],
        interval,
    )
    return counts.read().drop("business_count")


def stream_opening_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact opening-time percentiles per postal area in the table ``opening_percentiles`` as listings arrive.

    An area's streaming state is one count per distinct time, so it stays small regardless of the area's size.
    """
    percentiles = (
        filter_open_listings(stream_table(spark, data_dir, "businesses"))
        .withColumn("openings", schedule.map_week(schedule.opening))
        .groupBy(*reorder_sort_keys(AREA_KEYS))
        .agg(
            *(
                nearest_rank(f"openings[{i}]").alias(day)
                for i, day in enumerate(WEEKDAYS)
            )
        )
    )
    changed_areas = explode_percentiles(percentiles, AREA_KEYS)
    base_dir = output_dir or generate_run_dir(spark, "opening_percentiles")
    table = KeyedTable(
        spark,
        f"{base_dir}/opening_percentiles",
        changed_areas.schema,
        MergeRule([*AREA_KEYS, "p"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.commit(batch_id, batch_df)

    run_stream(changed_areas, process_batch, [table.path], interval)
    return table.read()
