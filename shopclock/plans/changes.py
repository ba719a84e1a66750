"""Incrementally apply listing updates and vote recounts to stored tables, and report the changes.

The merge jobs read unprocessed update files, as tracked by Spark's file source log. They split the
rows into ``deliveries`` batches ordered by ``received_at`` and commit after each batch. A rerun with
the same ``output_dir`` processes only new files, regardless of the timestamps they contain. Merges keep
the latest version, so the result is the same however the updates are batched, duplicated or delayed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    explode,
    greatest,
    inline,
    lit,
    nullifzero,
    struct,
    when,
)

from shopclock.domain import AREA_KEYS, MEDIAN_AND_P95, WEEKDAYS, WEIGHT_COLUMN
from shopclock.operators.joins import join_group_summary, bloom_semi_join
from shopclock.operators.listings import filter_closed_on, filter_open_listings
from shopclock.operators.percentiles import (
    OPENING_AND_CLOSING,
    explode_percentiles,
    histogram_percentiles,
    time_histogram,
)
from shopclock.operators.ranking import best_business, latest_per_key
from shopclock.operators.versions import split_into_batches, build_validity_periods
from shopclock.plans.stored_listings import (
    LISTING_COLUMNS,
    LISTING_ORDER,
    upsert_listings,
    read_initial_versions,
    read_open_listing_changes,
    open_listing_table,
)
from shopclock.runtime import cached, checkpoint, generate_run_dir
from shopclock.sinks.keyed_table import INITIAL_VERSION, KeyedTable, MergeRule
from shopclock.sinks.parquet_tables import overwrite_table
from shopclock.sources.tables import SCHEMAS, read_table, stream_table
from shopclock.streaming.runner import run_stream

DEFAULT_NUM_BATCHES = 3

# Ordering columns that determine the latest recount of a review.
RECOUNT_ORDER = ("counted_at", "update_id")

_VOTES_SCHEMA = """
    review_id string, business_id string, useful bigint, funny bigint, cool bigint,
    counted_at timestamp, update_id bigint"""
_PERCENTILES_SCHEMA = f"""
    kind string, state string, city string, postal_code string, p double,
    {", ".join(f"{day} string" for day in WEEKDAYS)},
    histogram array<struct<time: int, {", ".join(f"{day}: bigint" for day in WEEKDAYS)}>>"""

_VOTES_RULE = MergeRule(["review_id"], best_first="counted_at DESC, update_id DESC")
_PERCENTILES_RULE = MergeRule(["kind", *AREA_KEYS, "p"], exists="size(histogram) > 0")


def merge_business_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge business inserts, updates and deletes into the ``listings`` table and return its current rows."""
    run_dir = output_dir or generate_run_dir(spark, "merge_listings")
    listings = open_listing_table(spark, data_dir, f"{run_dir}/listings")

    def merge(updates: DataFrame) -> None:
        for batch in split_into_batches(updates, deliveries):
            _commit_latest_rows(listings, batch)

    _merge_new_files(data_dir, "business_updates", merge, listings)
    return listings.read().select(*LISTING_COLUMNS, "changed_at")


def merge_vote_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge recounts into the ``review_votes`` table, which has one row per review.

    Recounts of unknown reviews are quarantined in the ``unknown_recounts`` table.
    """
    run_dir = output_dir or generate_run_dir(spark, "merge_votes")
    votes = KeyedTable(spark, f"{run_dir}/review_votes", _VOTES_SCHEMA, _VOTES_RULE)
    quarantine = KeyedTable(
        spark,
        f"{run_dir}/unknown_recounts",
        SCHEMAS["vote_updates"],
        MergeRule(["update_id"]),
    )
    initial_votes = read_table(spark, data_dir, "reviews").select(
        "review_id", "business_id", "useful", "funny", "cool"
    )
    votes.commit(INITIAL_VERSION, initial_votes.distinct())

    def merge(recounts: DataFrame) -> None:
        # Merging never inserts a review or changes its business, so one lookup covers all batches.
        known_reviews = votes.lookup(recounts).select(
            "review_id", "business_id", lit(True).alias("is_known")
        )
        per_review = checkpoint(
            recounts.groupBy("review_id")
            .count()
            .join(known_reviews, "review_id", "left")
        )
        enriched = checkpoint(
            join_group_summary(
                recounts.distinct(), per_review, ["review_id"], "count", "update_id"
            )
        )
        quarantine.commit(quarantine.version() + 1, enriched.filter("is_known IS NULL"))
        for batch in split_into_batches(enriched.filter("is_known"), deliveries):
            _commit_latest_rows(votes, batch)

    _merge_new_files(data_dir, "vote_updates", merge, votes, quarantine)
    return votes.read().drop("update_id")


def refresh_time_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh the opening and closing percentiles per postal area in the ``time_percentiles`` table.

    Each row also stores its area's time histogram. A batch applies deltas from the changed listings
    to the histograms, so unchanged listings are never reaggregated, even in the largest area.
    """
    path = f"{output_dir or generate_run_dir(spark, 'refresh_percentiles')}/time_percentiles"
    listings = open_listing_table(spark, data_dir, f"{path}_listings")
    percentiles = KeyedTable(spark, path, _PERCENTILES_SCHEMA, _PERCENTILES_RULE)

    def merge(updates: DataFrame) -> None:
        for batch in split_into_batches(updates, deliveries):
            upsert_listings(listings, batch)
            _sync_percentiles(percentiles, listings)

    _sync_percentiles(percentiles, listings)
    _merge_new_files(data_dir, "business_updates", merge, percentiles, listings)
    return percentiles.read().drop("histogram")


def business_hours_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each business's hours and open flag to ``hours_history.parquet``.

    A null ``valid_from`` means the period predates the first update; a null ``valid_to`` means it is current.
    A deleted listing has no period until it is restored.
    """
    updates = read_table(spark, data_dir, "business_updates").drop("received_at")
    deduplicated = latest_per_key(updates, ["business_id", "changed_at"], ["update_id"])
    versions = read_initial_versions(spark, data_dir).unionByName(deduplicated)
    periods = build_validity_periods(
        versions, "business_id", "changed_at", ["is_deleted", "is_open", "hours"]
    )
    run_dir = output_dir or generate_run_dir(spark, "hours_history")
    return overwrite_table(
        periods.filter("NOT is_deleted").drop("is_deleted"),
        f"{run_dir}/hours_history.parquet",
    )


def coolest_winner_changes(
    spark: SparkSession, data_dir: str, closed_day: str = "sunday"
) -> DataFrame:
    """Return the postal areas whose coolest business closed on ``closed_day`` differs after applying all updates."""
    old = read_initial_versions(spark, data_dir)
    latest = latest_per_key(
        read_table(spark, data_dir, "business_updates"), ["business_id"], LISTING_ORDER
    )
    new = old.join(latest, "business_id", "left_anti").unionByName(
        latest.select(*old.columns)
    )
    versions = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )
    candidates = filter_closed_on(
        filter_open_listings(versions.filter("NOT is_deleted")), closed_day
    )

    agg_exprs = []
    for side in ("old", "new"):
        score = when(col("side") == side, nullifzero(f"{side}_count"))
        agg_exprs += [
            best_business(score).alias(f"{side}_business_id"),
            F.max(score).alias(f"{side}_cool_count"),
        ]
    return (
        candidates.join(_compute_old_and_new_totals(spark, data_dir), "business_id")
        .groupBy(*AREA_KEYS)
        .agg(*agg_exprs)
        .filter(~equal_null("old_business_id", "new_business_id"))
    )


def _compute_old_and_new_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each business's cool votes before and after the recounts. Only recounted reviews are shuffled."""
    reviews = read_table(spark, data_dir, "reviews")
    recounts = read_table(spark, data_dir, "vote_updates")
    latest = latest_per_key(recounts, ["review_id"], RECOUNT_ORDER).selectExpr(
        "review_id", "cool AS recounted"
    )
    vote_deltas = (
        bloom_semi_join(reviews, recounts, ["review_id"])
        .groupBy("review_id", "business_id", "cool")
        .agg(count("*").alias("copies"))
        .join(latest, "review_id")
        .selectExpr(
            "business_id",
            "0 AS old",
            "copies * (greatest(recounted, 0) - greatest(cool, 0)) AS new",
        )
    )
    return (
        reviews.filter("cool > 0")
        .selectExpr("business_id", "cool AS old", "cool AS new")
        .unionByName(vote_deltas)
        .groupBy("business_id")
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
    )


def _merge_new_files(
    data_dir: str,
    source: str,
    merge_fn: Callable[[DataFrame], None],
    *tables: KeyedTable,
) -> None:
    """Call ``merge_fn`` on rows from files not yet merged into the tables. An interrupted batch is replayed."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            merge_fn(batch)

    run_stream(
        stream_table(tables[0].spark, data_dir, source),
        process_batch,
        [table.path for table in tables],
    )


def _commit_latest_rows(table: KeyedTable, batch: DataFrame) -> None:
    """Commit the batch's latest row per key. Conflicts with existing rows are resolved by merge-on-read."""
    table.commit(table.version() + 1, table.rule.merge(batch))


def _sync_percentiles(percentiles: KeyedTable, listings: KeyedTable) -> None:
    """Update the percentiles to the listings' version, which may be one commit ahead after an interrupted run."""
    changes = read_open_listing_changes(listings, since=percentiles.version())
    keys = ["kind", *AREA_KEYS]
    affected_keys = changes.select(
        *AREA_KEYS, explode(lit(list(OPENING_AND_CLOSING))).alias("kind")
    )
    histogram = (
        percentiles.lookup(affected_keys.withColumn("p", lit(MEDIAN_AND_P95[0])))
        .select(*keys, inline("histogram"))
        .unionByName(time_histogram(changes, AREA_KEYS, weight=col(WEIGHT_COLUMN)))
        .repartition(*keys)
        .groupBy(*keys, "time")
        .agg(*(F.sum(day).alias(day) for day in WEEKDAYS))
    )
    non_empty_bins = collect_list(
        when(greatest(*WEEKDAYS) > 0, struct("time", *WEEKDAYS))
    )
    refreshed = histogram_percentiles(
        histogram, keys, "time", WEEKDAYS, also=[non_empty_bins.alias("histogram")]
    )
    percentiles.commit(
        listings.version(), explode_percentiles(refreshed, [*keys, "histogram"])
    )
