"""Tests that merge and streaming results do not depend on input batching or on where a job is interrupted."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import AnalysisException

from shopclock.plans import changes
from shopclock.runtime import ROCKSDB_STATE_STORE_PROVIDER, STATE_STORE_SETTING
from shopclock.sinks import keyed_table, parquet_tables
from shopclock.sinks.keyed_table import KeyedTable
from shopclock.sources.tables import SCHEMAS
from shopclock.streaming import listings, reviews
from tests import plain_json
from tests.compare import assert_equals_sql, assert_rows, collect_sorted_rows
from tests.tables import (
    add_file,
    business,
    make_listing_update,
    read_rows,
    make_recount,
    review,
    write_tables,
)


@contextmanager
def stop_after_writing(folder_name: str):
    """Inject a failure into the enclosed job right after it writes to the named table."""
    write_folder = parquet_tables.write_folder

    def write_then_fail(df, path, *args, **kwargs):
        write_folder(df, path, *args, **kwargs)
        if f"/{folder_name}/" in path:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(parquet_tables, "write_folder", write_then_fail)
        patch.setattr(keyed_table, "write_folder", write_then_fail)
        yield


def split_table_in_half(
    source_dir: str, target_dir, table_name: str
) -> tuple[str, list[dict]]:
    """Copy all tables, withholding the later half of one. Return the new directory and the withheld rows."""
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    rows = tables[table_name]
    sort_column = next(
        column
        for column in ("received_at", "line_id", "business_id")
        if column in rows[0]
    )
    median = sorted(row[sort_column] for row in rows)[len(rows) // 2]
    tables[table_name] = [row for row in rows if row[sort_column] <= median]
    return write_tables(target_dir, **tables), [
        row for row in rows if row[sort_column] > median
    ]


@pytest.mark.parametrize(
    "job",
    [
        changes.merge_business_updates,
        changes.merge_vote_updates,
        changes.refresh_time_percentiles,
    ],
)
def test_resumed_merge_processes_files_with_equal_or_older_received_at(
    spark, tmp_path, job
):
    data_dir = write_tables(
        tmp_path,
        businesses=[*map(business, "abc")],
        reviews=[*map(review, "abc", "abc")],
    )
    for index, (key, received) in enumerate([("a", 5), ("b", 5), ("c", 1)]):
        update = make_listing_update(
            index, key, 1, received, name="new", monday=f"{index}:0-9:0"
        )
        add_file(data_dir, "business_updates", [update])
        recounts = [
            make_recount(index, key, 1, received, cool=7),
            make_recount(10 + index, "stray", 1, received),
        ]
        add_file(data_dir, "vote_updates", recounts)
        resumed_df = job(spark, data_dir, f"{tmp_path}/out")
        assert_equals_sql(resumed_df, job, data_dir)

    assert_rows(resumed_df, collect_sorted_rows(job(spark, data_dir)))
    if job is changes.merge_vote_updates:
        quarantine_table = KeyedTable.existing(
            spark, f"{tmp_path}/out/unknown_recounts"
        )
        assert_rows(quarantine_table.read().select("update_id"), [(10,), (11,), (12,)])


@pytest.mark.parametrize("restored", ["cool_totals", "cool_totals_checkpoint"])
def test_rejects_table_or_checkpoint_restored_alone(spark, tmp_path, restored):
    data_dir = write_tables(tmp_path, reviews=[review("1", "a", 2)])
    reviews.stream_cool_totals(spark, data_dir, f"{tmp_path}/out")
    shutil.copytree(tmp_path / "out" / restored, tmp_path / "other" / restored)
    for _ in range(2):
        with pytest.raises(ValueError, match="don't belong together"):
            reviews.stream_cool_totals(spark, data_dir, f"{tmp_path}/other")


def test_interrupted_ingest_writes_each_line_exactly_once(spark, odd_dir, tmp_path):
    data_dir, remaining_lines = split_table_in_half(odd_dir, tmp_path, "review_lines")
    with stop_after_writing("review_quarantine"):
        reviews.stream_review_ingest(spark, data_dir, data_dir)
    add_file(data_dir, "review_lines", remaining_lines)
    with stop_after_writing("ingested_reviews"):
        reviews.stream_review_ingest(spark, data_dir, data_dir)

    ingested_df = reviews.stream_review_ingest(spark, data_dir, data_dir).select(
        "line_id"
    )
    quarantined_df = spark.read.parquet(f"{data_dir}/review_quarantine").select(
        "line_id"
    )
    expected = [
        (line_id,)
        for line_id, line in plain_json.read_source_lines(data_dir, "review")
        if line.strip(" \t")
    ]
    assert_rows(ingested_df.union(quarantined_df), expected)


@pytest.mark.parametrize(
    "settings", [{}, {STATE_STORE_SETTING: ROCKSDB_STATE_STORE_PROVIDER}]
)
def test_backdated_file_is_processed_and_deduplicated(
    spark, tmp_path, configure, settings
):
    configure(settings)
    data_dir = write_tables(
        tmp_path, reviews=[review("1", "a", 2), review("1", "a", 2)]
    )
    assert_rows(
        reviews.stream_cool_totals(spark, data_dir, data_dir), [("a", 1, 2, None)]
    )
    add_file(data_dir, "reviews", [review("1", "a", 2), review("2", "a", 5)])
    os.utime(tmp_path / "reviews.parquet" / "part-1.parquet", (1e9, 1e9))
    assert_rows(
        reviews.stream_cool_totals(spark, data_dir, data_dir), [("a", 2, 7, None)]
    )


def test_stream_fails_on_missing_source_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reviews.stream_cool_totals(spark, str(tmp_path))


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, reviews=[review("1", "a", 2)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            reviews.stream_cool_totals, spark, data_dir, data_dir, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "reviews", [review("2", "a", 5)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [("a", 2, 7, None)])


@pytest.mark.parametrize("deliveries", [1, 10])
def test_late_updates_do_not_overwrite_newer_versions_or_deletes(
    spark, tmp_path, deliveries
):
    updates = [
        make_listing_update(1, "renamed", changed=5, received=5, name="new"),
        make_listing_update(2, "deleted", changed=5, received=5, is_deleted=True),
        make_listing_update(3, "back", changed=5, received=5, is_deleted=True),
        make_listing_update(4, "never listed", changed=5, received=6, is_deleted=True),
        make_listing_update(5, "renamed", changed=1, received=9, name="late"),
        make_listing_update(6, "deleted", changed=1, received=9, name="late"),
        make_listing_update(7, "back", changed=5, received=9, name="again"),
    ]
    initial_businesses = [
        business(business_id, name="old")
        for business_id in ("renamed", "deleted", "back", "same")
    ]
    data_dir = write_tables(
        tmp_path, businesses=initial_businesses, business_updates=updates
    )
    merged_df = changes.merge_business_updates(spark, data_dir, data_dir, deliveries)

    assert_rows(
        merged_df.select("business_id", "name"),
        [("renamed", "new"), ("back", "again"), ("same", "old")],
    )
    commits = set((tmp_path / "listings").glob("[0-9]*"))
    assert len(commits) == 1 + min(deliveries, 3)
    assert_rows(
        changes.merge_business_updates(spark, data_dir, data_dir, deliveries),
        collect_sorted_rows(merged_df),
    )
    assert set((tmp_path / "listings").glob("[0-9]*")) == commits


def test_area_rows_are_deleted_when_empty_and_restored_when_repopulated(
    spark, tmp_path
):
    relocation = make_listing_update(1, "a", changed=1, received=1, monday="8:0-22:0")
    data_dir = write_tables(
        tmp_path, businesses=[business("a", city=None)], business_updates=[relocation]
    )

    def collect_cities_per_job() -> list[set]:
        jobs = changes.refresh_time_percentiles, listings.stream_open_past
        return [
            {row.city for row in job(spark, data_dir, data_dir).collect()}
            for job in jobs
        ]

    assert collect_cities_per_job() == [{"C"}, {"C"}]
    add_file(
        data_dir,
        "business_updates",
        [relocation, make_listing_update(2, "a", changed=2, received=2, city=None)],
    )
    assert collect_cities_per_job() == [{None}, {None}]


def test_recounts_for_unknown_reviews_are_quarantined(spark, tmp_path):
    unmatched = make_recount(2, "stray", counted=1, received=1, cool=3)
    recounts = [
        make_recount(1, "known", 1, 1, cool=None),
        unmatched,
        unmatched,
        make_recount(3, "stray", 2, 2, cool=4),
    ]
    data_dir = write_tables(
        tmp_path, reviews=[review("known", "a", 9)], vote_updates=recounts
    )

    merged_df = changes.merge_vote_updates(spark, data_dir, data_dir)
    assert_rows(
        merged_df.select("review_id", "business_id", "cool"), [("known", "a", None)]
    )
    quarantine_table = KeyedTable.existing(spark, f"{data_dir}/unknown_recounts")
    assert_rows(
        quarantine_table.read().select("update_id", "review_id", "cool"),
        [(2, "stray", 3), (3, "stray", 4)],
    )
