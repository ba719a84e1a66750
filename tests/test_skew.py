"""Tests that hot keys are salted across tasks, even when a job later filters them out."""

import pytest
from pyspark.sql import functions as F

from shopclock.operators import joins
from shopclock.plans import hours_and_reviews
from shopclock.plans.changes import merge_vote_updates
from shopclock.plans.leaderboards import cool_rank_and_share, coolest_ties
from shopclock.plans.predictions import predict_cool_reviews
from shopclock.plans.segments import late_night_districts, schedule_clusters
from shopclock.plans.typical_hours import (
    chain_hours_deviations,
    latest_openers_per_area,
)
from tests.tables import timestamp_at_day, business, make_recount, review, write_tables

HOT_KEY_ROWS = 400


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed data: a chain with identical location, hours and votes (bar one), and an often-recounted review."""
    shared_fields = {"name": "Chain", "latitude": 1.0, "longitude": 1.0}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        businesses=[
            business(f"b{i}", "9:0-23:0", **shared_fields) for i in range(HOT_KEY_ROWS)
        ],
        reviews=[
            review(f"r{i}", f"b{i}", cool=1 if i else 9, user_id="prolific")
            for i in range(HOT_KEY_ROWS)
        ],
        vote_updates=[
            make_recount(i, "r0", counted=i, received=0) for i in range(HOT_KEY_ROWS)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        chain_hours_deviations,
        cool_rank_and_share,
        coolest_ties,
        late_night_districts,
        latest_openers_per_area,
        merge_vote_updates,
        predict_cool_reviews,
        schedule_clusters,
    ],
)
def test_salting_limits_rows_per_join_key(
    spark, crowded_dir, configure, monkeypatch, job
):
    configure({joins.ROWS_PER_SALT_CONF: 10})
    assign_slices = joins.assign_slices
    max_bucket_sizes = []

    def salt_and_measure(df, summary_df, keys, *args):
        salted_df = assign_slices(df, summary_df, keys, *args)
        max_bucket_sizes.append(
            salted_df.groupBy(*keys, joins.SALT_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return salted_df

    monkeypatch.setattr(joins, "assign_slices", salt_and_measure)
    job(spark, crowded_dir)
    assert max(max_bucket_sizes) < HOT_KEY_ROWS / 10


def test_largest_groups_are_salted_first(spark, configure, monkeypatch):
    configure({joins.ROWS_PER_SALT_CONF: 1})
    monkeypatch.setattr(joins, "MAX_SLICES_PER_PARTITION", 1)
    monkeypatch.setattr(joins, "MAX_SLICED_GROUPS", 3)
    df = spark.range(1000).selectExpr(
        "id", "if(id < 100, string(id % 5), 'last by name') AS key"
    )
    salted_df = joins.assign_slices(
        df, df.groupBy("key").count(), ["key"], "count", "id"
    )
    assert (
        salted_df.filter("key = 'last by name'")
        .select(joins.SALT_COLUMN)
        .distinct()
        .count()
        == 8
    )


def test_duplicate_reviews_are_salted_before_hours_join(
    spark, tmp_path, configure, monkeypatch
):
    configure({joins.ROWS_PER_SALT_CONF: 10})
    data_dir = write_tables(
        tmp_path,
        businesses=[business("a")],
        reviews=[review("1", "a", date=timestamp_at_day(0))] * HOT_KEY_ROWS,
    )
    assign_slices = joins.assign_slices
    salted_dfs = []

    def salt_and_capture(*args, **kwargs):
        salted_dfs.append(assign_slices(*args, **kwargs))
        return salted_dfs[-1]

    monkeypatch.setattr(hours_and_reviews, "assign_slices", salt_and_capture)
    assert (
        hours_and_reviews.reviews_during_open_hours(spark, data_dir).first().review_rows
        == HOT_KEY_ROWS
    )
    assert (
        salted_dfs[0].groupBy(joins.SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < HOT_KEY_ROWS / 10
    )
