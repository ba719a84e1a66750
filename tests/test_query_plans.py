"""Test that the physical plans are suitable for large and skewed tables."""

import re

import pytest

from shopclock.catalog import discover_jobs
from shopclock.plans import (
    changes,
    hours_and_reviews,
    leaderboards,
    loading,
    open_hours,
    typical_hours,
)

ANALYSIS_JOBS = [
    job
    for job in discover_jobs().values()
    if job.__module__
    in {
        module.__name__
        for module in (hours_and_reviews, leaderboards, open_hours, typical_hours)
    }
]


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(job) -> str:
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", ANALYSIS_JOBS)
def test_analysis_plans_avoid_unscalable_operators_python_udfs_and_review_text(
    plan_of, job
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|text:string", plan_of(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in ANALYSIS_JOBS
        if job is not hours_and_reviews.reviews_during_open_hours
    ],
)
def test_reviews_are_aggregated_before_any_shuffle_or_join(plan_of, job):
    nodes = re.findall(r"Exchange|Join|Aggregate|reviews\.parquet", plan_of(job))
    assert all(
        nodes[i - 1] == "Aggregate"
        for i, node in enumerate(nodes)
        if node == "reviews.parquet"
    )


def test_reviews_are_shuffled_once_for_hours_join(plan_of):
    plan = plan_of(hours_and_reviews.reviews_during_open_hours)
    (partition_keys,) = re.findall(r"Exchange hashpartitioning\((.*)\n.*minute#", plan)
    assert "_slice" in partition_keys and not re.search(r"Exchange.*minute#", plan)


def test_winner_changes_shuffles_only_updated_reviews(plan_of):
    plan = plan_of(changes.coolest_winner_changes)
    assert "GreaterThan(cool,0)" in plan
    nodes = re.findall(r"Exchange|BroadcastHashJoin|Union|reviews\.parquet", plan)
    assert [
        nodes[i - 1] for i, node in enumerate(nodes) if node == "reviews.parquet"
    ] == ["Union", "BroadcastHashJoin"]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(leaderboards.coolest_per_city)
    assert "GreaterThan(cool,0)" in plan
    assert "Not(EqualTo(is_open,0))" in plan
    assert "ReadSchema: struct<business_id:string,cool:bigint>" in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial", plan_of(leaderboards.coolest_per_city)
    )


def test_filters_do_not_reparse_json(plan_of):
    assert (
        sum(
            "from_json" in node
            for node in plan_of(loading.read_businesses_json).splitlines()
        )
        == 1
    )
