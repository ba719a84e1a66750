"""Test that approximate aggregations stay within their documented error bounds."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from shopclock.operators import heavy_hitters
from shopclock.plans import estimates
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import read_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_reviewers_is_within_error_bounds(spark, data_dir):
    sql = """
        SELECT state, city, sum(cool)::BIGINT, count(DISTINCT user_id)
        FROM businesses JOIN reviews USING (business_id)
        WHERE hours IS NOT NULL AND is_open <> 0 AND cool > 0
        GROUP BY ALL"""
    exact = collect_sorted_rows(run_sql(sql, data_dir))
    result = collect_sorted_rows(estimates.approx_distinct_reviewers(spark, data_dir))
    assert result == [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact]


def assert_heavy_hitters(
    result: list[tuple], totals: Counter, min_share: float
) -> None:
    threshold = min_share * totals.total()
    assert (
        {key for key, _, _ in result}
        >= {key for key, total in totals.items() if total >= threshold}
        != set()
    )
    for key, estimate, grand_total in result:
        assert grand_total == totals.total()
        assert (
            max(totals[key] - threshold / 2, threshold / 2) <= estimate <= totals[key]
        )


def test_approx_coolest_businesses_is_within_error_bounds(spark, data_dir):
    totals = Counter()
    for review in read_rows(data_dir, "reviews"):
        if review["business_id"] is not None:
            totals[review["business_id"]] += max(review["cool"] or 0, 0)
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_coolest_businesses(spark, data_dir)),
        totals,
        0.001,
    )


@pytest.mark.parametrize("arrange", [list, sorted])
def test_heavy_hitters_are_retained_across_many_merges_in_any_order(
    spark, configure, monkeypatch, arrange
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(heavy_hitters, "ROWS_PER_FOLD", 100)
    rng = Random(3)
    pairs = [(f"light {i}", rng.randint(1, 30)) for i in range(20_000)]
    pairs += [(f"steady {i % 3}", 1) for i in range(24_000)] + [("sudden", 9000)]
    keys, weights = zip(*arrange(rng.sample(pairs, len(pairs))))
    totals = Counter()
    for key, weight in pairs:
        totals[key] += weight

    votes_df = spark.createDataFrame(pa.table({"name": keys, "votes": weights}))
    assert_heavy_hitters(
        collect_sorted_rows(
            heavy_hitters.heavy_hitters(votes_df, "name", "votes", 0.02)
        ),
        totals,
        0.02,
    )
