"""Test nearest-neighbour and similarity search on skewed data: dense spatial clusters and prolific reviewers."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from shopclock.functions import geo
from shopclock.operators import joins, nearest, overlap
from shopclock.plans.neighbours import (
    repair_listing_places,
    similar_businesses,
    sunday_alternatives,
)
from shopclock.plans.reports import open_past_report
from tests.compare import assert_equals_sql, assert_rows
from tests.tables import business, review, write_tables


@pytest.fixture(scope="module")
def clustered_dir(tmp_path_factory) -> str:
    """Write listings in clusters centimetres to kilometres wide: in a town, across the date line and around a pole."""
    rng, listings = random.Random(0), []
    for i in range(2500):
        latitude, longitude = rng.choice([(40, 10), (40, 10), (-5, 180), (90, 0)])
        stddev = rng.choice([0, 1e-6, 1e-3, 0.05])
        location = {
            "latitude": min(latitude + rng.gauss(0, stddev), 90),
            "longitude": (
                longitude + rng.gauss(0, stddev) * (1 + 2000 * (latitude == 90)) + 180
            )
            % 360
            - 180,
            "city": rng.choice([f"City {i}", f"City {i}", " ", None]),
        }
        hours = {"sunday": rng.choice([None, "", "9:0-17:0"])}
        categories = rng.choice(["A", "A, B", "B,C", None])
        listings.append(
            business(f"b{i}", hours=hours, categories=categories, **location)
        )
    return write_tables(tmp_path_factory.mktemp("clustered"), businesses=listings)


@pytest.mark.parametrize("job", [repair_listing_places, sunday_alternatives])
def test_nearest_search_is_exact_with_bounded_visits_per_level(
    spark, clustered_dir, monkeypatch, job
):
    original_fn = nearest._look_inside
    visit_counts = []

    def record_visits(df, *args):
        visit_counts.append(df.count())
        return original_fn(df, *args)

    monkeypatch.setattr(nearest, "_look_inside", record_visits)
    assert_equals_sql(job(spark, clustered_dir), job, clustered_dir)
    assert max(visit_counts) < 10_000


def test_nearest_search_handles_null_keys_duplicate_ids_and_invalid_coordinates(spark):
    def make_listings(*rows):
        schema = "business_id string, kind string, latitude double"
        return spark.createDataFrame(list(rows), schema).withColumn(
            "longitude", lit(0.0)
        )

    def search(queries_df, candidates_df):
        matches_df = nearest.find_nearest_within(
            queries_df, candidates_df, 5000, keys=["kind"]
        )
        return matches_df.selectExpr(
            "business_id", "nearest.business_id AS nearest_id", "distance_m"
        )

    invalid_rows = [
        ("nowhere", "A", latitude) for latitude in (None, 0.0, 91.0, math.nan)
    ]
    queries_df = make_listings(
        *invalid_rows,
        *[("copied", "A", 1.0)] * 2,
        *[("moved", "A", latitude) for latitude in (1.01, 1.0035)],
        ("no kind", None, 1.0),
        ("no match", "", 1.0),
        (None, "A", 1.002),
    )
    candidates_df = make_listings(
        *invalid_rows,
        *[("a", "A", latitude) for latitude in (1.002, 1.003)],
        *[(name, "A", 1.001) for name in "cbb"],
        ("d", None, 1.003),
        ("e", None, 1.002),
    )
    pairs = [
        ("copied", "b", 0.001),
        ("moved", "a", 0.0005),
        ("no kind", "e", 0.002),
        (None, "a", 0),
    ]
    expected = [
        (query_id, match_id, math.radians(deg) * geo.EARTH_RADIUS_METRES)
        for query_id, match_id, deg in pairs
    ]
    assert_rows(search(queries_df, candidates_df), expected, tolerance=1e-9)
    assert_rows(search(queries_df, make_listings()), [])
    assert_rows(search(make_listings(), candidates_df), [])


@pytest.mark.parametrize(
    "crowd_latitude, alternative",
    [(1.001, "crowd0"), (2.0, "b")],
    ids=["visited", "unvisited"],
)
def test_skewed_candidates_are_salted_across_tasks(
    spark, tmp_path, configure, monkeypatch, crowd_latitude, alternative
):
    configure({joins.ROWS_PER_SALT_CONF: 10})
    latitudes = {
        "a": 1.003,
        "b": 1.002,
        **{f"crowd{i}": crowd_latitude for i in range(400)},
    }
    common_fields = {"longitude": 0.0, "categories": "A"}
    listings = [
        business(name, hours={"sunday": ""}, latitude=lat, **common_fields)
        for name, lat in latitudes.items()
    ]
    data_dir = write_tables(
        tmp_path,
        businesses=[business("closed", latitude=1.0, **common_fields), *listings],
    )
    original_fn = joins.assign_slices
    bucket_sizes = []

    def record_bucket_sizes(df, summary_df, keys, *args):
        salted_df = original_fn(df, summary_df, keys, *args)
        bucket_sizes.extend(
            row["count"]
            for row in salted_df.groupBy(*keys, joins.SALT_COLUMN).count().collect()
        )
        return salted_df

    monkeypatch.setattr(joins, "assign_slices", record_bucket_sizes)
    assert_rows(
        sunday_alternatives(spark, data_dir).drop("distance_m"),
        [("closed", alternative)],
    )
    assert max(bucket_sizes) < 40


def test_reports_read_repaired_table_and_rerun_overwrites_it(spark, tmp_path):
    listings = [
        business("donor", latitude=1.0, longitude=1.0),
        business("blank", city="", latitude=1.001, longitude=1.0),
    ]
    data_dir = write_tables(tmp_path, businesses=listings)
    output_dir = f"{tmp_path}/out"
    for radius_m, expected_cities in [(112.0, [("C",)]), (111.0, [("C",), ("",)])]:
        repair_listing_places(spark, data_dir, output_dir, radius_m)
        assert_rows(open_past_report(spark, output_dir).select("city"), expected_cities)
    with pytest.raises(ValueError, match="their own input"):
        repair_listing_places(spark, data_dir, f"{data_dir}/")


def test_prolific_reviewers_are_counted_without_pair_explosion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    ids = [f"b{i}" for i in range(600)]
    edges = [
        (f"prolific{user}", name)
        for user in range(7)
        for name in ids
        if rng.random() < 0.9 - user / 10
    ]
    edges += [(f"user{rng.randrange(700)}", rng.choice(ids)) for _ in range(2000)]
    data_dir = write_tables(
        tmp_path,
        businesses=[
            business(name, is_open=rng.choice([1, 1, 0, None])) for name in ids[:-20]
        ],
        reviews=[
            review(str(i), name, user_id=user) for i, (user, name) in enumerate(edges)
        ],
    )
    original_fn = overlap._through_reviewers
    pair_dfs = []
    monkeypatch.setattr(
        overlap,
        "_through_reviewers",
        lambda df: pair_dfs.append(original_fn(df)) or pair_dfs[0],
    )
    assert_equals_sql(similar_businesses(spark, data_dir), similar_businesses, data_dir)
    assert pair_dfs[0].count() < 10 * len(ids)


def get_shuffle_write_bytes(plan) -> int:
    """Return the total shuffle bytes written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_write_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_write_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        get_shuffle_write_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_deeper_search_does_not_reshuffle_distant_candidates(spark, monkeypatch):
    original_fn = nearest.checkpoint_as_table
    shuffle_bytes = []

    def record_shuffle_bytes(df):
        df.collect()
        shuffle_bytes.append(
            get_shuffle_write_bytes(df._jdf.queryExecution().executedPlan())
        )
        return original_fn(df)

    def make_listings(count: int, lat_expr: str):
        return spark.range(count).selectExpr(
            "md5(string(id)) business_id", f"{lat_expr} latitude", "0D longitude"
        )

    def measure_shuffle_bytes(gap_deg: float) -> int:
        shuffle_bytes.clear()
        candidates_df = make_listings(2, f"1D + (id - 0.5) * {gap_deg}D").union(
            make_listings(20_000, "10D + id / 1000")
        )
        assert (
            nearest.find_nearest_within(
                make_listings(1, "1D"), candidates_df, 5000
            ).count()
            == 1
        )
        return sum(shuffle_bytes)

    monkeypatch.setattr(nearest, "checkpoint_as_table", record_shuffle_bytes)
    assert measure_shuffle_bytes(gap_deg=0.00001) < 1.1 * measure_shuffle_bytes(
        gap_deg=0.003
    )


def test_shuffle_size_scales_linearly_with_review_count(spark):
    def measure_shuffle_bytes(size: int) -> int:
        businesses_df = spark.range(size).selectExpr(
            "md5(string(id)) AS business_id", "true AS is_candidate"
        )
        users_df = spark.range(overlap.PROLIFIC_REVIEWERS + 2).selectExpr(
            "string(id) AS user_id"
        )
        result_df = overlap.find_most_similar(
            businesses_df.crossJoin(users_df), businesses_df, count=5, min_shared=2
        )
        assert len(result_df.collect()) == 5 * size
        return get_shuffle_write_bytes(result_df._jdf.queryExecution().executedPlan())

    assert measure_shuffle_bytes(1200) < 5 * measure_shuffle_bytes(300)


@pytest.mark.parametrize(
    "min_blocks, pairs_per_task", [(1, 10**9), (1, 2000), (200, 10**9)]
)
def test_similar_businesses_are_exact_for_any_block_size(
    spark, tmp_path, monkeypatch, min_blocks, pairs_per_task
):
    rng = random.Random(1)
    ids = [f"b{i}" for i in range(400)]
    edges = [
        (f"user{user}", rng.choice(ids))
        for user in range(300)
        for _ in range(1500 // (user + 2))
    ]
    edges += [(f"user{user}", ids[0]) for user in range(0, 400, 2)]
    data_dir = write_tables(
        tmp_path,
        businesses=[
            business(name, is_open=rng.choice([1, 1, 0, None])) for name in ids[:-20]
        ],
        reviews=[
            review(str(i), name, user_id=user) for i, (user, name) in enumerate(edges)
        ],
    )
    monkeypatch.setattr(overlap, "MIN_BLOCKS", min_blocks)
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", pairs_per_task)
    assert_equals_sql(similar_businesses(spark, data_dir), similar_businesses, data_dir)
