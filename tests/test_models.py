"""Test the models against dense NumPy implementations and evaluate the classifiers on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import transform

from shopclock.functions import schedule
from shopclock.models import review_graph
from shopclock.operators.joins import ROWS_PER_SALT_CONF
from shopclock.plans import predictions, ratings
from shopclock.plans.inputs import read_open_listings
from shopclock.plans.segments import schedule_clusters
from tests.compare import assert_rows, collect_sorted_rows
from tests.tables import timestamp_at_day, business, read_rows, review, write_tables


@pytest.fixture
def large_graph_plans(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_SALT_CONF: 10})
    monkeypatch.setattr(review_graph, "MIN_EDGES_PER_PARTITION", 200)


def read_review_edges(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(read_rows(data_dir, "reviews")).dropna(
        subset=["user_id", "business_id", "cool"]
    )


def index_nodes(reviews: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return each review's business and user node indices (businesses are indexed first), and the business IDs."""
    business_idx, business_ids = pd.factorize(reviews["business_id"])
    return (
        business_idx,
        pd.factorize(reviews["user_id"])[0] + len(business_ids),
        list(business_ids),
    )


def test_authority_rank_matches_power_iteration(spark, data_dir, large_graph_plans):
    reviews = read_review_edges(data_dir).query("cool > 0")
    business_idx, user_idx, business_ids = index_nodes(reviews)
    num_nodes = user_idx.max() + 1
    weights = np.zeros((num_nodes, num_nodes))
    np.add.at(weights, (business_idx, user_idx), reviews["cool"])
    weights += weights.T
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(20):
        scores = 0.15 / num_nodes + 0.85 * weights @ (scores / weights.sum(axis=0))

    expected = zip(business_ids, (weights > 0).sum(axis=0).tolist(), scores.tolist())
    assert_rows(ratings.cool_authority_rank(spark, data_dir), expected, tolerance=1e-10)


def test_adjusted_coolness_solves_normal_equations(spark, data_dir, large_graph_plans):
    reviews = read_review_edges(data_dir).drop_duplicates("review_id")
    business_idx, user_idx, business_ids = index_nodes(reviews)
    log_votes = np.log1p(reviews["cool"].clip(lower=0).to_numpy())
    matrix = 5 * np.eye(user_idx.max() + 1)
    rhs = np.zeros(user_idx.max() + 1)
    for node_idx in (business_idx, user_idx):
        np.add.at(rhs, node_idx, log_votes - log_votes.mean())
        np.add.at(matrix, (node_idx, business_idx), 1)
        np.add.at(matrix, (node_idx, user_idx), 1)

    coolness = np.exp(log_votes.mean() + np.linalg.solve(matrix, rhs))
    expected = zip(business_ids, np.bincount(business_idx).tolist(), coolness.tolist())
    assert_rows(
        ratings.reviewer_adjusted_coolness(spark, data_dir), expected, tolerance=1e-7
    )


def check_cluster_distances(
    spark, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate the job's output and return squared distances to the assigned, nearest and global centroids."""
    spans = transform(schedule.weekly_schedules(), schedule.span_of)
    hourly_flags = {
        business_id: [
            bool(day)
            and day.opens <= hhmm
            and (day.closes > hhmm or day.closes < day.opens)
            for day in days
            for hhmm in range(0, 2400, 100)
        ]
        for business_id, days in read_open_listings(spark, data_dir)
        .select("business_id", spans)
        .collect()
    }
    result = schedule_clusters(spark, data_dir).toPandas()
    assert sorted(result["business_id"]) == sorted(
        key for key, flags in hourly_flags.items() if any(flags)
    )
    assert set(result["cluster_id"]) <= set(range(8))

    features = np.array(
        [hourly_flags[business_id] for business_id in result["business_id"]], float
    )
    labels = pd.factorize(result["cluster_id"])[0]
    assert len(np.unique(features, axis=0)) == len(
        np.unique(np.column_stack([features, labels]), axis=0)
    )
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_dist = distances[np.arange(len(features)), labels]
    assert result["distance"].to_numpy() == pytest.approx(assigned_dist, abs=1e-9)
    return (
        assigned_dist,
        distances.min(axis=1),
        ((features - features.mean(axis=0)) ** 2).sum(axis=1),
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_within_cluster_variance_is_low(spark, sample_root, size):
    assigned_dist, nearest_dist, global_dist = check_cluster_distances(
        spark, str(sample_root / size)
    )
    assert assigned_dist.sum() <= 0.55 * global_dist.sum()
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.9


def test_clustering_handles_edge_cases_and_few_distinct_schedules(
    spark, odd_dir, tmp_path
):
    check_cluster_distances(spark, odd_dir)
    listings = [
        business("a"),
        business("b", "08:30-16:45"),
        business("c", "20:0-2:0"),
        business("d", "9:10-9:50"),
    ]
    assigned_dist, _, _ = check_cluster_distances(
        spark, write_tables(tmp_path, businesses=listings)
    )
    assert assigned_dist.tolist() == [0, 0, 0]


def roc_auc(scored: pd.DataFrame) -> float:
    is_positive = scored["label"].to_numpy(bool)
    mean_rank = scored["probability"].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


@pytest.mark.parametrize(
    ("job", "size", "least_area"),
    [
        (predictions.predict_late_opening, "sf0.01", 0.8),
        (predictions.predict_late_opening, "sf0.1", 0.8),
        (predictions.predict_closed_businesses, "sf0.1", 0.62),
        (predictions.predict_cool_reviews, "sf0.1", 0.7),
    ],
)
def test_auc_and_calibration_on_held_out_rows(
    spark, sample_root, job, size, least_area
):
    held_out = job(spark, str(sample_root / size)).where("split = 'test'").toPandas()
    assert roc_auc(held_out) >= least_area
    assert held_out["probability"].mean() == pytest.approx(
        held_out["label"].mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (predictions.predict_late_opening, "businesses", "business_id"),
        (predictions.predict_closed_businesses, "businesses", "business_id"),
        (predictions.predict_cool_reviews, "reviews", "review_id"),
    ],
)
def test_edge_case_rows_are_scored_once_per_key(spark, odd_dir, job, table, key):
    scored = job(spark, odd_dir).toPandas()
    assert sorted(scored[key]) == sorted(
        {row[key] for row in read_rows(odd_dir, table)}
    )
    assert scored["probability"].between(0, 1).all()


def test_last_token_of_long_text_is_enough_to_separate_classes(spark, tmp_path):
    def make_review(i: int) -> dict:
        text = "so " * 2000 + ("Dreary.", "SUPERB!")[i % 2]
        return review(
            str(i),
            None,
            i % 2,
            text=text,
            date=timestamp_at_day(-1 if i < 40 else -999),
        )

    data_dir = write_tables(tmp_path, reviews=[*map(make_review, range(200))])
    assert (
        roc_auc(
            predictions.predict_cool_reviews(spark, data_dir)
            .where("split = 'test'")
            .toPandas()
        )
        == 1
    )


def test_labels_and_splits_with_insufficient_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        businesses=[
            business("a", "9:0-1:0"),
            business("7", is_open=0),
            business("8", "late", is_open=None),
        ],
        reviews=[
            review("old", "a", 2),
            review("new", "a", -1, date=timestamp_at_day(-366)),
            review("unvoted", "a", None),
        ],
    )
    assert_rows(
        predictions.predict_late_opening(spark, data_dir),
        [
            ("a", True, "train", 2 / 3),
            ("7", False, "test", 2 / 3),
            ("8", None, "unlabelled", 2 / 3),
        ],
    )
    assert_rows(
        predictions.predict_closed_businesses(spark, data_dir),
        [
            ("a", False, "train", 1 / 3),
            ("7", True, "test", 1 / 3),
            ("8", None, "unlabelled", 1 / 3),
        ],
    )
    assert_rows(
        predictions.predict_cool_reviews(spark, data_dir),
        [
            ("old", True, "train", 2 / 3),
            ("new", False, "test", 2 / 3),
            ("unvoted", None, "unlabelled", 2 / 3),
        ],
    )


def test_predictions_are_unaffected_by_held_out_votes_or_duplicates(
    spark, odd_dir, tmp_path
):
    reviews = {row["review_id"]: row for row in read_rows(odd_dir, "reviews")}
    for row in reviews.values():
        row.update(useful=0, funny=0)
        if row["date"] and row["date"].year >= 2024:
            row.update(cool=50)

    def predict_probabilities(data_dir: str):
        return predictions.predict_cool_reviews(spark, data_dir).select(
            "review_id", "probability"
        )

    altered_dir = write_tables(tmp_path, reviews=list(reviews.values()))
    assert_rows(
        predict_probabilities(altered_dir),
        collect_sorted_rows(predict_probabilities(odd_dir)),
        tolerance=1e-6,
    )
