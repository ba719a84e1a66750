import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shopclock.llm.jobs import exact_top_k
from shopclock.llm.top_k import (
    SEGMENT_LENGTHS,
    segment_statistics,
    top_k_by_inner_product,
)
from tests.compare import assert_equals_sql, assert_rows


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (i, vector)
        for i, vector in rows
        if i is not None and vector is not None and None not in vector
    ]
    vectors = dict(sorted(valid_rows, reverse=True))
    result = []
    for query_id, query in vectors.items():
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in vectors.items()
            if i != query_id
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for i, score in scores.items()
        )
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return result


def test_exact_top_k_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(exact_top_k(spark, corpus_dir), exact_top_k, corpus_dir)


@pytest.mark.parametrize(
    "count, k, block_components", [(400, 4, 3000), (400, 1, 10**6), (3, 50, 10**6)]
)
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(
    spark, count, k, block_components
):
    rng = random.Random(count)
    repeated_vector = [rng.randint(-9, 9) for _ in range(37)]
    rows = [
        (i, repeated_vector if i % 3 == 0 else [rng.randint(-9, 9) for _ in range(37)])
        for i in range(count)
    ]
    edge_cases = [
        None,
        [],
        [1, None],
        [0] * 37,
        [5],
        [2**62, -(2**62)],
        [2**62, 2**62],
        [-(2**62), 3],
    ]
    rows += [
        *enumerate(edge_cases, start=-20),
        (None, repeated_vector),
        rows[1],
        (2, [-99]),
    ]
    conflicting_columns = {"rank": lit(0), "score": lit("")}
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).withColumns(conflicting_columns)
    assert_rows(
        top_k_by_inner_product(
            vectors_df, vectors_df, k, block_components=block_components
        ),
        brute_force_top_k(rows, k),
    )


def test_finer_segments_give_tighter_lower_bounds():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 500, 70))
    differences = [
        segment_statistics(left, length) - segment_statistics(right, length)
        for length in SEGMENT_LENGTHS
    ]
    bounds = [np.linalg.norm(difference, axis=1) for difference in differences]
    assert (np.diff([*bounds, np.linalg.norm(left - right, axis=1)], axis=0) > 0).all()
