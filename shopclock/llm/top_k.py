"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

If two vectors are split into segments of length ``n``, their squared distance is at least the sum over the
segments of ``n * ((difference of means)^2 + (difference of standard deviations)^2)``, and finer segments give
a tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
Since ``2 * q.x = |q|^2 + |x|^2 - |q - x|^2``, a lower bound on the distance gives an upper bound on the score.
A candidate is pruned at the first resolution at which it cannot beat a query's current k-th best score.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from shopclock.runtime import checkpoint_as_table

# Approximate number of vector components per block. A task holds one query block and one candidate block.
COMPONENTS_PER_BLOCK = 1 << 19
SEGMENT_LENGTHS = (32, 8, 2)

_QUERIES_PER_STEP = 128
_CANDIDATES_PER_STEP = 1024
_COMPONENTS_PER_BATCH = 1 << 16
# To allow for floating-point error, bounds are relaxed by this fraction of the product of the norms.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector_col: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` of each component, or null if the vector or a component is null, NaN or infinite."""
    values = col(vector_col).cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return when(is_finite, transform(values, lambda value: floor(value * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored. A
    query is not matched with its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a
    long. Duplicate ids are deduplicated by keeping the smallest vector.

    Neither side is broadcast: query blocks are cross joined with candidate blocks, and the task for each
    pair emits ``k`` rows per query. ``segment_lengths`` and ``block_components`` only affect performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    num_query_blocks, num_candidate_blocks = (
        _count_blocks(df, block_components) for df in (queries, candidates)
    )
    tiled_queries = queries.withColumns(
        {
            "query_block": _assign_block(num_query_blocks),
            "candidate_block": _explode_all_blocks(num_candidate_blocks),
        }
    )
    tiled_candidates = candidates.withColumns(
        {
            "query_block": _explode_all_blocks(num_query_blocks),
            "candidate_block": _assign_block(num_candidate_blocks),
        }
    )
    tile_keys = ["query_block", "candidate_block"]
    matches = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search(left, right, k, segment_lengths),
            _MATCHES_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    return checkpoint_as_table(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _count_blocks(df: DataFrame, block_components: int) -> int:
    return math.ceil(
        (df.agg(F.sum(size("vector") + 1)).first()[0] or 1) / block_components
    )


def _assign_block(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled so that their distances never exceed the true ones."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics from coarse to fine."""

    def __init__(
        self, table: pa.Table, dimensions: int, segment_lengths: Sequence[int]
    ) -> None:
        table = table.sort_by("vec_id")
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(table), dimensions), np.int64)
        self.vectors[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _search(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        dimensions = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (query_table, candidate_table)
            )
        )
        candidates = _VectorBlock(candidate_table, dimensions, segment_lengths)
        for start in range(0, len(query_table), _QUERIES_PER_STEP):
            queries = _VectorBlock(
                query_table.slice(start, _QUERIES_PER_STEP), dimensions, segment_lengths
            )
            matches.append(_find_top_matches(queries, candidates, k))
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _find_top_matches(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the query ids, candidate ids and scores of each query's top ``k`` matches.

    Candidates are processed in batches of increasing size, to establish a pruning threshold early.
    """
    top_k = np.zeros((3, 0), np.int64)
    has_k = np.zeros(len(queries.ids), bool)
    kth_score = np.zeros(len(queries.ids), np.int64)
    start = 0
    while start < len(candidates.ids):
        stop = min(
            start + min(start + 4 * k, _CANDIDATES_PER_STEP), len(candidates.ids)
        )
        query_idx, candidate_idx = _prune_pairs(
            queries,
            candidates,
            np.arange(start, stop),
            np.where(has_k, kth_score, -np.inf),
        )
        scores = _exact_scores(queries, candidates, query_idx, candidate_idx)
        # Ids are in ascending order, so a candidate that ties with the k-th best loses the tie-break.
        is_better = ~has_k[query_idx] | (scores > kth_score[query_idx])
        top_k = np.hstack(
            [top_k, [query_idx[is_better], candidate_idx[is_better], scores[is_better]]]
        )
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        top_k, kth = top_k[:, rank < k], top_k[:, rank == k - 1]
        has_k[kth[0]], kth_score[kth[0]] = True, kth[2]
        start = stop
    return np.array([queries.ids[top_k[0]], candidates.ids[top_k[1]], top_k[2]])


def _prune_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query and candidate indices of the pairs whose upper bound meets the threshold at every resolution.

    Queries and candidates with no remaining pairs are dropped before the next resolution.
    """
    rows = np.arange(len(queries.ids))
    is_active = queries.ids[:, None] != candidates.ids[columns]
    thresholds = (
        thresholds - _TOLERANCE * queries.norms * candidates.norms[columns].max()
    )
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        # The statistics preserve the norm, so their inner product is (|q|^2 + |x|^2 - minimum squared distance) / 2.
        is_active &= (
            query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
        )
        active_rows = is_active.any(axis=1)
        active_columns = is_active.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        is_active = is_active[active_rows].compress(active_columns, axis=1)
    row, column = np.nonzero(is_active)
    return rows[row], columns[column]


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(query_idx), np.int64)
    batch_size = _COMPONENTS_PER_BATCH // queries.vectors.shape[1] + 1
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.vectors[query_idx[batch]],
            candidates.vectors[candidate_idx[batch]],
        )
    for pair in np.flatnonzero(
        queries.norms[query_idx] * candidates.norms[candidate_idx]
        >= _INT64_INFO.max / 2
    ):
        unclamped = queries.vectors[query_idx[pair]].astype(
            object
        ) @ candidates.vectors[candidate_idx[pair]].astype(object)
        scores[pair] = min(max(unclamped, _INT64_INFO.min), _INT64_INFO.max)
    return scores
