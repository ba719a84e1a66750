"""Find the most similar businesses by exact Jaccard similarity of their reviewer sets.

Generating business pairs through shared reviewers is quadratic in each reviewer's degree. The most
prolific reviewers would dominate that cost, so they are excluded from pair generation and encoded as a
bitmask per business, which adds their contribution to the pairs found through other reviewers. Among
candidates that share only prolific reviewers with a business, those with the fewest reviewers are the
most similar, so a shortlist per mask covers them.

The remaining pairs still outnumber the reviews, so they are never shuffled. Businesses are hashed into
blocks, and each pair of blocks forms a tile. Each reviewer's businesses are sent to the tiles for their
blocks, where a task generates the pairs, computes complete counts and emits only the top k per business.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopclock.operators.joins import join_group_summary
from shopclock.runtime import checkpoint_as_table, get_shuffle_partitions

# Number of reviewers in the bitmask; each subset gets a shortlist. Any other reviewer has under 10% of the reviews.
PROLIFIC_REVIEWERS = 10

# Target number of pairs per task, sized to fit in memory. Each task gets several tiles to balance the load.
PAIRS_PER_TASK = 500_000
TILES_PER_TASK = 2

# A review is replicated to at most one tile per block. More blocks are used only when the tasks need more tiles.
MIN_BLOCKS = 32

_CANDIDATE_RENAMES = {
    "business_id": "similar_id",
    "reviewers": "its_reviewers",
    "mask": "its_mask",
}


def find_most_similar(
    reviews: DataFrame, businesses: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """For each of ``businesses``, find the ``count`` most similar other businesses flagged ``is_candidate``.

    Returns ``business_id``, ``position``, ``similar_id``, ``shared_reviewers`` (at least ``min_shared``) and
    ``similarity``, the Jaccard index of the two reviewer sets. Ties are broken by smallest ID.
    """
    if min(count, min_shared) < 1:
        raise ValueError("count and min_shared must be at least 1")
    edges = checkpoint_as_table(
        reviews.select("user_id", "business_id").dropna().distinct()
    )
    users = checkpoint_as_table(
        edges.groupBy("user_id").agg(F.count("*").alias("degree")).filter("degree > 1")
    )
    prolific_ids = [
        user.user_id
        for user in users.orderBy(desc("degree"), "user_id").take(PROLIFIC_REVIEWERS)
    ]
    user_bit = coalesce(
        *(when(col("user_id") == user, 1 << i) for i, user in enumerate(prolific_ids)),
        lit(0),
    )

    profiles = checkpoint_as_table(
        edges.groupBy("business_id")
        .agg(F.count("*").alias("reviewers"), bit_or(user_bit).alias("mask"))
        .join(
            businesses.selectExpr(
                "business_id", "is_candidate IS TRUE AS is_candidate"
            ),
            "business_id",
            "left",
        )
    )
    is_eligible = isnotnull("is_candidate") & (col("reviewers") >= min_shared)
    joined = join_group_summary(
        edges.filter(user_bit == 0),
        profiles,
        ["business_id"],
        "reviewers",
        spread_by="user_id",
    )

    num_pairs = (
        users.filter(user_bit == 0)
        .selectExpr("sum(degree * (degree - 1) / 2)")
        .first()[0]
        or 0
    )
    num_tasks = max(
        get_shuffle_partitions(reviews.sparkSession),
        math.ceil(num_pairs / PAIRS_PER_TASK),
    )
    num_blocks = max(MIN_BLOCKS, math.isqrt(2 * TILES_PER_TASK * num_tasks))
    overlap_counts = (
        _through_reviewers(
            _group_into_tiles(joined.filter(is_eligible), num_blocks).repartition(
                num_tasks, "tile"
            )
        )
        .groupBy(
            "tile",
            "one",
            "other",
            "one_is_candidate",
            "other_is_candidate",
            "summed_sizes",
            "shared_prolific",
        )
        .agg((F.count("*") + col("shared_prolific")).alias("shared_reviewers"))
        .filter(col("shared_reviewers") >= min_shared)
    )
    # Bitmasks undercount a pair that also shares non-prolific reviewers. Either its full count
    # supersedes the undercount, or ``count`` other pairs outrank it.
    pairs = (
        _top_pairs(_to_directed_pairs(overlap_counts), count)
        .drop("position", "similarity")
        .unionByName(
            _pairs_from_bitmasks(profiles.filter(is_eligible), count, min_shared)
        )
        .groupBy("business_id", "similar_id", "summed_sizes")
        .agg(F.max("shared_reviewers").alias("shared_reviewers"))
    )
    return _top_pairs(pairs, count).select(
        "business_id", "position", "similar_id", "shared_reviewers", "similarity"
    )


def _group_into_tiles(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per reviewer and ``tile``, with their businesses in its two blocks as ``ones`` and ``others``.

    ``others`` is null for diagonal tiles, which pair a block with itself.
    """
    member = struct("business_id", "reviewers", "mask", "is_candidate")
    per_block = (
        edges.repartition("user_id")
        .groupBy(
            "user_id", pmod(xxhash64("business_id"), lit(num_blocks)).alias("block")
        )
        .agg(collect_list(member).alias("members"))
    )
    return (
        per_block.groupBy("user_id")
        .agg(collect_list(struct("block", "members")).alias("parts"))
        .select("parts", explode("parts").alias("low"))
        .select("low", explode("parts").alias("high"))
        .filter(
            "low.block < high.block OR low.block = high.block AND size(low.members) > 1"
        )
        .selectExpr(
            f"low.block * {num_blocks} + high.block AS tile",
            "low.members AS ones",
            "if(low.block < high.block, high.members, NULL) AS others",
        )
    )


def _through_reviewers(tiles: DataFrame) -> DataFrame:
    """Return one row per business pair and shared reviewer. A pair always has the same order and tile."""
    return (
        tiles.select("*", explode("ones").alias("one"))
        .select("*", explode(coalesce("others", "ones")).alias("other"))
        .filter("others IS NOT NULL OR one.business_id < other.business_id")
        .filter("one.is_candidate OR other.is_candidate")
        .selectExpr(
            "tile",
            "one.business_id AS one",
            "other.business_id AS other",
            "one.is_candidate AS one_is_candidate",
            "other.is_candidate AS other_is_candidate",
            "one.reviewers + other.reviewers AS summed_sizes",
            "bit_count(one.mask & other.mask) AS shared_prolific",
        )
    )


def _to_directed_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, keeping the rows whose ``similar_id`` is a candidate."""
    stack = expr(
        "stack(2, one, other, other_is_candidate, other, one, one_is_candidate)"
    )
    stacked = pairs.select(
        stack.alias("business_id", "similar_id", "is_candidate"),
        "summed_sizes",
        "shared_reviewers",
    )
    return stacked.filter("is_candidate").drop("is_candidate")


def _top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` pairs per business by ``similarity``, with their rank as ``position``."""
    intersection_size = col("shared_reviewers")
    rank_window = Window.partitionBy("business_id").orderBy(
        desc("similarity"), "similar_id"
    )
    return (
        pairs.withColumn(
            "similarity", intersection_size / (col("summed_sizes") - intersection_size)
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
    )


def _pairs_from_bitmasks(profiles: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Pair each business with the candidates having the fewest reviewers, per number of shared prolific reviewers."""

    def take_smallest(df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy("its_reviewers", "similar_id")
        )
        # Keep one extra row, since a business may appear in its own shortlist.
        return (
            df.withColumn("place", rank).filter(col("place") <= count + 1).drop("place")
        )

    def explode_subsets(df: DataFrame, mask_col: str) -> DataFrame:
        subsets = df.withColumn("subset", explode(sequence(lit(0), mask_col)))
        return subsets.filter(
            f"subset & {mask_col} = subset AND bit_count(subset) >= {min_shared}"
        )

    profiles = profiles.filter(bit_count("mask") >= min_shared)
    candidates = (
        profiles.filter("is_candidate")
        .select(*_CANDIDATE_RENAMES)
        .withColumnsRenamed(_CANDIDATE_RENAMES)
    )
    by_subset = take_smallest(
        explode_subsets(take_smallest(candidates, "its_mask"), "its_mask"), "subset"
    )
    matches = explode_subsets(profiles.select("mask").distinct(), "mask").join(
        by_subset, "subset"
    )
    by_size = matches.select(
        "mask", bit_count("subset").alias("size"), *_CANDIDATE_RENAMES.values()
    ).distinct()
    # Safe to broadcast: at most 2 ** PROLIFIC_REVIEWERS * PROLIFIC_REVIEWERS * (count + 1) rows.
    shortlists = broadcast(take_smallest(by_size, "mask", "size"))
    pairs = profiles.join(shortlists, "mask").filter("business_id <> similar_id")
    return pairs.selectExpr(
        "business_id",
        "similar_id",
        "reviewers + its_reviewers AS summed_sizes",
        "bit_count(mask & its_mask) AS shared_reviewers",
    )
