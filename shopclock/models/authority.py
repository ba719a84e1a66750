"""Weighted PageRank on the bipartite graph of users and the businesses they reviewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopclock.models.review_graph import (
    BUSINESS,
    OPPOSITE_SIDE,
    USER,
    aggregate_messages,
    review_graph,
)
from shopclock.runtime import checkpoint

STEPS = 20
DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5


def authority_scores(
    reviews: DataFrame, votes_col: str, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute each business's ``degree`` and PageRank ``score`` after ``steps`` iterations.

    Edges are weighted by the positive values of ``votes_col``. All N nodes start at 1/N. In each iteration
    a node distributes its score to its neighbours in proportion to the edge weights, and its new score is
    ``(1 - damping) / N`` plus ``damping`` times the sum of its incoming contributions.

    Each side's scores depend only on the other side's previous scores, so an iteration computes just
    the side that the final business scores depend on, which halves the work.
    """
    weight, score = col("weight"), col("score")
    weighted_degree = F.sum(weight).alias("strength")
    score_per_weight = (score / col("strength")).alias("share")
    next_score = (1 - damping + damping * F.sum(weight * col("share"))).alias("score")

    with review_graph(
        reviews.filter(col(votes_col) > 0), F.sum(votes_col).alias("weight")
    ) as graph:
        side = USER if steps % 2 else BUSINESS
        nodes = graph.nodes(side, weighted_degree, lit(1.0).alias("score"))
        for steps_left in reversed(range(steps)):
            messages = graph.send(nodes.select(side, "degree", score_per_weight), side)
            side = OPPOSITE_SIDE[side]
            nodes = aggregate_messages(messages, side, weighted_degree, next_score)
            if steps_left % STEPS_PER_CHECKPOINT == 0:
                nodes = checkpoint(nodes)
    return graph.with_ids(nodes).select(
        "business_id", "degree", (score / graph.node_count).alias("score")
    )
