"""Decompose a review metric into additive business and user effects.

The effects minimise the squared error of ``mean + business effect + user effect`` with an L2 penalty
on the effects. Given the business effects, a user's optimal effect is the sum of that user's residuals
divided by their regularised count (the ``mass`` column): their review count plus the penalty.
Substituting this leaves one linear equation per business. Alternating least squares would need far
more iterations when a few users or businesses account for most of the reviews.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from shopclock.models.linear_system import solve
from shopclock.models.review_graph import (
    BUSINESS,
    USER,
    ReviewGraph,
    aggregate_messages,
    review_graph,
)

PENALTY = 5.0
TOLERANCE = 1e-7


def business_effects(
    reviews: DataFrame,
    value_col: str,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each business's ``review_count`` and ``level``.

    ``level`` is the global mean of ``value_col`` plus the business effect, solved to within ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    valid_reviews = reviews.filter(isnotnull(value_col))
    with review_graph(
        valid_reviews, count("*").alias("weight"), F.sum(value_col).alias("total")
    ) as graph:
        mean = graph.edges[USER].agg(F.sum("total") / F.sum("weight")).first()[0]
        solution = solve(
            _build_equations(graph, mean, penalty),
            partial(_multiply, graph, penalty),
            tolerance,
        )
    return graph.with_ids(solution).select(
        "business_id", "review_count", (col("solution") + mean).alias("level")
    )


def _build_equations(graph: ReviewGraph, mean: float, penalty: float) -> DataFrame:
    weight = col("weight")
    residual = col("total") - weight * mean
    regularised_count = F.sum(weight) + penalty
    users = graph.nodes(
        USER,
        regularised_count.alias("mass"),
        (F.sum(residual) / regularised_count).alias("user_effect"),
    )
    normalised_weight = weight / col("mass")
    return aggregate_messages(
        graph.send(users, USER),
        BUSINESS,
        F.sum(weight).alias("review_count"),
        F.sum(residual - weight * col("user_effect")).alias("target"),
        (F.sum(weight * (1 - normalised_weight)) + penalty).alias("diagonal"),
        ((F.sum(normalised_weight) + 1) * penalty).alias("margin"),
    )


def _multiply(graph: ReviewGraph, penalty: float, businesses: DataFrame) -> DataFrame:
    """Compute the matrix-vector product by passing messages from businesses to users and back.

    The matrix is never materialised, as it has an entry for every pair of businesses that share a user.
    """
    weight, vector = col("weight"), col("vector")
    regularised_mean = (F.sum(weight * vector) / (F.sum(weight) + penalty)).alias(
        "absorbed"
    )
    users = aggregate_messages(
        graph.send(businesses.select(BUSINESS, "degree", "vector"), BUSINESS),
        USER,
        regularised_mean,
    )
    user_contributions = (
        graph.send(users, USER)
        .groupBy(BUSINESS)
        .agg(F.sum(weight * col("absorbed")).alias("returned"))
    )
    product = (col("review_count") + penalty) * vector - col("returned")
    return (
        businesses.join(user_contributions, BUSINESS)
        .withColumn("product", product)
        .drop("returned")
    )
