"""Solve a large sparse linear system stored as a DataFrame with one row per unknown."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopclock.runtime import IterationCheckpoint

MAX_STEPS = 500


def solve(
    equations: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Return ``equations`` with a ``solution`` column whose values are accurate to within ``tolerance``.

    The matrix must be symmetric and diagonally dominant. Each row holds its right-hand side (``target``),
    its ``diagonal`` entry, and its diagonal dominance ``margin``. ``matvec`` takes a DataFrame with a
    ``vector`` column and adds the matrix-vector product as ``product``.

    Uses the Jacobi-preconditioned conjugate gradient method in the Chronopoulos and Gear (1989) variant,
    which needs one product and one aggregation per iteration. The stopping criterion is a guaranteed
    error bound: the maximum of ``abs(residual) / margin`` over all rows.
    """
    residual = col("residual")
    vector = col("vector")
    product = col("product")
    zeros = dict.fromkeys(("solution", "direction", "direction_product"), lit(0.0))
    checkpointer = IterationCheckpoint()
    state = (
        checkpointer.advance(equations)
        .withColumnRenamed("target", "residual")
        .withColumns(zeros)
    )
    prev_norm, step_size = math.inf, 1.0
    for _ in range(MAX_STEPS):
        state = checkpointer.advance(
            matvec(state.withColumn("vector", residual / col("diagonal")))
        )
        norm, curvature, error_bound = state.agg(
            F.sum(vector * residual),
            F.sum(vector * product),
            F.max(F.abs(residual) / col("margin")),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state

        momentum, prev_norm = norm / prev_norm, norm
        step_size = norm / (curvature - momentum * norm / step_size)
        direction = vector + col("direction") * momentum
        direction_product = product + col("direction_product") * momentum
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "solution": col("solution") + direction * step_size,
                "residual": residual - direction_product * step_size,
            }
        )
    raise RuntimeError(
        f"the solution did not settle to within {tolerance} in {MAX_STEPS} steps"
    )
