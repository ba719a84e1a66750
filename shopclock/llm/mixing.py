"""Sample a training mixture with target weights over a hierarchy, such as domain, then language, then source.

A token budget is allocated top-down. Each node splits its budget among its children by weight,
capped at each child's capacity. A child's shortfall is redistributed to its siblings first, and only
their combined shortfall is redistributed to the parent's siblings. Each leaf then samples its
documents in epochs, each shuffled with its own seed, until its budget is met.

Only DataFrame operations are used: no Python runs on the executors, and nothing is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from shopclock.llm.columns import as_column, unwrap_rows, word_count, wrap_rows
from shopclock.llm.ordering import total_before
from shopclock.operators.joins import join_group_summary
from shopclock.runtime import checkpoint_as_table


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to their siblings."""

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0  # default weight for each unlisted value, including null

    def __post_init__(self) -> None:
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, value: Column) -> Column:
        weight_cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(float(self.other_weight)))


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: hierarchy levels (root first), target size and maximum epochs per document."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_multiple: float = (
        1.0  # target size as a multiple of corpus tokens; ignored if ``total_tokens`` is set
    )
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_multiple) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch, and a size that is not negative"
            )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample from ``docs``, adding or replacing a zero-based ``epoch`` column.

    ``tokens`` is a row's size and defaults to the word count of ``text``. Documents are never split, so a leaf
    may exceed its budget by less than one document. If the corpus cannot meet the target size, all of it is
    sampled ``max_epochs`` times. The sample depends on the seed and the ids, not on partitioning or row order.

    Null is treated as a regular value at each level. Rows with a null or non-positive token count and rows
    under a zero-weight node are never sampled. Within a leaf, rows with the same id (including null) and the
    same size are sampled together.
    """
    wrapped = wrap_rows(
        docs,
        doc_id=col("doc_id"),
        path=array(
            *(as_column(level.column).cast("string") for level in mixture.levels)
        ),
        tokens=(word_count() if tokens is None else tokens).cast("long"),
    )
    sizes = checkpoint_as_table(wrapped.drop("row")).filter("tokens > 0")
    leaves = checkpoint_as_table(
        sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("size")
        )
    )
    quotas = checkpoint_as_table(
        allocate_leaf_budgets(leaves, mixture).selectExpr(
            "path", "size", "budget div supply AS epochs", "budget % supply AS rest"
        )
    )

    # Full epochs need no ordering. For the final partial epoch, find the hash cutoff at which the budget is met.
    sample_hash = xxhash64(lit(mixture.seed), "epochs", "doc_id", "tokens")
    # Pre-aggregate rows that share a hash to avoid skew: a single task would otherwise sort them all.
    sample_units = sizes.groupBy("path", "doc_id", "tokens").agg(
        F.sum("tokens").alias("joint_tokens")
    )
    candidates = (
        join_group_summary(sample_units, quotas, ["path"], "size", "doc_id")
        .filter("rest > 0")
        .withColumn("draw", sample_hash)
    )
    cutoffs = (
        total_before(candidates, "path", "draw", col("joint_tokens"))
        .filter("before < rest")
        .groupBy("path")
        .agg(F.max("draw").alias("last_draw"))
    )
    # Materialize the sampling plan so Spark knows its size and can broadcast it if small, avoiding a text shuffle.
    sampling_plan = checkpoint_as_table(quotas.join(cutoffs, "path", "left"))

    in_last_epoch = coalesce(sample_hash <= col("last_draw"), lit(False))
    n_samples = when(
        col("tokens") > 0, col("epochs").cast("int") + in_last_epoch.cast("int")
    )
    sampled = join_group_summary(
        wrapped, sampling_plan, ["path"], "size", "doc_id"
    ).select(
        "row", posexplode(array_repeat(lit(True), n_samples)).alias("epoch", "drawn")
    )
    return unwrap_rows(sampled, epoch=col("epoch"))


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``budget`` to ``leaves``, given each leaf's ``path`` and available token count (``supply``).

    Leaves under a zero-weight node are excluded. The budgets sum to the mixture's target size, capped at
    the total capacity of the leaves.
    """
    weights = [
        level.weight_of(col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    has_positive_weights = array_min(array(*weights)) > 0
    target_tokens = (
        F.round(F.sum("supply") * mixture.corpus_multiple)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        lit(target_tokens).cast("long").alias("budget")
    )
    for depth, weight in enumerate(weights):
        children = (
            leaves.filter(has_positive_weights)
            .groupBy(
                F.slice("path", 1, depth + 1).alias("child"), weight.alias("weight")
            )
            .agg((F.sum("supply") * mixture.max_epochs).alias("capacity"))
            .withColumn("node", F.slice("child", 1, depth))
        )
        budgets = _allocate_sibling_budgets(children.join(budgets, "node"))
    return leaves.join(budgets.withColumnRenamed("node", "path"), "path")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each child, at the rate that exhausts its parent's ``budget``."""
    sibling_window = Window.partitionBy("node").orderBy(
        col("capacity") / col("weight"), "child"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Children hit capacity in this order. Each row's rate assumes only earlier rows are capped; the maximum is correct.
    remaining_budget = col("budget") - (
        F.sum("capacity").over(running_window) - col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    # Round the running total rather than each share so that no tokens are lost to rounding.
    rounded_share = col("reached") - lag("reached", 1, 0).over(sibling_window)
    return (
        children.withColumn("rate", remaining_budget / remaining_weight)
        .withColumn(
            "share", least("capacity", F.max("rate").over(full_window) * col("weight"))
        )
        .withColumn(
            "reached", F.round(F.sum("share").over(running_window)).cast("long")
        )
        .withColumn("whole_tokens", least("capacity", rounded_share))
        .selectExpr("child AS node", "whole_tokens AS budget")
    )
