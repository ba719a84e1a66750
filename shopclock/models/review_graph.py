"""Bipartite user-business review graph, partitioned for iterative message passing."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, pmod, xxhash64

from shopclock.operators.joins import (
    SALT_COLUMN,
    replicate_for_salts,
    join_group_summary,
    salt_count,
)
from shopclock.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    get_shuffle_partitions,
)

# The two sides of the graph. Each names a column of numeric surrogate keys for the lengthy IDs in ``<side>_id``.
USER, BUSINESS = "user", "business"
OPPOSITE_SIDE = {USER: BUSINESS, BUSINESS: USER}

# Small graphs use fewer partitions than the session setting, since each partition adds overhead to every iteration.
MIN_EDGES_PER_PARTITION = 50_000


@dataclass(frozen=True)
class ReviewGraph:
    """User-business edges, partitioned and cached once per side to avoid shuffling them in each iteration.

    The edges of high-degree businesses and users are salted across several partitions.
    """

    edges: Mapping[str, DataFrame]
    business_ids: DataFrame
    node_count: int

    def nodes(self, side: str, *totals: Column) -> DataFrame:
        """Return the nodes of ``side`` with their ``degree`` and the ``totals`` aggregated over their edges."""
        return aggregate_messages(self.edges[side], side, *totals)

    def send(self, nodes: DataFrame, side: str) -> DataFrame:
        """Join each edge to the attributes of its node on ``side``. ``nodes`` must include ``degree``."""
        replicated_nodes = replicate_for_salts(nodes, "degree").drop("degree")
        return (
            self.edges[side]
            .join(replicated_nodes, [side, SALT_COLUMN])
            .drop(side, SALT_COLUMN)
        )

    def with_ids(self, businesses: DataFrame) -> DataFrame:
        """Add the original ``business_id`` to the business nodes."""
        return businesses.join(self.business_ids, BUSINESS)


def aggregate_messages(edges: DataFrame, side: str, *totals: Column) -> DataFrame:
    """Aggregate edge messages per node of ``side``, adding the edge count as ``degree``."""
    return edges.groupBy(side).agg(count("*").alias("degree"), *totals)


@contextmanager
def review_graph(reviews: DataFrame, *edge_totals: Column) -> Iterator[ReviewGraph]:
    """Yield a graph with one edge per user-business pair in ``reviews`` and ``edge_totals`` as edge attributes."""
    spark = reviews.sparkSession
    valid_reviews = reviews.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
    pairs = checkpoint(
        valid_reviews.groupBy("user_id", "business_id").agg(*edge_totals)
    )
    users, businesses = run_concurrently(
        spark, [partial(_index_nodes, pairs, side) for side in OPPOSITE_SIDE]
    )
    node_count, degree_sum = (
        users.union(businesses).agg(count("*"), F.sum("user_degree")).first()
    )
    num_partitions = min(
        (degree_sum or 0) // 2 // MIN_EDGES_PER_PARTITION + 1,
        get_shuffle_partitions(spark),
    )

    edges = join_group_summary(
        pairs, users, ["user_id"], size="user_degree", spread_by="business_id"
    )
    edges = join_group_summary(
        edges, businesses, ["business_id"], size="business_degree", spread_by=USER
    )
    edges = checkpoint(edges.drop("user_id", "business_id"))

    with ExitStack() as caches:

        def cache_edges_by(side: str) -> DataFrame:
            salt = pmod(
                xxhash64(OPPOSITE_SIDE[side]), salt_count(edges, f"{side}_degree")
            )
            salted = edges.withColumn(SALT_COLUMN, salt).drop(
                "user_degree", "business_degree"
            )
            partitioned = salted.repartition(
                num_partitions, side, SALT_COLUMN
            ).sortWithinPartitions(side, SALT_COLUMN)
            return caches.enter_context(cached(partitioned))

        dfs = run_concurrently(
            spark, [partial(cache_edges_by, side) for side in OPPOSITE_SIDE]
        )
        yield ReviewGraph(
            dict(zip(OPPOSITE_SIDE, dfs, strict=True)),
            businesses.drop("business_degree"),
            node_count,
        )


def _index_nodes(pairs: DataFrame, side: str) -> DataFrame:
    """Return each ID of ``side`` with its degree and surrogate key. Checkpointing keeps the keys stable."""
    nodes = pairs.groupBy(f"{side}_id").agg(count("*").alias(f"{side}_degree"))
    return checkpoint(nodes.withColumn(side, monotonically_increasing_id()))
