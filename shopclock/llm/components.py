"""Distributed connected components for corpus-scale graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from shopclock.operators.joins import join_group_summary
from shopclock.runtime import IterationCheckpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. In each iteration, a node takes its smallest neighbor as its parent. The edge
    to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints (based on
    Liu and Tarjan, 2019). Path lengths halve each iteration, the edge count never grows, and high-degree nodes
    are salted.
    """
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(
        _merged(input_edges, col("a"), col("b"), moved=lit(True))
    )
    while not edges.filter("moved").isEmpty():
        parents = (
            edges.select(explode(array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("parent"), count("*").alias("degree"))
        )
        for endpoint, other in (("high", "low"), ("low", "high")):
            endpoint_parents = parents.withColumnsRenamed(
                {"node": endpoint, "parent": f"above_{endpoint}"}
            )
            edges = join_group_summary(
                edges, endpoint_parents, [endpoint], size="degree", spread_by=other
            ).drop("degree")
        is_parent_edge = col("above_high") == col("low")
        new_src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        moved = ~is_parent_edge | (col("above_low") != col("low"))
        edges = checkpoint.advance(_merged(edges, new_src, col("above_low"), moved))
    return edges.selectExpr("high AS node", "low AS root")


def _merged(edges: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    )
