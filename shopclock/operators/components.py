"""Connected components for graphs whose edges mostly connect nearby nodes."""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shopclock.runtime import checkpoint


def connected_components(
    edges: DataFrame, region_fn: Callable[[Column, int], Column]
) -> DataFrame:
    """Label each ``node`` of the integer edges ``(one, other)`` with the smallest node ID in its ``component``.

    ``region_fn(node, level)`` must partition the nodes into regions of bounded size at level 0, and into
    progressively larger ones at higher levels. Each level contracts every region's subgraph to one node
    per component and forwards only the cross-region edges, so even long paths converge in a few levels.
    """

    def find_local_roots(region: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [region["one"].to_numpy(), region["other"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        return pa.table({"node": nodes, "root": nodes[roots]})

    needs_merge = col("root") != col("component")
    labels_by_level = []
    for level in count():
        roots = checkpoint(
            edges.withColumn("region", region_fn(col("one"), level))
            .groupBy("region")
            .applyInArrow(find_local_roots, "node bigint, root bigint")
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
        )
        labels_by_level.append(roots.filter(~needs_merge).select("node", "component"))
        if roots.filter(needs_merge).isEmpty():
            break
        edges = (
            roots.filter(needs_merge)
            .select("component", "root")
            .distinct()
            .toDF("one", "other")
        )

    labels = labels_by_level.pop()
    while labels_by_level:
        merged = labels_by_level.pop().join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels
