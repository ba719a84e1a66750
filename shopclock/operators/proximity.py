"""Exact single-linkage clustering of places by distance, without an all-pairs comparison.

Places in the same grid cell are within the distance threshold, so only cells need to be linked.
Nearby cells are compared by their bounding boxes and a few sampled positions (probes), which
resolves nearly every pair. Unresolved cells are subdivided into smaller patches and compared the
same way until all pairs are resolved. No task ever holds all rows of a dense cell.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    floor,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from shopclock.functions import geo
from shopclock.functions.evaluation import prevent_inlining
from shopclock.operators.components import connected_components
from shopclock.operators.joins import join_group_summary
from shopclock.runtime import checkpoint, checkpoint_as_table

PROBES_PER_PATCH = 32

# Tile width in cells. Each tile is linked in a single task; each subsequent level is 8 times as wide.
CELLS_PER_TILE = 512

# Smallest distance in metres that double-precision coordinates can distinguish.
_RESOLUTION = 1e-9

_CELL_PAIR_KEYS = ["one_cell", "other_cell"]


def cluster_by_proximity(
    places: DataFrame,
    key: str,
    metres: float,
    probes: int = PROBES_PER_PATCH,
    tile: int = CELLS_PER_TILE,
) -> DataFrame:
    """Cluster ``places`` and return each one's ``group_id`` (its cluster's smallest ``key``) and ``group_size``.

    ``places`` must have a unique ``key`` and a valid ``latitude`` and ``longitude``. Two places are
    linked if their great-circle distance is at most ``metres``. ``probes`` and ``tile`` only tune
    how the work is partitioned and do not affect the result.
    """
    grid = geo.Grid(metres)
    lat_lon = col("latitude"), col("longitude")
    points = checkpoint(
        places.select(
            key,
            grid.cell_of(*lat_lon).alias("cell"),
            geo.to_cartesian(*lat_lon).alias("position"),
        )
    )
    members = points.withColumns({"patch": col("cell"), "_spread": xxhash64(key)})
    cells = checkpoint(
        _summarize_patches(members, probes, F.min(key).alias("first_key"))
    )

    edges = _find_linked_cells(members, cells, grid, probes)
    components = connected_components(
        edges, lambda cell, level: geo.cell_to_tile(cell, tile * 8**level)
    )
    labelled_cells = checkpoint(
        cells.join(components.toDF("patch", "component"), "patch", "left").select(
            col("patch").alias("cell"),
            "size",
            "first_key",
            coalesce("component", "patch").alias("group"),
        )
    )
    clusters = labelled_cells.groupBy("group").agg(
        F.min("first_key").alias("group_id"), F.sum("size").alias("group_size")
    )
    labelled_points = join_group_summary(
        points, labelled_cells, ["cell"], size="size", spread_by=key
    )
    clustered_points = join_group_summary(
        labelled_points, clusters, ["group"], size="group_size", spread_by=key
    )
    return clustered_points.select(key, "group_id", "group_size")


def _summarize_patches(
    members: DataFrame, probes: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each patch's ``size``, bounding ``box`` and a sample of up to ``probes`` positions."""
    sample_window = Window.partitionBy("patch").orderBy(xxhash64("position"))
    samples = (
        members.withColumn("_draw", row_number().over(sample_window))
        .filter(col("_draw") <= probes)
        .groupBy("patch")
        .agg(collect_list("position").alias("probes"))
    )
    box = geo.bounding_box(col("position")).alias("box")
    return (
        members.groupBy("patch")
        .agg(count("*").alias("size"), box, *extra_aggs)
        .join(samples, "patch")
    )


def _find_linked_cells(
    members: DataFrame, cells: DataFrame, grid: geo.Grid, probes: int
) -> DataFrame:
    """Return the cell pairs ``(one, other)`` that have places within the distance threshold of each other."""
    cell = col("patch")
    pairs = (
        cells.withColumn("bands_north", explode(lit([0, 1, 2])))
        .withColumn("other_cell", explode(grid.cells_ahead(cell, col("bands_north"))))
        .filter("other_cell > patch")
        .select(
            cell.alias("one_cell"),
            "other_cell",
            cell.alias("one"),
            col("other_cell").alias("other"),
        )
    )
    patches = cells
    side_length = grid.metres
    edges = []
    while True:
        candidates = checkpoint(_prune_patch_pairs(pairs, patches, grid.metres))
        edges.append(candidates.filter("is_linked").select(*_CELL_PAIR_KEYS).distinct())
        unresolved = (
            candidates.filter("NOT is_linked")
            .drop("is_linked")
            .join(edges[-1], _CELL_PAIR_KEYS, "left_anti")
        )
        if unresolved.isEmpty() or side_length < _RESOLUTION:
            return reduce(DataFrame.union, edges).toDF("one", "other")

        unresolved = checkpoint_as_table(unresolved)
        side_length /= 4
        members = checkpoint_as_table(
            _subdivide_patches(members, patches, unresolved, side_length)
        )
        patches = checkpoint(
            _summarize_patches(members, probes, first("parent").alias("parent"))
        )
        pairs = _expand_to_child_pairs(unresolved, patches)


def _prune_patch_pairs(
    pairs: DataFrame, patches: DataFrame, metres: float
) -> DataFrame:
    """Drop patch pairs that are provably too far apart, and flag confirmed links with ``is_linked``."""
    enriched = pairs
    for side in ("other", "one"):
        summary = struct(
            "box", "probes", (col("size") > size("probes")).alias("has_more")
        )
        enriched = enriched.join(
            patches.select(col("patch").alias(side), summary.alias(f"{side}_patch")),
            side,
        )

    def is_near_other_patch(position: Column) -> Column:
        return exists(
            "other_patch.probes",
            lambda probe: geo.are_within_distance(position, probe, metres),
        )

    return (
        enriched.filter(
            geo.boxes_within_distance("one_patch.box", "other_patch.box", metres)
        )
        .withColumn(
            "is_linked",
            prevent_inlining(exists("one_patch.probes", is_near_other_patch)),
        )
        .filter("is_linked OR one_patch.has_more OR other_patch.has_more")
        .select(*pairs.columns, "is_linked")
    )


def _subdivide_patches(
    members: DataFrame, patches: DataFrame, unresolved: DataFrame, side_length: float
) -> DataFrame:
    """Return the members of unresolved patches, each reassigned to a cube of ``side_length`` in its ``parent``."""
    pair_counts = (
        unresolved.select(explode(array("one", "other")).alias("patch"))
        .groupBy("patch")
        .count()
    )
    sizes = patches.select("patch", "size").join(pair_counts, "patch", "left")
    cube = array(
        "cell", *(floor(col(f"position.{axis}") / side_length) for axis in geo.AXES)
    )
    remaining = join_group_summary(
        members, sizes, ["patch"], size="size", spread_by="_spread"
    ).filter("count > 0")
    return remaining.select(
        "cell", "position", "_spread", col("patch").alias("parent"), cube.alias("patch")
    )


def _expand_to_child_pairs(pairs: DataFrame, child_patches: DataFrame) -> DataFrame:
    """Expand each patch pair into all pairs of their children. A patch has at most a few dozen children."""
    for side in ("one", "other"):
        children_by_parent = child_patches.select(col("parent").alias(side), "patch")
        pairs = (
            pairs.join(children_by_parent, side)
            .drop(side)
            .withColumnRenamed("patch", side)
        )
    return pairs
