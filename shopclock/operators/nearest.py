"""Exact nearest-neighbour search between listings, at any spatial density.

Runs a branch-and-bound search over a hierarchical voxel grid of the candidates. Each query starts at the
few coarse voxels within its search radius and inspects their children. One representative candidate per
child gives an upper bound on the distance, and children whose other candidates cannot improve on it are
pruned. A query near a city centre therefore visits a few voxels per level rather than every listing there.
Only candidates in visited voxels reach the next level, so levels get cheaper as queries finish.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    isnotnull,
    least,
    lit,
    rint,
    shiftright,
    struct,
    transform,
    when,
)

from shopclock.functions import geo
from shopclock.functions.evaluation import prevent_inlining
from shopclock.operators.joins import join_group_summary, join_null_safe, salt_count
from shopclock.runtime import checkpoint_as_table

# Positions are quantised to integer steps. Candidates within about one step of each other tie.
STEPS_PER_METRE = 2**20
# Each level splits a voxel into 2 ** _BITS_PER_LEVEL parts per axis, giving at most 512 children.
_BITS_PER_LEVEL = 3
_TOLERANCE_STEPS = 4


def find_nearest_within(
    queries: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``business_id``, ``nearest`` and ``distance_m`` for each query with a candidate within ``radius_m``.

    Both inputs need ``business_id``, ``latitude`` and ``longitude``; rows without valid coordinates are
    ignored. A candidate must match the query on ``keys``, and a business may have rows for several key values.
    ``nearest`` is a struct of the candidate's ``business_id`` and the pass-through columns in ``carry``.
    Distances are great-circle, the radius is inclusive, and ties are broken by smallest ID.
    """
    if not 0 <= radius_m < math.inf:
        raise ValueError(
            f"the distance must be finite and not negative, not {radius_m}"
        )
    radius_steps = (
        math.ceil(min(radius_m, math.pi * geo.EARTH_RADIUS_METRES) * STEPS_PER_METRE)
        + _TOLERANCE_STEPS
    )
    bits = (2 * radius_steps).bit_length()
    candidate_points = _select_geolocated(candidates, keys, carry)
    corners = (
        _voxel_key("point", bits, offsets)
        for offsets in product((-radius_steps, radius_steps), repeat=3)
    )
    visits = _select_geolocated(queries, keys).select(
        *keys,
        "listing",
        explode(array_distinct(array(*corners))).alias("cube"),
        lit(radius_steps).cast("long").alias("to_beat"),
    )

    matches = []
    while True:
        inner_bits = max(bits - _BITS_PER_LEVEL, 0)
        voxels = checkpoint_as_table(
            _summarize_voxels(candidate_points, keys, inner_bits)
        )
        parent_voxels = _group_by_parent_voxel(voxels, keys, bits - inner_bits)
        level_result = checkpoint_as_table(
            _look_inside(visits, parent_voxels, keys, inner_bits)
        )
        matches.append(
            level_result.filter(col("best.distance_m") <= radius_m).select(
                "business_id", "best"
            )
        )
        visits, bits = (
            level_result.filter("visit IS NOT NULL").select("visit.*", "to_beat"),
            inner_bits,
        )
        if visits.isEmpty():
            break
        candidate_points = checkpoint_as_table(
            _filter_to_visited_voxels(candidate_points, voxels, visits, keys, bits)
        )
    nearest = (
        reduce(DataFrame.union, matches)
        .groupBy("business_id")
        .agg(F.min("best").alias("best"))
    )
    return nearest.select("business_id", "best.nearest", "best.distance_m")


def _select_geolocated(
    listings: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    return (
        listings.filter(geo.has_valid_coordinates(col("latitude"), col("longitude")))
        .select(
            *keys,
            struct("business_id", "latitude", "longitude", *carry).alias("listing"),
        )
        .withColumn("point", _quantised_position())
    )


def _quantised_position() -> Column:
    """Return the Cartesian position of ``listing`` in steps. Recomputed after shuffles to reduce shuffle size."""
    position = geo.to_cartesian(col("listing.latitude"), col("listing.longitude"))
    return struct(*(_metres_to_steps(position[axis]).alias(axis) for axis in geo.AXES))


def _metres_to_steps(metres: Column) -> Column:
    return rint(metres * STEPS_PER_METRE).cast("long")


def _voxel_key(
    position_col: str, bits: int, offsets: Sequence[int] = (0, 0, 0)
) -> Column:
    """Return the key of the voxel of width ``2 ** bits`` containing ``position_col`` translated by ``offsets``."""
    translated = {
        axis: col(position_col)[axis] + offset
        for axis, offset in zip(geo.AXES, offsets, strict=True)
    }
    return struct(
        *(shiftright(value, bits).alias(axis) for axis, value in translated.items())
    )


def _summarize_voxels(
    candidates: DataFrame, keys: Sequence[str], bits: int
) -> DataFrame:
    """Return each voxel's number of ``candidates``, a representative ``listing`` and their bounding ``box``.

    The box is null when all candidates share one position, since none can improve on the representative.
    """
    return (
        candidates.groupBy(*keys, _voxel_key("point", bits).alias("cube"))
        .agg(
            count("*").alias("candidates"),
            F.min("listing").alias("listing"),
            geo.bounding_box(col("point")).alias("box"),
        )
        .withColumn("box", when(col("box.low") != col("box.high"), col("box")))
    )


def _group_by_parent_voxel(
    voxels: DataFrame, keys: Sequence[str], shift_bits: int
) -> DataFrame:
    """Group ``voxels`` into parents ``2 ** shift_bits`` times as wide, collecting the children in ``inside``."""
    children = collect_list(struct("listing", "box")).alias("inside")
    return (
        voxels.withColumn("cube", _voxel_key("cube", shift_bits))
        .groupBy(*keys, "cube")
        .agg(children)
    )


def _filter_to_visited_voxels(
    candidates: DataFrame,
    voxels: DataFrame,
    visits: DataFrame,
    keys: Sequence[str],
    bits: int,
) -> DataFrame:
    """Return the candidates whose voxel appears in ``visits``."""
    join_keys = [*keys, "cube"]
    # Include skewed voxels even if unvisited; otherwise they are not salted and all their candidates go to one task.
    skewed_voxels = voxels.filter(salt_count(voxels, "candidates") > 1).select(
        *join_keys, "candidates"
    )
    summary = (
        visits.select(*join_keys, lit(True).alias("is_visited"))
        .unionByName(skewed_voxels, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            bool_or("is_visited").alias("is_visited"),
            F.max("candidates").alias("candidates"),
        )
    )
    keyed_candidates = candidates.withColumn("cube", _voxel_key("point", bits))
    return (
        join_group_summary(
            keyed_candidates, summary, join_keys, size="candidates", spread_by="listing"
        )
        .filter("is_visited")
        .select(*keys, "listing", _quantised_position().alias("point"))
    )


def _look_inside(
    visits: DataFrame, cubes: DataFrame, keys: Sequence[str], inner_bits: int
) -> DataFrame:
    """Search one level, returning rows with the ``best`` candidate found and a nullable next-level ``visit``."""
    query, point = col("listing"), col("point")

    def score_candidate(child: Column) -> Column:
        distance = geo.haversine_distance(query, child["listing"])
        fields = child["listing"].alias("nearest"), distance.alias("distance_m")
        return struct(_metres_to_steps(distance).alias("steps"), *fields)

    def is_within_bound(box_distance: Column) -> Column:
        return box_distance <= col("to_beat") + _TOLERANCE_STEPS

    def should_visit(child: Column) -> Column:
        return isnotnull(child["box"]) & is_within_bound(
            geo.distance_to_box(point, child["box"])
        )

    join_keys = [*keys, "cube"]
    visited = join_null_safe(
        visits.groupBy(*join_keys).agg(count("*").alias("visitors")),
        cubes,
        join_keys,
        "left",
    )
    has_next_visit = isnotnull("inner")
    next_visit = struct(
        *keys, "listing", _voxel_key("inner.box.low", inner_bits).alias("cube")
    )
    return (
        join_group_summary(
            visits, visited, join_keys, size="visitors", spread_by="listing"
        )
        .filter("inside IS NOT NULL")
        .withColumn("point", _quantised_position())
        .withColumn(
            "best", prevent_inlining(array_min(transform("inside", score_candidate)))
        )
        .withColumn("to_beat", least("to_beat", "best.steps"))
        .withColumn("inner", explode_outer(F.filter("inside", should_visit)))
        .filter(has_next_visit | (col("best.steps") == col("to_beat")))
        .select(
            "listing.business_id",
            "best",
            "to_beat",
            when(has_next_visit, next_visit).alias("visit"),
            when(has_next_visit, geo.distance_to_box(point, col("inner.box"))).alias(
                "gap"
            ),
        )
        .withColumn("to_beat", F.min("to_beat").over(Window.partitionBy("business_id")))
        .withColumn("visit", when(is_within_bound(col("gap")), col("visit")))
        .filter("visit IS NOT NULL OR best.steps = to_beat")
        .drop("gap")
    )
