"""Test district clustering against a brute-force reference based on pairwise distances."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, greatest, lit

from shopclock.domain import WEEKDAYS
from shopclock.functions import geo
from shopclock.operators.proximity import cluster_by_proximity
from shopclock.plans.open_hours import business_open_flags
from shopclock.plans.segments import late_night_districts
from tests.compare import assert_rows
from tests.tables import read_rows

DEGREES_PER_METRE = math.degrees(1 / geo.EARTH_RADIUS_METRES)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the haversine distance matrix, in metres, for (latitude, longitude) rows."""
    lat, lon = np.radians(points).T
    sin_half_dlat = np.sin((lat[:, None] - lat) / 2)
    sin_half_dlon = np.sin((lon[:, None] - lon) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat[:, None]) * np.cos(lat) * sin_half_dlon**2
    return 2 * geo.EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def brute_force_clusters(
    keys: list, points: np.ndarray, radius_metres: float = 250
) -> list[tuple]:
    adjacency = pairwise_distances(points) <= radius_metres
    unvisited = np.ones(len(keys), bool)
    rows = []
    while unvisited.any():
        cluster = [unvisited.argmax()]
        unvisited[cluster] = False
        for member in cluster:
            neighbours = np.flatnonzero(adjacency[member] & unvisited)
            unvisited[neighbours] = False
            cluster.extend(neighbours)
        cluster_id = min(keys[member] for member in cluster)
        rows += [(keys[member], cluster_id, len(cluster)) for member in cluster]
    return rows


def generate_coordinates(count: int) -> np.ndarray:
    """Generate ``count`` points per region (each pole, date line, equator, far north), plus fixed boundary points."""
    rng = np.random.default_rng(5)

    def sample_near(latitude: float, longitude: float) -> np.ndarray:
        offsets = (
            rng.uniform(-2000, 2000, (count, 2))
            * DEGREES_PER_METRE
            / [1, math.cos(math.radians(latitude))]
        )
        return (offsets + [latitude, longitude] + 180) % 360 - 180

    polar = np.column_stack(
        [
            90 - 2200 * DEGREES_PER_METRE * np.sqrt(rng.random(count)),
            rng.uniform(-180, 180, count),
        ]
    )
    boundary_points = [[90, 0], [90, 77], [-90, 180], [30, 180], [30, -180]]
    return np.vstack(
        [
            polar,
            -polar,
            boundary_points,
            sample_near(30, 180),
            sample_near(0, 0),
            sample_near(80, -100),
        ]
    )


def make_coordinates_df(spark, points: np.ndarray):
    columns = {
        "key": np.arange(len(points)),
        "latitude": points[:, 0],
        "longitude": points[:, 1],
    }
    return spark.createDataFrame(pa.table(columns))


def assert_clusters(spark, points: np.ndarray, **options) -> None:
    expected = brute_force_clusters(list(range(len(points))), points)
    assert 1 < len({cluster_id for _, cluster_id, _ in expected}) < len(points)
    assert_rows(
        cluster_by_proximity(make_coordinates_df(spark, points), "key", 250, **options),
        expected,
    )


def test_late_night_districts_match_brute_force(spark, data_dir):
    open_late_ids = {
        row.business_id
        for row in business_open_flags(spark, data_dir)
        .filter(greatest(*WEEKDAYS))
        .collect()
    }
    points = {
        row["business_id"]: (row["latitude"], row["longitude"])
        for row in read_rows(data_dir, "businesses")
        if row["business_id"] in open_late_ids
        and None not in (row["latitude"], row["longitude"])
    }
    points = {
        key: point
        for key, point in points.items()
        if abs(point[0]) <= 90 and abs(point[1]) <= 180 and any(point)
    }
    expected = brute_force_clusters(list(points), np.array(list(points.values())))
    assert_rows(late_night_districts(spark, data_dir), expected)


@pytest.mark.parametrize("metres", [90, 250, 1000])
def test_grid_cell_diameter_is_bounded_and_neighbour_lists_are_complete(spark, metres):
    points = generate_coordinates(600)
    grid = geo.Grid(metres)
    cells_df = make_coordinates_df(spark, points).withColumn(
        "cell", grid.cell_of(col("latitude"), col("longitude"))
    )
    forward_neighbours = concat(
        *(grid.cells_ahead(col("cell"), lit(band_offset)) for band_offset in range(3))
    )
    cells, neighbours = zip(
        *cells_df.orderBy("key").select("cell", forward_neighbours).collect()
    )

    within_radius = pairwise_distances(points) <= metres
    assert within_radius[np.equal.outer(cells, cells)].all()
    for i, j in np.argwhere(within_radius & np.less.outer(cells, cells)):
        assert cells[j] in neighbours[i]


def test_clusters_span_poles_date_line_and_tile_boundaries(spark):
    assert_clusters(spark, generate_coordinates(300), tile=4)


def test_long_chain_splits_only_where_gap_exceeds_radius(spark):
    gaps = np.full(1500, 249.999)
    gaps[900] = 250.001
    points = np.column_stack(
        [gaps.cumsum() * DEGREES_PER_METRE, np.full(len(gaps), 7.0)]
    )
    assert_clusters(spark, np.random.default_rng(1).permutation(points))


def test_dense_clusters_merge_only_when_a_pair_is_within_radius(spark):
    rng = np.random.default_rng(2)

    def generate_parallel_lines(separation: float) -> np.ndarray:
        """Generate two dense diagonal lines of points whose bounding boxes are much closer than the lines."""
        positions = rng.uniform(0, 150, (600, 1))
        return np.hstack([positions, positions]) + np.arange(600)[
            :, None
        ] % 2 * np.array([1, -1]) * separation / math.sqrt(2)

    bridge = np.array(
        [[75, 75], [75 + 249.9 / math.sqrt(2), 75 - 249.9 / math.sqrt(2)]]
    )
    duplicate_points = np.full((300, 2), 9000)
    points_metres = np.vstack(
        [
            generate_parallel_lines(251),
            bridge,
            generate_parallel_lines(250.5) + 5000,
            duplicate_points,
        ]
    )
    assert_clusters(spark, points_metres * DEGREES_PER_METRE, probes=4)


@pytest.mark.parametrize("metres", [0, 2e6, math.nan])
def test_grid_rejects_invalid_distances(metres):
    with pytest.raises(ValueError, match="distance"):
        geo.Grid(metres)
