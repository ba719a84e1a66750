"""Spherical distances, and a fine spatial grid with no gaps at the poles or the antimeridian."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    ceil,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")

# Cell id = band * _MAX_GRID_COLUMNS + column, with bands numbered from the south pole and columns from the west.
_MAX_GRID_COLUMNS = 2**32


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), the listings' placeholder for an unknown location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an Earth-centred ``(x, y, z)`` struct in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            (coord * EARTH_RADIUS_METRES).alias(axis)
            for axis, coord in zip(AXES, unit_vector, strict=True)
        )
    )


def haversine_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two structs with ``latitude`` and ``longitude``."""
    lat_term, lon_term = (
        F.pow(sin(radians(b[field] - a[field]) / 2), 2)
        for field in ("latitude", "longitude")
    )
    haversine = (
        lat_term + cos(radians(a["latitude"])) * cos(radians(b["latitude"])) * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def chord_length(metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(metres / EARTH_RADIUS_METRES / 2)


def are_within_distance(a: Column, b: Column, metres: float) -> Column:
    """Check whether the great-circle distance between two Cartesian points is at most ``metres``."""
    return _is_offset_within_distance([a[axis] - b[axis] for axis in AXES], metres)


def bounding_box(points: Column) -> Column:
    """Aggregate Cartesian points into an axis-aligned bounding box ``(low, high)``."""
    low, high = (
        struct(*(agg_func(points[axis]).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def distance_to_box(point: Column, box: Column) -> Column:
    """Return the minimum Euclidean distance from a point to a :func:`bounding_box`."""
    gaps = (
        greatest(
            box["low"][axis] - point[axis], point[axis] - box["high"][axis], lit(0)
        )
        for axis in AXES
    )
    return sqrt(reduce(add, (F.pow(gap, 2) for gap in gaps)))


def boxes_within_distance(col_a: str, col_b: str, metres: float) -> Column:
    """Check whether the bounding boxes in two columns could contain points at most ``metres`` apart."""

    def axis_gap(left: str, right: str, axis: str) -> Column:
        return col(f"{right}.low.{axis}") - col(f"{left}.high.{axis}")

    return _is_offset_within_distance(
        [
            greatest(axis_gap(col_a, col_b, axis), axis_gap(col_b, col_a, axis), lit(0))
            for axis in AXES
        ],
        metres,
    )


def _is_offset_within_distance(offsets: list[Column], metres: float) -> Column:
    return (
        reduce(add, (offset * offset for offset in offsets))
        <= chord_length(metres) ** 2
    )


def cell_to_tile(cell: Column, tile_size: int) -> Column:
    """Map a cell to its tile of ``tile_size`` by ``tile_size`` cells. Tiles of different sizes share no borders."""
    band, column = (
        floor((index + tile_size // 3) / tile_size) for index in _unpack_cell_id(cell)
    )
    return band * _MAX_GRID_COLUMNS + column


def _unpack_cell_id(cell: Column) -> tuple[Column, Column]:
    return (
        shiftright(cell, _MAX_GRID_COLUMNS.bit_length() - 1),
        cell % _MAX_GRID_COLUMNS,
    )


@dataclass(frozen=True)
class Grid:
    """A spatial grid in which any two points in the same cell are at most ``metres`` apart.

    The globe is divided into latitude bands, and each band into columns according to its circumference.
    """

    metres: float

    def __post_init__(self) -> None:
        if not 1 <= self.metres <= 1_000_000:
            raise ValueError(
                f"the distance must be 1 to 1,000,000 metres, not {self.metres}"
            )

    def cell_of(self, latitude: Column, longitude: Column) -> Column:
        """Return the id of the cell containing the coordinates."""
        band = floor(radians(latitude + 90) / self._side)
        num_columns = self._columns_in(band)
        return (
            band * _MAX_GRID_COLUMNS
            + floor((longitude + 180) / 360 * num_columns) % num_columns
        )

    def cells_ahead(self, cell: Column, bands_north: Column) -> Column:
        """Return the cells that may be within ``metres`` of ``cell``, in the band 0, 1 or 2 to its north."""
        band, column = _unpack_cell_id(cell)
        num_columns = self._columns_in(band)
        num_target_columns = self._columns_in(band + bands_north)
        # Express the search radius as a fraction of 360 degrees of longitude. Near a pole it covers the whole band.
        min_cos_lat = cos(F.abs(self._middle_of(band)) + self._side / 2)
        sin_radius = math.sin(self.metres / EARTH_RADIUS_METRES)
        lon_margin = when(
            min_cos_lat > sin_radius, asin(sin_radius / min_cos_lat) / math.tau
        ).otherwise(0.5)
        west = floor((column / num_columns - lon_margin) * num_target_columns)
        east = floor(((column + 1) / num_columns + lon_margin) * num_target_columns)
        return array_distinct(
            transform(
                sequence(west, east),
                lambda index: (band + bands_north) * _MAX_GRID_COLUMNS
                + pmod(index, num_target_columns),
            )
        )

    @property
    def _side(self) -> float:
        """Cell height and maximum width in radians, sized to keep the diagonal just under ``metres``."""
        return 0.7 * chord_length(self.metres) / EARTH_RADIUS_METRES

    def _middle_of(self, band: Column) -> Column:
        return (band + 0.5) * self._side - math.pi / 2

    def _columns_in(self, band: Column) -> Column:
        max_cos_lat = cos(
            greatest(F.abs(self._middle_of(band)) - self._side / 2, lit(0))
        )
        return greatest(ceil(max_cos_lat * (math.tau / self._side)), lit(1))
