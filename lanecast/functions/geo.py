"""Geospatial functions using a spherical Earth model.

Positions are represented as Earth-centred Cartesian coordinates in metres. Indexing them with a cubic grid avoids
discontinuities at the antimeridian and cell distortion at the poles.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Three indices in this range pack into a 64-bit cell id, and cover the Earth at the minimum cell size or larger.
_CELLS_PER_AXIS = 2**21
_MIN_CELL_EDGE_M = 7.0


def is_valid_position(lng: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return F.coalesce((F.abs(lng) <= 180) & (F.abs(lat) <= 90), F.lit(False))


def to_cartesian(lng: ColumnOrName, lat: ColumnOrName) -> Column:
    """Convert longitude and latitude in degrees to a Cartesian (x, y, z) struct."""
    lng, lat = F.radians(lng), F.radians(lat)
    unit_vector = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return F.struct(
        *(
            (coord * EARTH_RADIUS_M).alias(axis)
            for axis, coord in zip(AXES, unit_vector, strict=True)
        )
    )


def great_circle_distance(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance between two surface points, in metres."""
    dx, dy, dz = (as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def grid_cell(point: ColumnOrName, edge_m: float) -> Column:
    """Return the id of the cubic grid cell with edge length `edge_m` that contains the point."""
    if edge_m < _MIN_CELL_EDGE_M:
        raise ValueError(f"Grid cells must be at least {_MIN_CELL_EDGE_M} m wide")
    return _encode_cell_id([F.floor(as_column(point)[axis] / edge_m) for axis in AXES])


def neighbor_cell_offsets(radius: int) -> list[int]:
    """Return the id offsets of all cells within `radius` cells along each axis, including the cell itself."""
    return [
        _encode_cell_id(offset)
        for offset in product(range(-radius, radius + 1), repeat=len(AXES))
    ]


def _encode_cell_id(indices):
    x, y, z = indices
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
