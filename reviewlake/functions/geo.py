"""Coordinate parsing, great-circle distances and a spatial grid index for proximity searches."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.functions.numbers import decimal_number, null_outside_range

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Well above coordinate rounding error, so borderline pairs always get the exact distance check.
DISTANCE_TOLERANCE_M = 1e-4


def latitude(text: ColumnOrName = "latitude") -> Column:
    """Parse a latitude in degrees, returning null if it is malformed or out of range."""
    return null_outside_range(decimal_number(text), -90, 90)


def longitude(text: ColumnOrName = "longitude") -> Column:
    """Parse a longitude in degrees, returning null if it is malformed or out of range."""
    return null_outside_range(decimal_number(text), -180, 180)


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def position(lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude") -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian ``(x, y, z)`` in metres.

    A grid over this space needs no special cases at the poles or the antimeridian.
    """
    parallel_radius = EARTH_RADIUS_M * cos(radians(lat))
    return struct(
        (parallel_radius * cos(radians(lon))).alias("x"),
        (parallel_radius * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_M * sin(radians(lat))).alias("z"),
    )


def cube(point: ColumnOrName, cell_size_m: float | Column) -> Column:
    """Return the index of the 3D grid cell containing a point."""
    point = as_column(point)
    return struct(*[floor(point[axis] / cell_size_m).alias(axis) for axis in AXES])


def grid_cells_in_radius(
    point: ColumnOrName, cell_size_m: float, radius_m: float
) -> Column:
    """Return the one to eight grid cells that may contain neighbours within ``radius_m``."""
    margin = radius_m + DISTANCE_TOLERANCE_M
    if cell_size_m <= 2 * margin:
        raise ValueError("Cubes must be more than twice as wide as the reach")
    point = as_column(point)
    xs, ys, zs = (
        [
            floor((point[axis] + offset) / cell_size_m).alias(axis)
            for offset in (-margin, margin)
        ]
        for axis in AXES
    )
    return array_distinct(array(*[struct(x, y, z) for x in xs for y in ys for z in zs]))


def bounding_box(point: ColumnOrName) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low, high = (
        struct(*[agg_fn(as_column(point)[axis]).alias(axis) for axis in AXES])
        for agg_fn in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def box_min_distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the minimum Euclidean distance between two boxes, or 0 if they intersect."""
    a, b = as_column(a), as_column(b)
    return _length(
        greatest(a.low[i] - b.high[i], b.low[i] - a.high[i], lit(0)) for i in AXES
    )


def box_max_distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the maximum Euclidean distance between two boxes (the diagonal if identical)."""
    a, b = as_column(a), as_column(b)
    return _length(greatest(a.high[i] - b.low[i], b.high[i] - a.low[i]) for i in AXES)


def _length(components: Iterable[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
