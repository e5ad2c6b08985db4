"""Column expressions for coordinate validation, Web Mercator projection and planar distances."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by Web Mercator (EPSG:3857), in metres.
EARTH_RADIUS_M = 6378137.0


class Point(NamedTuple):
    """A 2D point whose coordinates are column expressions."""

    x: Column
    y: Column


def point(x_col: str, y_col: str) -> Point:
    """Build a point from two column names."""
    return Point(F.col(x_col), F.col(y_col))


def is_plausible_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the default reported by an unset device."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def is_projectable(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are non-null, in range and not at a pole. The result is never null."""
    return ((F.abs(latitude) < 90) & (F.abs(longitude) <= 180)).eqNullSafe(True)


def to_web_mercator(latitude: Column, longitude: Column) -> Point:
    """Project latitude and longitude to Web Mercator metres, aliased as ``x`` and ``y``."""
    x = EARTH_RADIUS_M * F.radians(longitude)
    y = EARTH_RADIUS_M * F.log(F.tan(math.pi / 4 + F.radians(latitude) / 2))
    return Point(x.alias("x"), y.alias("y"))


def euclidean_distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points."""
    return F.sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)


def interpolate_point(start: Point, end: Point, fraction: Column) -> Point:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return Point(
        start.x + fraction * (end.x - start.x), start.y + fraction * (end.y - start.y)
    )


def distance_to_segment(origin: Point, start: Point, end: Point) -> Column:
    """Return the minimum distance from ``origin`` to a line segment. Zero-length segments are supported."""
    dx, dy = end.x - start.x, end.y - start.y
    projection_fraction = F.try_divide(
        (origin.x - start.x) * dx + (origin.y - start.y) * dy, dx**2 + dy**2
    )
    return euclidean_distance(
        origin,
        interpolate_point(
            start, end, F.least(F.greatest(projection_fraction, F.lit(0.0)), F.lit(1.0))
        ),
    )


def distance_to_box(origin: Point, corner: Point, opposite_corner: Point) -> Column:
    """Return the minimum distance to a bounding box (0 inside it), a lower bound for any geometry in the box."""
    axes = zip(origin, corner, opposite_corner)
    dx, dy = (
        F.greatest(F.least(a, b) - coord, coord - F.greatest(a, b), F.lit(0.0))
        for coord, a, b in axes
    )
    return F.sqrt(dx**2 + dy**2)


def distance_to_far_corner(
    origin: Point, corner: Point, opposite_corner: Point
) -> Column:
    """Return the maximum distance to a bounding box, an upper bound for any geometry in the box."""
    dx, dy = (
        F.greatest(F.abs(a - coord), F.abs(b - coord))
        for coord, a, b in zip(origin, corner, opposite_corner)
    )
    return F.sqrt(dx**2 + dy**2)


def crosses_eastward_ray(origin: Point, start: Point, end: Point) -> Column:
    """Check whether a segment crosses the ray cast due east from ``origin``.

    Used for point-in-polygon tests: an odd crossing count over closed rings means ``origin`` is inside.
    """
    straddles_ray = (start.y > origin.y) != (end.y > origin.y)
    return straddles_ray & (
        origin.x
        < interpolate_point(
            start, end, F.try_divide(origin.y - start.y, end.y - start.y)
        ).x
    )
