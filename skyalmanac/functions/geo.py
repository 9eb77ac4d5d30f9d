"""Geospatial expressions for a spherical Earth model.

Distance searches use Cartesian coordinates and a 3D grid of cubic cells. Unlike a latitude/longitude grid, it has no
discontinuity at the antimeridian and its cells do not shrink towards the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude is within ±90 and longitude within ±180. Never true for null or NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance with the haversine formula; exactly 0 for identical positions."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert a position to a struct of Earth-centred ``x``, ``y`` and ``z`` coordinates in km."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return F.struct(
        (xy_radius * F.cos(F.radians(lon))).alias("x"),
        (xy_radius * F.sin(F.radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(lat))).alias("z"),
    )


def min_box_distance_km(
    min1: Column, max1: Column, min2: Column, max2: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, given their min and max corners."""
    gaps = [
        F.greatest(min1[axis] - max2[axis], min2[axis] - max1[axis], F.lit(0.0))
        for axis in AXES
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))


def euclidean_distance_km(point1: Column, point2: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    deltas = [point1[axis] - point2[axis] for axis in AXES]
    return F.sqrt(sum(delta * delta for delta in deltas))


def grid_cell(
    point: Column, cell_size_km: float | Column, shift: float = 0.0
) -> Column:
    """Return the grid cell containing a point, after offsetting the point by ``shift`` cells along every axis."""
    return F.struct(
        *[F.floor(point[axis] / cell_size_km + shift).alias(axis) for axis in AXES]
    )
