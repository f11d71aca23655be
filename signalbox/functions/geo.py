"""Distances, bearings and map tiles on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


class Point(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    latitude: Column
    longitude: Column


def position(struct_name: str | None = None) -> Point:
    """Build a point from ``latitude`` and ``longitude``, either top-level or nested in a struct column."""
    prefix = f"{struct_name}." if struct_name else ""
    return Point(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def stop_position() -> Point:
    """Build a point from the ``stop_lat`` and ``stop_lon`` columns."""
    return Point(F.col("stop_lat"), F.col("stop_lon"))


def has_valid_coordinates(point: Point) -> Column:
    """Check whether both coordinates are in range. NaN is treated as out of range."""
    return point.latitude.between(-90, 90) & point.longitude.between(-180, 180)


def is_null_island(point: Point) -> Column:
    """Check whether the point is (0, 0), which GPS receivers report when they have no signal."""
    return (point.latitude == 0) & (point.longitude == 0)


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(b.longitude - a.longitude) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(a.latitude)) * F.cos(
        F.radians(b.latitude)
    ) * (sin_half_dlon * sin_half_dlon)
    # For antipodal points, floating-point error can push the haversine above 1.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def speed_kmh(metres: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the elapsed time is zero."""
    return F.try_divide(3.6 * metres, seconds)


def initial_bearing(a: Point, b: Point) -> Column:
    """Return the initial great-circle bearing from ``a`` to ``b``, in degrees clockwise from north (-180 to 180)."""
    lat_a = F.radians(a.latitude)
    lat_b = F.radians(b.latitude)
    dlon = F.radians(b.longitude - a.longitude)
    north_component = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(
        dlon
    )
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(lat_b), north_component))


def compass_point(bearing: Column) -> Column:
    """Round a bearing to the nearest of the eight compass points, breaking ties clockwise."""
    return F.get(
        F.lit(list(COMPASS_POINTS)),
        F.pmod(F.floor((bearing + 22.5) / 45), 8).cast("int"),
    )


def to_cartesian(point: Point) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian ``(x, y, z)`` coordinates in metres."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )


def is_within_tile_bounds(point: Point) -> Column:
    """Check whether the point is within the Web Mercator tile bounds."""
    return (
        point.latitude.between(-85, 85)
        & (point.longitude >= -180)
        & (point.longitude < 180)
    )


def map_tile(point: Point, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing the point."""
    tiles_per_axis = 2**zoom
    mercator_y = F.asinh(F.tan(F.radians(point.latitude)))
    return {
        "tile_x": F.floor(tiles_per_axis * (point.longitude + 180) / 360).cast("int"),
        "tile_y": F.floor(tiles_per_axis * (1 - mercator_y / math.pi) / 2).cast("int"),
    }


def project_onto_segment(
    point: tuple[Column, Column],
    start: tuple[Column, Column],
    end: tuple[Column, Column],
) -> tuple[Column, Column]:
    """Project a planar ``(x, y)`` point onto a segment; return the fraction along it and the distance to it."""
    segment_dx = end[0] - start[0]
    segment_dy = end[1] - start[1]
    point_dx = point[0] - start[0]
    point_dy = point[1] - start[1]
    raw_fraction = F.try_divide(
        point_dx * segment_dx + point_dy * segment_dy,
        segment_dx * segment_dx + segment_dy * segment_dy,
    )
    fraction = F.least(F.greatest(raw_fraction, F.lit(0.0)), F.lit(1.0))
    offset_x = point_dx - fraction * segment_dx
    offset_y = point_dy - fraction * segment_dy
    return fraction, F.sqrt(offset_x * offset_x + offset_y * offset_y)
