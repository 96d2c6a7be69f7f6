"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_geo_point(latitude: Column, longitude: Column) -> Column:
    """Build a point struct with degrees (`lat`, `lng`) and Earth-centred coordinates in metres (`x`, `y`, `z`).

    The Cartesian form has no discontinuity at the antimeridian and no singularity at the poles.
    """
    lat_rad = F.radians(latitude)
    lng_rad = F.radians(longitude)
    axis_distance_m = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        latitude.alias("lat"),
        longitude.alias("lng"),
        (axis_distance_m * F.cos(lng_rad)).alias("x"),
        (axis_distance_m * F.sin(lng_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Compute the great-circle distance in metres between two points, using the haversine formula."""

    def haversine(axis: str) -> Column:
        sin_half_delta = F.sin(F.radians(end[axis] - start[axis]) / 2)
        return sin_half_delta * sin_half_delta

    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    half_chord = F.sqrt(haversine("lat") + cos_lat_product * haversine("lng"))
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)
