"""Geometry on a spherical Earth. Angles are in degrees and distances in miles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    # For antipodal points, rounding can push the haversine above 1, where the arcsine is undefined.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_MILES
    )


def to_cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z, which have no discontinuity at the poles or the antimeridian."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_MILES
    return {
        "x": axis_distance * F.cos(F.radians(lng)),
        "y": axis_distance * F.sin(F.radians(lng)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_MILES,
    }


def chord_miles(arc_miles: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_MILES * math.sin(arc_miles / (2 * EARTH_RADIUS_MILES))
