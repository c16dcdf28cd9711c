"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0

_Z_ORDER_RESOLUTION = 2**30


def parse_degrees(text: Column, limit: int) -> Column:
    """Parse a plain decimal with absolute value at most ``limit``; return null for anything else, such as ``NaN``."""
    degrees = text.try_cast("double")
    return when(text.rlike(r"^-?\d++(\.\d++)?\z") & (F.abs(degrees) <= limit), degrees)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(sin(radians(lon_b - lon_a) / 2), 2)
        * cos(radians(lat_a))
        * cos(radians(lat_b))
    )
    return asin(
        sqrt(when(lat_term + lon_term > 1, 1.0).otherwise(lat_term + lon_term))
    ) * (2 * EARTH_RADIUS_KM)


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y`` and ``z``, avoiding special cases at the poles and antimeridian."""
    phi = radians(latitude)
    theta = radians(longitude)
    xy_radius = cos(phi) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(theta),
        "y": xy_radius * sin(theta),
        "z": sin(phi) * EARTH_RADIUS_KM,
    }


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a Z-order sort key, which tends to keep nearby points adjacent."""
    scaled_lat = (latitude + 90) * (_Z_ORDER_RESOLUTION / 360)
    scaled_lon = (longitude + 180) * (_Z_ORDER_RESOLUTION / 360)
    return struct(
        _interleave_bits(scaled_lat, scaled_lon).alias("coarse"),
        _interleave_bits(
            scaled_lat % 1 * _Z_ORDER_RESOLUTION, scaled_lon % 1 * _Z_ORDER_RESOLUTION
        ).alias("fine"),
    )


def _interleave_bits(first: Column, second: Column) -> Column:
    # Parsing the binary digits as base 4 inserts a zero bit before each bit.
    first, second = (
        conv(F.bin(floor(value)), 4, 10).cast("long") for value in (first, second)
    )
    return first * 2 + second
