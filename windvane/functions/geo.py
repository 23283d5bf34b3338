"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0

# Shifts and masks that spread the low 32 bits across the even bit positions of a 64-bit integer.
_BIT_SPREAD = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def has_valid_position() -> Column:
    """Return whether a station's latitude and longitude are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def normalised_position() -> Column:
    """Return a ``lat``/``lon`` struct with a canonical longitude at the poles and antimeridian."""
    latitude = col("latitude")
    longitude = col("longitude")
    canonical_lon = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == 180, -180.0)
        .otherwise(longitude)
    )
    return struct(latitude.alias("lat"), canonical_lon.alias("lon"))


def to_cartesian(position: Column) -> Column:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = radians(position["lat"])
    lon_rad = radians(position["lon"])
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (axis_distance * cos(lon_rad)).alias("x"),
        (axis_distance * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions, using the haversine formula."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    cos_product = cos(radians(a["lat"])) * cos(radians(b["lat"]))
    haversine = least(
        sin_half_dlat * sin_half_dlat + cos_product * (sin_half_dlon * sin_half_dlon),
        lit(1.0),
    )
    return asin(sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def vector_length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    return sqrt(x * x + y * y + z * z)


def euclidean_km(a: Column, b: Column) -> Column:
    """Return the chord distance between two points, which is monotonic in great-circle distance."""
    return vector_length(*(a[axis] - b[axis] for axis in "xyz"))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def z_order(position: Column) -> Column:
    """Return a position's Z-order (Morton) code. Similar codes are usually close on Earth."""

    def spread_bits(fraction: Column) -> Column:
        bits = floor(fraction * (2**31 - 1))
        for shift, mask in _BIT_SPREAD:
            bits = bits.bitwiseOR(shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    scaled_lat = (position["lat"] + 90) / 360
    scaled_lon = (position["lon"] + 180) / 360
    return shiftleft(spread_bits(scaled_lat), 1).bitwiseOR(spread_bits(scaled_lon))
