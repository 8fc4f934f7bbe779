"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    """Return whether the coordinates are in range and are not (0, 0), the sentinel for failed geocoding."""
    return (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )


def position(longitude: Column, latitude: Column) -> Column:
    """Return Earth-centred Cartesian coordinates as an (x, y, z) struct in metres.

    Unlike longitude and latitude, these have no discontinuity at the antimeridian or singularity at the poles.
    """
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[
            (component * EARTH_RADIUS_M).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def chord_m(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two positions, which preserves great-circle distance ordering."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord / diameter, lit(1.0))) * diameter


def z_order(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Return a point's Z-order (Morton) code as a (coarse, fine) pair.

    Points that are adjacent when sorted by this pair tend to be geographically close.
    """
    grid_size = float(2**30)
    grid_x = (longitude + 180) / 360 * grid_size
    grid_y = (latitude + 90) / 360 * grid_size
    fine_x, fine_y = ((coord - floor(coord)) * grid_size for coord in (grid_x, grid_y))
    return _interleave_bits(grid_x, grid_y), _interleave_bits(fine_x, fine_y)


def _interleave_bits(x: Column, y: Column) -> Column:
    # Parsing binary digits as base 4 inserts a zero bit between them.
    even_bits, odd_bits = (
        conv(F.bin(floor(coord)), 4, 10).cast("long") for coord in (x, y)
    )
    return even_bits + odd_bits * 2
