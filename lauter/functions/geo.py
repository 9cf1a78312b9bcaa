"""Geospatial expressions for a spherical Earth. Longitudes and latitudes are in degrees."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_in_range(longitude: Column, latitude: Column) -> Column:
    """Check that both coordinates are in range. NaN fails, as Spark orders it above all numbers."""
    return longitude.between(-180.0, 180.0) & latitude.between(-90.0, 90.0)


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check that both coordinates are in range and nonzero. Silver stores missing ones as 0."""
    return is_in_range(longitude, latitude) & (longitude != 0) & (latitude != 0)


def unit_vector(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to x, y and z on the unit sphere, avoiding pole and antimeridian edge cases."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def squared_norm(components: Iterable[Column]) -> Column:
    return reduce(add, (component * component for component in components))


def great_circle_km(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    sin_dlat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    sin_dlon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    return chord_to_km(
        2 * F.sqrt(sin_dlat * sin_dlat + cos_lat_product * sin_dlon * sin_dlon)
    )


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    half_chord = chord / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def grid_index(degrees: Column, cells_per_degree: Column | int) -> Column:
    """Return the grid row or column index for a coordinate."""
    return F.floor(degrees * cells_per_degree).cast("int")


def z_order(longitude: Column, latitude: Column) -> Column:
    """Interleave coordinate bits into a Z-order sort key that mostly preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(F.floor(fraction * (2**31 - 1))), 4, 10).cast("bigint")

    return spread_bits((longitude + 180) / 360) * 2 + spread_bits((latitude + 90) / 360)
