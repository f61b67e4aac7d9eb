"""Great-circle distances and a spatial grid index for proximity search."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(
    latitude_1: Column, longitude_1: Column, latitude_2: Column, longitude_2: Column
) -> Column:
    """Return the great-circle distance using the haversine formula. Equal coordinates give exactly 0."""
    sin_half_dlat = F.sin(F.radians(latitude_2 - latitude_1) / 2)
    sin_half_dlon = F.sin(F.radians(longitude_2 - longitude_1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude_1))
        * F.cos(F.radians(latitude_2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def grid_cell_key(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the key of the 3D grid cell containing the point.

    A 3D grid needs no special handling for the poles or the antimeridian.
    """
    return F.xxhash64(
        *(F.floor(coord) for coord in _grid_coordinates(latitude, longitude, radius_km))
    )


def neighbor_cell_keys(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the keys of the eight grid cells that together cover every point within ``radius_km``."""
    min_cell = [
        F.floor(coord - 0.5)
        for coord in _grid_coordinates(latitude, longitude, radius_km)
    ]
    return F.array(
        *(
            F.xxhash64(*cell)
            for cell in product(*((index, index + 1) for index in min_cell))
        )
    )


def _grid_coordinates(
    latitude: Column, longitude: Column, radius_km: float
) -> list[Column]:
    """Return 3D Cartesian coordinates in units of the cell size, which is twice ``radius_km`` plus one meter."""
    scale = EARTH_RADIUS_KM / (2 * radius_km + 0.001)
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return [
        scale * F.cos(lat_rad) * F.cos(lon_rad),
        scale * F.cos(lat_rad) * F.sin(lon_rad),
        scale * F.sin(lat_rad),
    ]
