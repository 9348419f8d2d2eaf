"""Geospatial helpers for coordinates, grid cells and distances."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
POINT = ("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not (0, 0), the API's missing-location value."""
    latitude, longitude = map(F.col, POINT)
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_grid_cell(degrees: Column, cells_per_degree: Column | int) -> Column:
    """Return the grid index: the decimal coordinate times ``cells_per_degree``, rounded half away from zero.

    Rounding the floating-point product would misround values like 1.0005. Dividing the midpoint by
    ``cells_per_degree`` instead gives the same double as parsing its decimal string, so the comparison is exact.
    """
    abs_degrees = F.abs(degrees)
    lower_cell = F.floor(abs_degrees * cells_per_degree)
    round_up = (abs_degrees >= (lower_cell + 0.5) / cells_per_degree).cast("int")
    return (F.signum(degrees) * (lower_cell + round_up)).cast("int")


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding discontinuities at the poles and the date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return [
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_M,
    ]


def chord_m(arc: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc / EARTH_RADIUS_M, math.pi) / 2)


def arc_m(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return (
        F.when(chord >= diameter, math.pi / 2).otherwise(F.asin(chord / diameter))
        * diameter
    )


def distance_m(from_cols: Sequence[str], to_cols: Sequence[str]) -> Column:
    """Return the great-circle distance in metres between two points given as (latitude, longitude) column names."""
    dx, dy, dz = (
        a - b
        for a, b in zip(
            to_cartesian(*map(F.col, from_cols)), to_cartesian(*map(F.col, to_cols))
        )
    )
    return arc_m(F.hypot(F.hypot(dx, dy), dz))
