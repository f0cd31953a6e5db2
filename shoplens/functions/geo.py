"""Web Mercator pixel coordinates, as used by slippy-map widgets."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square Web Mercator world, in degrees.
MAX_LATITUDE = 85.05112878


def world_size(zoom: Column) -> Column:
    return F.lit(256.0) * F.pow(F.lit(2.0), zoom.cast("double"))


def pixel_x(lon: Column, zoom: Column) -> Column:
    return (lon + F.lit(180.0)) / F.lit(360.0) * world_size(zoom)


def pixel_y(lat: Column, zoom: Column) -> Column:
    phi = F.radians(F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), lat)))
    return (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0) * world_size(zoom)


def grid_cell(pixel: Column, cell_px: int) -> Column:
    return F.floor(pixel / F.lit(float(cell_px))).cast("long")


def project(lat: float, lon: float, zoom: int) -> tuple[float, float]:
    """Pixel position of one point; the plain Python twin of the column expressions above."""
    world = 256.0 * 2.0**zoom
    phi = math.radians(max(-MAX_LATITUDE, min(MAX_LATITUDE, lat)))
    x = (lon + 180.0) / 360.0 * world
    y = (1.0 - math.log(math.tan(phi) + 1.0 / math.cos(phi)) / math.pi) / 2.0 * world
    return x, y
