"""Spherical geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), in kilometres.
EARTH_RADIUS_KM = 6371.0088

# Web Mercator latitude limit, in degrees.
MERCATOR_MAX_LAT = 85.0511


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates of a point on the unit sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def mercator_cell_x(lon: Column, width: float) -> Column:
    """Screen-grid column of a longitude on a Web Mercator map ``width`` cells wide."""
    return F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(width))


def mercator_cell_y(lat: Column, width: float) -> Column:
    """Screen-grid row of a latitude (clamped to the Mercator limit)."""
    clamped = F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    return F.floor((F.lit(1.0) - F.asinh(F.tan(F.radians(clamped))) / F.lit(math.pi))
                   / F.lit(2.0) * F.lit(width))
