"""Coordinate expressions: cleaning of degrees, Web Mercator, distances, bearing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator (EPSG:3857) sphere radius, metres.
MERCATOR_RADIUS = 6378137.0
# Mean Earth radius for great-circle distance, metres.
EARTH_RADIUS = 6371008.8


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates see a missing value."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def valid_position(lon, lat) -> Column:
    """True when both coordinates are known and on the globe: |lon| <= 180, |lat| < 90."""
    lon, lat = _c(lon), _c(lat)
    return (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
            & (F.abs(lon) <= 180.0) & (F.abs(lat) < 90.0))


def mercator_x(lon, lat) -> Column:
    """Web Mercator easting in metres, NULL for an impossible or missing position."""
    return F.when(valid_position(lon, lat), F.lit(MERCATOR_RADIUS) * F.radians(_c(lon)))


def mercator_y(lon, lat) -> Column:
    """Web Mercator northing in metres, NULL for an impossible or missing position."""
    phi = F.radians(_c(lat))
    return F.when(valid_position(lon, lat),
                  F.lit(MERCATOR_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + phi / 2)))


def planar_distance(dx, dy) -> Column:
    dx, dy = _c(dx), _c(dy)
    return F.sqrt(dx * dx + dy * dy)


def haversine_distance(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(a))


def forward_bearing(lon1, lat1, lon2, lat2) -> Column:
    """Initial bearing from point 1 to point 2 in degrees, in [0, 360); 0 north, 90 east."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    deg = F.degrees(F.atan2(F.sin(dl) * F.cos(p2),
                            F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)))
    return F.pmod(deg, F.lit(360.0))


def safe_speed(dist, dt) -> Column:
    """``dist / dt``; NULL when dt is zero or missing instead of an error or infinity."""
    return F.try_divide(_c(dist), F.when(_c(dt) != 0, _c(dt)))
