"""Distances, rounding and location objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Assembled distances are uniform on [MIN_DISTANCE_KM, MAX_DISTANCE_KM).
MIN_DISTANCE_KM = 2.0
MAX_DISTANCE_KM = 50.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key: Column | str, salt: str = "") -> Column:
    """Uniform value in [0, 1) from the first 8 hex digits of md5(salt || key).

    The same on every run and partitioning, and reproducible outside Spark.
    """
    digest = F.md5(F.concat(F.lit(salt), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def trip_distance(trip_id: Column | str, salt: str = "") -> Column:
    """Stable trip distance in km, hash-derived from the canonical trip id, not from coordinates."""
    return F.lit(MIN_DISTANCE_KM) + F.lit(MAX_DISTANCE_KM - MIN_DISTANCE_KM) * unit_hash(trip_id, salt)


def round_half_even(value: Column | str) -> Column:
    """Round to a whole number with halves to even: 11.5 and 12.5 give 12."""
    return F.bround(_col(value), 0)


def location_object(lat: Column | str, lon: Column | str, address: Column | str) -> Column:
    return F.struct(_col(lat).alias("lat"), _col(lon).alias("lon"), _col(address).alias("address"))


def point_object(lat: Column | str, lon: Column | str) -> Column:
    return F.struct(_col(lat).alias("lat"), _col(lon).alias("lon"))


def in_globe(lat: Column | str, lon: Column | str) -> Column:
    lat, lon = _col(lat), _col(lon)
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
