"""Point geometry and great-circle distance as plain Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake import catalog

KM_PER_DEGREE_LAT = catalog.EARTH_RADIUS_KM * math.pi / 180.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def point_geometry(lat: Column | str = "lat", lon: Column | str = "lon",
                   srid: int = catalog.SRID_WGS84) -> Column:
    """struct(lon, lat, srid) when both coordinates are known, else null."""
    la, lo = _c(lat), _c(lon)
    return F.when(la.isNotNull() & lo.isNotNull(),
                  F.struct(lo.cast("double").alias("lon"), la.cast("double").alias("lat"),
                           F.lit(srid).cast("int").alias("srid")))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = catalog.EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
