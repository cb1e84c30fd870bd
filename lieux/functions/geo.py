"""Great-circle distance and grid-cell helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km (atan2 form), with the inner term clamped to 0..1."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def grid_index(coord: Column, size: float) -> Column:
    """``rint(coord / size)`` (half to even) as an integer cell index; null stays null."""
    return F.rint(coord / F.lit(size)).cast("int")


def grid_index_scaled(coord: Column, factor: float) -> Column:
    """``rint(coord * factor)`` (half to even) as an integer cell index."""
    return F.rint(coord * F.lit(factor)).cast("int")
