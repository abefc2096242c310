"""Find rows near each other on the globe by an equi-join on grid cells.

Positions are points on a sphere in space, in kilometres, and cells are cubes
as wide as the search radius: two points within the radius lie in the same or
in touching cubes, at the poles and the date line too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def is_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are finite and not both 0, which gateways send for an unknown position."""
    finite = (F.abs(latitude) < float("inf")) & (F.abs(longitude) < float("inf"))
    return F.coalesce(finite & ~((F.col(latitude) == 0) & (F.col(longitude) == 0)), F.lit(False))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance."""
    a, b, c, d = (F.radians(F.col(x)) for x in (lat1, lon1, lat2, lon2))
    half = F.sin((c - a) / 2) ** 2 + F.cos(a) * F.cos(c) * F.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def _cells(rows: DataFrame, km: float, around: bool) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    for name, at in zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)), strict=True):
        cell = F.floor(at * F.lit(EARTH_KM / (km * 1.000001)))
        rows = rows.withColumn(name, F.explode(F.array(cell - 1, cell, cell + 1)) if around else cell)
    return rows


def pairs_within(rows: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Each of ``rows`` with each of ``others`` within ``km``, as structs ``row`` and ``other``, and their distance ``km``.

    Both sides have ``latitude`` and ``longitude``.  ``rows`` is the smaller
    side: it is copied to the 27 cells around each position.
    """
    left = _cells(rows, km, True).select(*AXES, F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    right = _cells(others, km, False).select(*AXES, F.struct(*[F.col(c) for c in others.columns]).alias("other"))
    away = distance_km("row.latitude", "row.longitude", "other.latitude", "other.longitude")
    return left.join(right, list(AXES)).select("row", "other", away.alias("km")).where(F.col("km") <= km)
