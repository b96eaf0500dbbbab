"""Nearest places on the globe, by a grid whose cells are as wide as the search is far.

Each search point comes with a distance within which there is a place. It looks
in its own cell and the eight around it, in the grid that has cells at least
that wide. So one join finds the nearest place exactly, near or far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
SAME_KM = 0.001  # places this close to the nearest count as equally near
FINEST = 16  # 2^16 columns around the globe, 600 metres wide at the equator


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in km on a sphere; coordinates in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def grid_level(latitude: Column, reach_km: Column) -> Column:
    """The finest grid whose cells are at least as wide and high as the reach; grid k has 2^k columns."""
    angle = reach_km / EARTH_KM
    over_pole = angle + F.radians(F.abs(latitude)) >= F.lit(1.57)
    width = F.when(over_pole, 360.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.cos(F.radians(latitude))))))
    return F.least(F.lit(FINEST), F.greatest(F.lit(0), F.floor(F.log2(360.0 / F.greatest(width, F.lit(1e-6)) / 1.000001)))).cast("int")


def _cell(level: Column, latitude: Column, longitude: Column, down: int = 0, across: int = 0) -> Column:
    columns = F.pow(F.lit(2.0), level)
    row = F.floor((latitude + 90) / 360 * columns) + down
    column = F.pmod(F.floor((longitude + 180) / 360 * columns) + across, columns)  # the globe is round
    return F.struct(level.alias("level"), row.cast("long").alias("row"), column.cast("long").alias("column"))


def nearest_places(points: DataFrame, places: DataFrame, key: str, place: str) -> DataFrame:
    """For each point its nearest place: ``key``, ``place`` and ``distance_km``.

    ``points`` has ``key``, ``latitude``, ``longitude`` and ``reach_km``, within
    which at least one place lies; ``places`` has ``place``, ``latitude`` and
    ``longitude``. Among places at most a metre farther than the nearest, the
    first in code-point order counts. Points without a place in reach have no row.
    """
    searches = points.withColumn("level", grid_level(F.col("latitude"), F.col("reach_km") + SAME_KM)).checkpoint()
    levels = [r.level for r in searches.select("level").distinct().collect()]  # at most FINEST + 1
    if not levels:
        return searches.select(key, F.lit(None).cast("string").alias(place), F.lit(None).cast("double").alias("distance_km"))
    at = F.col("latitude"), F.col("longitude")
    around = F.array_distinct(F.array(*[_cell(F.col("level"), *at, i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    looked = searches.select(key, "reach_km", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.explode(around).alias("cell"))
    placed = places.select(place, *at, F.explode(F.array(*[_cell(F.lit(k), *at) for k in sorted(levels)])).alias("cell"))
    found = (
        looked.join(placed, "cell")
        .select(key, place, "reach_km", distance_km(F.col("_lat"), F.col("_lon"), *at).alias("distance_km"))
        .where(F.col("distance_km") <= F.col("reach_km") + 2 * SAME_KM)
        .checkpoint()
    )
    least = found.groupBy(key).agg(F.min("distance_km").alias("_least"))
    close = found.join(least, key).where(F.col("distance_km") <= F.col("_least") + SAME_KM)
    best = close.groupBy(key).agg(F.min(F.struct(place, "distance_km")).alias("best"))
    return best.select(key, f"best.{place}", "best.distance_km")
