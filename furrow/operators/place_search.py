"""How many places are nearer than a known one, and how far the nearest is, without comparing all pairs.

Places are points on the unit sphere in space, where a circle on the globe is a
ball and neither poles nor the date line need care. Cubes of falling size hold
them, each with the number of its places and the box around them. A search goes
from larger to smaller cubes. One that lies wholly within the known distance
counts as a whole, and only cubes at its edge, or that may hold the nearest
place, are opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.operators.nearest import EARTH_KM, SAME_KM, distance_km

LEVELS = range(2, 17, 2)  # level k has cubes of 2^(1 - k) earth radii: 3,200 km down to 200 m
FEW_SPOTS = 32  # a cube with so few is not divided further
ROUNDING = 1e-10  # in earth radii, far above that of the sums and far below a metre
AXES = ("x", "y", "z")


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cube(level: int) -> Column:
    return F.struct(F.lit(level).alias("level"), *[F.floor((F.col(a) + 1) * 2.0 ** (level - 1)).alias(a) for a in AXES])


def _straight(km: Column) -> Column:
    """The straight line, in earth radii, between two points so far apart on the globe."""
    return 2 * F.sin(km / (2 * EARTH_KM))


def _box_distance(farthest: bool) -> Column:
    """From the search point to the nearest or farthest point of a cube's box."""
    sides = [(F.col(f"low_{a}") - F.col(f"_{a}"), F.col(f"_{a}") - F.col(f"high_{a}")) for a in AXES]
    away = [F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(low, high, F.lit(0.0)) for low, high in sides]
    return F.sqrt(reduce(lambda a, b: a + b, [d * d for d in away]))


def search_places(points: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """For each point ``key``, ``nearest_km`` and ``nearer``: how many places are over a metre nearer than ``reach_km``.

    ``points`` has a unique ``key``, ``latitude``, ``longitude`` and
    ``reach_km``, the distance to one of the places. ``places`` has ``latitude``
    and ``longitude``, one row per place; several may share a spot. All values
    are given. Points with no place within reach have no row.
    """
    at = F.col("latitude"), F.col("longitude")
    spots = places.groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    spots = spots.withColumns(dict(zip(AXES, _on_sphere(*at), strict=True))).checkpoint()
    parents = [F.lit(None).cast("struct<level:int,x:bigint,y:bigint,z:bigint>"), *map(_cube, LEVELS[:-1])]
    nested = F.array(*[F.struct(_cube(k).alias("cube"), p.alias("parent")) for k, p in zip(LEVELS, parents, strict=True)])
    boxes = [f(a).alias(f"{side}_{a}") for a in AXES for side, f in (("low", F.min), ("high", F.max))]
    cubes = spots.select("n", *AXES, F.inline(nested)).groupBy("cube", "parent").agg(
        F.sum("n").alias("n"), (F.count("*") <= FEW_SPOTS).alias("few"), *boxes
    ).checkpoint()
    # How deep the cubes are divided depends on the places alone.
    crowded = cubes.where(~F.col("few")).agg(F.max("cube.level")).first()[0]
    depth = min(LEVELS[-1], (crowded or 0) + LEVELS.step)

    searches = points.select(F.col(key).alias("_key"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"), "reach_km")
    here = _on_sphere(F.col("_latitude"), F.col("_longitude"))
    open_cubes = searches.withColumns({f"_{a}": x for a, x in zip(AXES, here, strict=True)})
    search = open_cubes.columns
    whole, edge = [], []
    for level in range(LEVELS.start, depth + 1, LEVELS.step):
        inner = cubes.where(F.col("cube.level") == level)
        if level == LEVELS.start:
            # the whole globe has at most 59 cubes of the first level
            inner = inner.agg(F.collect_list(F.struct(*[c for c in inner.columns if c != "parent"])).alias("first"))
            met = open_cubes.join(F.broadcast(inner)).select(*search, F.inline("first"))
        else:
            met = open_cubes.withColumnRenamed("cube", "parent").join(inner, "parent").drop("parent")
        met = met.withColumns({"near": _box_distance(False), "far": _box_distance(True)})
        met = met.where(F.col("near") <= _straight(F.col("reach_km")) + ROUNDING)
        bound = F.min("far").over(Window.partitionBy("_key")) + ROUNDING
        within = F.col("far") < _straight(F.col("reach_km") - SAME_KM) - ROUNDING
        met = met.withColumn("counted", within & (F.col("near") > bound)).select(*search, "cube", "n", "few", "counted").checkpoint()
        whole.append(met.where("counted").select("_key", F.lit(None).cast("double").alias("km"), F.col("n").alias("nearer")))
        last = F.lit(level == depth)
        edge.append(met.where(~F.col("counted") & (F.col("few") | last)).select(*search, "cube"))
        open_cubes = met.where(~F.col("counted") & ~F.col("few")).select(*search, "cube")

    in_cubes = spots.select(*at, "n", F.explode(F.array(*[_cube(k) for k in LEVELS if k <= depth])).alias("cube"))
    km = distance_km(F.col("_latitude"), F.col("_longitude"), *at)
    compared = reduce(DataFrame.unionByName, edge).join(in_cubes, "cube").select("_key", "reach_km", "n", km.alias("km"))
    compared = compared.select("_key", "km", F.when(F.col("reach_km") - F.col("km") > SAME_KM, F.col("n")).otherwise(0).alias("nearer"))
    found = reduce(DataFrame.unionByName, [compared, *whole]).groupBy(F.col("_key").alias(key))
    return found.agg(F.min("km").alias("nearest_km"), F.sum("nearer").alias("nearer"))
