"""Which polygons touch: pairs from a grid, decided exactly on their edges.

Rounding must not decide whether a corner lies on an edge, or a pair could be
neighbours one way round only. So a side test too close to call is repeated
with exact fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.boundary_match import polygon_edges
from furrow.operators.spatial import wkb_bbox

CELL_DEGREES = 0.25
ROUNDING = 4e-16  # relative error of the side test in doubles (Shewchuk's bound, rounded up)
EDGES_AT_ONCE = 1_000


def side(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """1 where point c is left of the line from a to b, -1 where right, 0 where on it; exact."""
    left = (b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1])
    right = (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0])
    sign = np.sign(left - right).astype(int)
    for i in np.flatnonzero(np.abs(left - right) <= ROUNDING * (np.abs(left) + np.abs(right))):
        (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p[i].tolist()) for p in (a, b, c))
        exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        sign[i] = (exact > 0) - (exact < 0)
    return sign


def _boxes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])


def edges_meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether any edge (x1, y1, x2, y2) of ``a`` has a point in common with one of ``b``."""
    (low_a, high_a), (low_b, high_b) = _boxes(a), _boxes(b)
    near = (low_a <= high_b.max(0)).all(1) & (high_a >= low_b.min(0)).all(1)
    a, low_a, high_a = a[near], low_a[near], high_a[near]
    for i in range(0, len(a), EDGES_AT_ONCE):
        part = slice(i, i + EDGES_AT_ONCE)
        m, n = np.nonzero((low_a[part, None] <= high_b).all(2) & (high_a[part, None] >= low_b).all(2))
        p, q = a[part][m], b[n]
        crossed = side(p[:, :2], p[:, 2:], q[:, :2]) * side(p[:, :2], p[:, 2:], q[:, 2:]) <= 0
        p, q = p[crossed], q[crossed]
        if (side(q[:, :2], q[:, 2:], p[:, :2]) * side(q[:, :2], q[:, 2:], p[:, 2:]) <= 0).any():
            return True
    return False


def inside(point: np.ndarray, edges: np.ndarray) -> bool:
    """Whether a point on none of the edges lies within them; within a hole is outside."""
    up, down = (edges[:, 1] <= point[1]) & (edges[:, 3] > point[1]), (edges[:, 3] <= point[1]) & (edges[:, 1] > point[1])
    passed = edges[up | down]
    direction = np.where(up[up | down], 1, -1)
    return bool((side(passed[:, :2], passed[:, 2:], np.tile(point, (len(passed), 1))) == direction).sum() % 2)


def touch(a: bytes | None, b: bytes | None) -> bool:
    """Whether two WKB polygons or multipolygons have a point in common: a corner, an edge or an area."""
    if a is None or b is None:
        return False
    parts_a, parts_b = polygon_edges(a), polygon_edges(b)
    return any(edges_meet(p, q) or inside(p[0, :2], q) or inside(q[0, :2], p) for p in parts_a for q in parts_b)


def _touch(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    return pa.array([touch(a.as_py(), b.as_py()) for a, b in zip(firsts, seconds, strict=True)], pa.bool_())


def _cells(low: str, high: str, cell: float) -> Column:
    return F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))


def neighbours(polygons: DataFrame, key: str, geometry: str = "geometry", cell: float = CELL_DEGREES) -> DataFrame:
    """All pairs of touching polygons, each both ways round: ``key`` and ``neighbour``.

    Polygons meet in the grid cells their boxes share; each pair is tested
    once, in the first such cell. A polygon is never its own neighbour, and one
    without points has none. Keys are unique; rows with a null key are left out.
    """
    shapes = polygons.select(F.col(key).alias("key"), F.col(geometry).alias("shape")).where("key IS NOT NULL AND shape IS NOT NULL")
    boxes = shapes.select("key", wkb_bbox("shape").alias("box")).select("key", "box.*").where("NOT isnan(xmin)").checkpoint()
    placed = boxes.withColumn("column", _cells("xmin", "xmax", cell)).withColumn("row", _cells("ymin", "ymax", cell))
    left, right = (placed.select("column", "row", *[F.col(c).alias(f"{c}_{side}") for c in boxes.columns]) for side in "ab")
    first_cell = [F.floor(F.greatest(f"{low}_a", f"{low}_b") / cell) == F.col(at) for low, at in (("xmin", "column"), ("ymin", "row"))]
    pairs = left.join(right, ["column", "row"]).where(
        (F.col("key_a") < F.col("key_b")) & (F.col("xmin_a") <= F.col("xmax_b")) & (F.col("xmin_b") <= F.col("xmax_a"))
        & (F.col("ymin_a") <= F.col("ymax_b")) & (F.col("ymin_b") <= F.col("ymax_a")) & first_cell[0] & first_cell[1]
    )
    first, second = (shapes.select(F.col("key").alias(f"key_{s}"), F.col("shape").alias(f"shape_{s}")) for s in "ab")
    found = (
        pairs.select("key_a", "key_b").join(first, "key_a").join(second, "key_b")
        .where(F.arrow_udf(_touch, "boolean")("shape_a", "shape_b")).select("key_a", "key_b").checkpoint()
    )
    both = found.union(found.select("key_b", "key_a"))
    return both.select(F.col("key_a").alias(key), F.col("key_b").alias("neighbour"))


def local_moran(values: DataFrame, links: DataFrame, key: str, value: str) -> DataFrame:
    """Each row of ``values`` beside the mean of its neighbours: do high values lie together?

    Adds ``neighbour_count``, ``neighbour_mean``, ``local_moran`` (positive
    among alike neighbours, in units of the variance) and ``pattern``, such as
    ``high_low`` for a high value among low ones; high is above the mean of all.
    Without neighbours, and without variance for ``local_moran``, these are null.
    """
    around = (
        links.join(values.select(F.col(key).alias("neighbour"), F.col(value).alias("_near")), "neighbour")
        .groupBy(key).agg(F.count("*").alias("neighbour_count"), F.avg("_near").alias("neighbour_mean"))
    )
    overall = values.agg(F.avg(value).alias("_mean"), F.nullif(F.var_pop(value), F.lit(0.0)).alias("_variance"))
    own, near = F.col(value) - F.col("_mean"), F.col("neighbour_mean") - F.col("_mean")
    level = [F.when(x > 0, "high").otherwise("low") for x in (own, near)]
    return (
        values.join(around, key, "left").join(F.broadcast(overall))  # one row
        .withColumn("neighbour_count", F.coalesce("neighbour_count", F.lit(0)))
        .withColumn("local_moran", own * near / F.col("_variance"))
        .withColumn("pattern", F.when(near.isNotNull(), F.concat(level[0], F.lit("_"), level[1])))
        .drop("_mean", "_variance")
    )
