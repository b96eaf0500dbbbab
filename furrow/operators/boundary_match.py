"""Point in polygon at scale: points meet only the edges that matter in their grid cell.

Each polygon is cut into the cells its box covers. A cell keeps the edges that
a ray to the east from any of its points could cross, usually a few. Points
join on their cell, and counting the crossings is a column expression.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.spatial import wkb_points

CELL_DEGREES = 0.1
MARGIN = 1e-9  # degrees; cell borders are rounded
ROWS_PER_BATCH = 5_000
MULTIPOLYGON = 6


def polygon_edges(wkb: bytes) -> list[np.ndarray]:
    """The edges (x1, y1, x2, y2) of each part of a WKB polygon or multipolygon, holes included."""
    order = "<" if wkb[0] == 1 else ">"
    (kind,) = struct.unpack_from(order + "I", wkb, 1)
    at = 9 if kind & 0x20000000 else 5
    parts = 1
    if (kind & 0x0FFFFFFF) % 1000 == MULTIPOLYGON:
        (parts,) = struct.unpack_from(order + "I", wkb, at)
        at += 4
    else:
        at = 0
    edges = []
    for _ in range(parts):
        rings: list[np.ndarray] = []
        at = wkb_points(wkb, at, rings)
        rings = [r for r in rings if len(r)]
        if rings:
            edges.append(np.concatenate([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings]).astype(float))
    return edges


def cell_edges(edges: np.ndarray, cell: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """(column, row, edges) of every cell whose points can lie inside."""
    low_x, high_x = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    low_y, high_y = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    for row in range(math.floor(low_y.min() / cell), math.floor(high_y.max() / cell) + 1):
        level = (low_y <= (row + 1) * cell + MARGIN) & (high_y >= row * cell - MARGIN)
        if not level.any():
            continue
        near, east = edges[level], high_x[level]
        for column in range(math.floor(low_x[level].min() / cell), math.floor(east.max() / cell) + 1):
            yield column, row, near[east >= column * cell - MARGIN]


def _cut(cell: float):
    names = ["polygon", "part", "column", "row", "edges"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.list_(pa.float64()))]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for name, wkb in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for part, edges in enumerate(polygon_edges(wkb.as_py()) if wkb.is_valid else []):
                    for column, row, near in cell_edges(edges, cell):
                        rows.append((name, part, column, row, near.tolist()))
                        if len(rows) == ROWS_PER_BATCH:
                            yield table(rows)
                            rows = []
        if rows:
            yield table(rows)

    return run


def containing_polygons(
    points: DataFrame, polygons: DataFrame, name: str, geometry: str = "geometry", cell: float = CELL_DEGREES
) -> DataFrame:
    """``points`` once per polygon that contains them, with the polygon's ``name``.

    ``points`` has ``longitude`` and ``latitude`` in degrees; points outside
    all polygons have no row. A point in a hole is outside. A polygon whose
    parts overlap may give a point twice. A null geometry contains nothing.
    """
    cells = polygons.select(F.col(name).cast("string"), geometry).mapInArrow(
        _cut(cell), "polygon string, part int, column int, row int, edges array<array<double>>"
    )
    x, y = F.col("longitude"), F.col("latitude")
    crossed = F.filter(
        "edges",
        lambda e: ((e[1] > y) != (e[3] > y)) & (x < (e[2] - e[0]) * (y - e[1]) / F.nullif(e[3] - e[1], F.lit(0.0)) + e[0]),
    )
    placed = points.withColumns({"column": F.floor(x / cell).cast("int"), "row": F.floor(y / cell).cast("int")})
    inside = placed.join(cells.checkpoint(), ["column", "row"]).filter(F.size(crossed) % 2 == 1)
    return inside.select(*points.columns, F.col("polygon").alias(name))
