"""Touching polygons by hand, and spatial clustering of values against a plain computation."""

from __future__ import annotations

import random
import struct

import pytest

from furrow.operators.neighbours import local_moran, neighbours, touch
from furrow.plans import tracts


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def polygon(*rings):
    body = b"".join(struct.pack("<I", len(r)) + b"".join(struct.pack("<2d", *p) for p in r) for r in rings)
    return struct.pack("<BII", 1, 3, len(rings)) + body


def several(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


RING = polygon(square(0, 0, 9), square(3, 3, 3))
CASES = {
    "shared edge": (polygon(square(0, 0, 1)), polygon(square(1, 0, 1)), True),
    "part of an edge": (polygon(square(0, 0, 3)), polygon(square(3, 1, 1)), True),
    "shared corner": (polygon(square(0, 0, 1)), polygon(square(1, 1, 1)), True),
    "apart": (polygon(square(0, 0, 1)), polygon(square(1.0000001, 0, 1)), False),
    "crossing without a corner inside": (polygon([(0, 1), (3, 1), (3, 2), (0, 2), (0, 1)]), polygon([(1, 0), (2, 0), (2, 3), (1, 3), (1, 0)]), True),
    "inside": (polygon(square(0, 0, 9)), polygon(square(3, 3, 1)), True),
    "equal": (RING, RING, True),
    "within a hole": (RING, polygon(square(4, 4, 1)), False),
    "filling a hole": (RING, polygon(square(3, 3, 3)), True),
    "around a hole": (RING, polygon(square(2, 2, 5)), True),
    "second part": (several(polygon(square(50, 0, 1)), polygon(square(0, 0, 1))), polygon(square(1, 0, 1)), True),
    "corner on a slanted edge": (polygon([(0, 0), (3, 1), (0, 1), (0, 0)]), polygon([(1.5, 0.5), (3, 0), (3, 0.5), (1.5, 0.5)]), True),
    "nothing": (polygon(square(0, 0, 1)), None, False),
}


@pytest.mark.parametrize("case", CASES)
def test_touch(case):
    a, b, want = CASES[case]
    assert touch(a, b) == touch(b, a) == want


def test_touch_does_not_depend_on_the_order_of_points():
    r = random.Random(1)
    for _ in range(200):  # corners at odd fractions on a common line
        x, y, t = r.random(), r.random(), r.random()
        line = [(0.0, 0.0), (x, y), (0.0, 1.0)]
        other = [(x * t, y * t), (1.0, 0.0), (1.0, -1.0)]
        answers = {
            touch(polygon([*a, a[0]]), polygon([*b, b[0]]))
            for a in (line, line[::-1], line[1:] + line[:1])
            for b in (other, other[::-1], other[2:] + other[:2])
        }
        assert len(answers) == 1


def test_pairs_of_a_map(spark):
    cells = [(f"{x}{y}", polygon(square(x * 0.2, y * 0.2, 0.2))) for x in range(5) for y in range(5)]
    wide = ("wide", polygon([(-3.0, -1.0), (9.0, -1.0), (9.0, 0.0), (-3.0, 0.0), (-3.0, -1.0)]))
    shapes = [*cells, wide, ("none", None), (None, wide[1])]
    found = {tuple(r) for r in neighbours(spark.createDataFrame(shapes, "id string, geometry binary"), "id").collect()}
    named = dict(shapes[:-1])
    assert found == {(a, b) for a in named for b in named if a != b and touch(named[a], named[b])}
    assert sum(a == "wide" for a, _ in found) == 5


def test_clusters(spark):
    values = {"a": 10.0, "b": 8.0, "c": 0.0, "d": 1.0, "lone": 6.0}
    links = [("a", "b"), ("b", "c"), ("c", "d")]
    rows = local_moran(
        spark.createDataFrame([*values.items()], "id string, v double"),
        spark.createDataFrame(links + [(b, a) for a, b in links], "id string, neighbour string"), "id", "v",
    )
    found = {r.id: r for r in rows.collect()}
    assert {k: r.pattern for k, r in found.items()} == {"a": "high_high", "b": "high_low", "c": "low_low", "d": "low_low", "lone": None}
    variance = sum((v - 5) ** 2 for v in values.values()) / 5
    assert found["a"].local_moran == pytest.approx(5 * 3 / variance) and found["lone"].local_moran is None
    assert found["b"].neighbour_mean == 5.0 and found["lone"].neighbour_count == 0


def test_hot_spots_have_every_tract(spark, tables_dir, scratch):
    rows = tracts.tract_hot_spots(spark, tables_dir, scratch).collect()
    assert len({r.GEOID10 for r in rows}) == len(rows) == spark.read.parquet(f"{tables_dir}/tract_boundaries.parquet").count()
    with open(f"{scratch}/overall.csv") as report:
        assert report.readline().strip() == "mean_local_moran"
