"""Shapefile rings to WKB, dBase records, and the missing-archive error."""

from __future__ import annotations

import io
import struct
import zipfile

import numpy as np
import pytest
from furrow.operators.checks import DataCheckError
from furrow.sources import boundaries

OUTER = np.array([(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)], dtype=float)  # clockwise
HOLE = np.array([(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 0.5)], dtype=float)  # counter-clockwise
OTHER = np.array([(5, 5), (5, 6), (6, 6), (5, 5)], dtype=float)  # clockwise


def test_dbf_keeps_the_place_of_deleted_records_and_blank_is_none():
    fields = [("GEOID10", 11), ("NOTE", 4)]
    header = struct.pack("<B3BIHH20x", 3, 120, 1, 1, 3, 32 + 32 * len(fields) + 1, 1 + 15)
    for name, width in fields:
        header += name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    body = b" 19153020101abcd" + b"*19153020102xxxx" + b" 19153020103    "
    rows = boundaries.read_dbf(header + b"\x0d" + body + b"\x1a")
    assert rows == [{"GEOID10": "19153020101", "NOTE": "abcd"}, None, {"GEOID10": "19153020103", "NOTE": None}]


def test_no_archive_is_an_error(spark, scratch):
    with pytest.raises(DataCheckError):
        boundaries.load_boundary_archives(spark, scratch)


def square(x: float, y: float, size: float, hole: bool = False) -> np.ndarray:
    """A made-up closed ring: clockwise, or counter-clockwise for a hole."""
    corners = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return np.array(corners[::-1] if hole else corners, float)


def test_holes_go_to_the_ring_around_them_in_any_order():
    small, big = square(20, 0, 5), square(0, 0, 10)
    rings = [square(2, 2, 3, hole=True), small, big, square(21, 1, 1, hole=True)]
    expected = [small, square(21, 1, 1, hole=True), big, square(2, 2, 3, hole=True)]
    assert boundaries.rings_to_wkb(rings) == boundaries.rings_to_wkb(expected)
    wkb = boundaries.rings_to_wkb(rings)
    assert struct.unpack_from("<BII", wkb) == (1, 6, 2) and struct.unpack_from("<BII", wkb, 9) == (1, 3, 2)


def test_deleted_record_takes_its_shape_with_it(monkeypatch):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("t.shp", b"")
        archive.writestr("t.dbf", b"")
    shapes = [[square(i, 0, 1)] for i in range(3)]
    monkeypatch.setattr(boundaries, "read_shp_polygons", lambda data: shapes)
    monkeypatch.setattr(boundaries, "read_dbf", lambda data: [{"GEOID10": "1"}, None, {"GEOID10": "3"}])
    rows = boundaries.archive_rows("t.zip", content.getvalue())
    assert [(r[0], r[5]) for r in rows] == [("1", boundaries.rings_to_wkb(shapes[0])), ("3", boundaries.rings_to_wkb(shapes[2]))]
    monkeypatch.setattr(boundaries, "read_dbf", lambda data: [{"GEOID10": "1"}])
    with pytest.raises(DataCheckError, match="1 attribute records for 3 shapes"):
        boundaries.archive_rows("t.zip", content.getvalue())
