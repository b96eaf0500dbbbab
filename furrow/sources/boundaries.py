"""Load census tract boundaries from zipped shapefiles, one task per archive.

Tract boundaries come as one zip archive per state, each holding a
shapefile: polygon records (``.shp``) and their attribute table (``.dbf``).
The load job reads the archives with the ``binaryFile`` source and turns
each record into a row with the tract ids, its land area, the archive name
and the polygon as little-endian WKB (longitude, latitude). A record with
several outer rings becomes a multipolygon; a counter-clockwise ring is a
hole of the outer ring before it, as the shapefile format defines.
"""

from __future__ import annotations

import io
import posixpath
import struct
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from furrow.operators.checks import DataCheckError

BOUNDARY_SCHEMA = ("geoid10 string, statefp10 string, countyfp10 string, tractce10 string, aland10 long, "
                   "geometry binary, source_file string")

_POLYGON_TYPES = (5, 15, 25)


def read_dbf(data: bytes) -> list[dict[str, str | None] | None]:
    """Records of a dBase table as text, blank values as None; a deleted record is None, so positions stay."""
    n_records, header_len, record_len = struct.unpack_from("<IHH", data, 4)
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    out = []
    for i in range(n_records):
        start = header_len + i * record_len
        if data[start:start + 1] == b"*":
            out.append(None)
            continue
        offset = start + 1
        rec = {}
        for name, width in fields:
            text = data[offset:offset + width].decode("latin-1").strip()
            rec[name] = text or None
            offset += width
        out.append(rec)
    return out


def _signed_area(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _contains(ring: np.ndarray, other: np.ndarray) -> bool:
    """Whether most corners of ``other`` lie inside ``ring`` (rings may touch, but don't cross)."""
    (x0, y0), (x1, y1) = ring[:-1].T, ring[1:].T
    inside = 0
    for x, y in other[:-1]:
        cut = (y0 > y) != (y1 > y)
        at = x0[cut] + (y - y0[cut]) * (x1[cut] - x0[cut]) / (y1[cut] - y0[cut])
        inside += int((at > x).sum() % 2)
    return 2 * inside > len(other) - 1


def read_shp_polygons(data: bytes) -> list[list[np.ndarray] | None]:
    """The rings of every record of a polygon shapefile (None for a null shape)."""
    (file_words,) = struct.unpack_from(">i", data, 24)
    end = min(len(data), file_words * 2)
    pos = 100
    records = []
    while pos + 8 <= end:
        (words,) = struct.unpack_from(">i", data, pos + 4)
        content = pos + 8
        (shape_type,) = struct.unpack_from("<i", data, content)
        if shape_type == 0:
            records.append(None)
        elif shape_type in _POLYGON_TYPES:
            n_parts, n_points = struct.unpack_from("<ii", data, content + 36)
            parts = list(struct.unpack_from(f"<{n_parts}i", data, content + 44))
            pts = np.frombuffer(data, dtype="<f8", count=2 * n_points, offset=content + 44 + 4 * n_parts)
            pts = pts.reshape(n_points, 2)
            bounds = [*parts, n_points]
            records.append([pts[bounds[i]:bounds[i + 1]] for i in range(n_parts)])
        else:
            raise DataCheckError(f"shape type {shape_type} is not a polygon")
        pos = content + words * 2
    return records


def rings_to_wkb(rings: list[np.ndarray]) -> bytes:
    """Little-endian WKB of shapefile rings: polygon for one outer ring, else multipolygon.

    Outer rings run clockwise, holes counter-clockwise, in any order. A hole
    belongs to the smallest outer ring around it; one outside of all is an
    outer ring drawn the wrong way round.
    """
    polygons = [[ring] for ring in rings if _signed_area(ring) <= 0]
    outer = sorted(polygons, key=lambda p: -_signed_area(p[0]))
    for hole in (ring for ring in rings if _signed_area(ring) > 0):
        around = next((p for p in outer if _contains(p[0], hole)), None)
        if around:
            around.append(hole)
        else:
            polygons.append([hole])

    def polygon(rs: list[np.ndarray]) -> bytes:
        out = struct.pack("<BII", 1, 3, len(rs))
        for r in rs:
            out += struct.pack("<I", len(r)) + np.ascontiguousarray(r, dtype="<f8").tobytes()
        return out

    if len(polygons) == 1:
        return polygon(polygons[0])
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygon(p) for p in polygons)


def archive_rows(name: str, content: bytes) -> list[tuple]:
    """Rows of one zipped shapefile: ids, land area, WKB polygon, archive name."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        members = {posixpath.splitext(m)[1].lower(): m for m in zf.namelist()}
        if ".shp" not in members or ".dbf" not in members:
            raise DataCheckError(f"{name} holds no shapefile")
        shapes = read_shp_polygons(zf.read(members[".shp"]))
        attrs = read_dbf(zf.read(members[".dbf"]))
    if len(attrs) != len(shapes):
        raise DataCheckError(f"{name} has {len(attrs)} attribute records for {len(shapes)} shapes")
    rows = []
    for rec, rings in zip(attrs, shapes):
        if rec is None:  # deleted
            continue
        area = rec.get("ALAND10")
        rows.append((rec.get("GEOID10"), rec.get("STATEFP10"), rec.get("COUNTYFP10"), rec.get("TRACTCE10"),
                     int(area) if area else None, rings_to_wkb(rings) if rings else None, name))
    return rows


def _load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["geoid10", "statefp10", "countyfp10", "tractce10", "aland10", "geometry", "source_file"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = archive_rows(posixpath.basename(path), bytes(content))
            frame = pd.DataFrame(rows, columns=columns)
            frame["aland10"] = frame["aland10"].astype("Int64")
            yield frame


def load_boundary_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """One row per tract record of every zipped shapefile in ``folder``; no archive is an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    n_files = files.select("path").count()
    if n_files == 0:
        raise DataCheckError(f"no boundary archive matching {pattern!r} in {folder}")
    spread = files.select("path", "content").repartitionByRange(n_files, "path")
    return spread.mapInPandas(_load, BOUNDARY_SCHEMA)
