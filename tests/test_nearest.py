"""Nearest places against a search over all of them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from furrow.operators.nearest import nearest_places
from furrow.plans import repairs


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def closest(point, places):
    least = min(km(point, at) for at in places.values())
    return min(k for k, at in places.items() if km(point, at) <= least + 0.001)


def test_nearest_places_equal_a_full_search(spark):
    r = random.Random(2)
    spots = [(r.uniform(-89.9, 89.9), r.uniform(-180, 180)) for _ in range(150)]
    spots += [(40 + r.random() / 50, -90 + r.random() / 50) for _ in range(150)] + [(0.0, 179.999), (0.0, -179.999), (90.0, 0.0)]
    places = {f"p{i}": at for i, at in enumerate(spots)} | {"same as p0": spots[0]}
    points = {i: (r.uniform(-90, 90), r.uniform(-180, 180)) for i in range(150)} | {1000 + i: at for i, at in enumerate(spots[140:180] + spots[-3:])}
    want = {i: closest(at, places) for i, at in points.items()}
    rows = [(i, *at, km(at, places[want[i]]) * r.choice([1.0, 1.5, 20.0])) for i, at in points.items()]
    found = nearest_places(
        spark.createDataFrame(rows, "id long, latitude double, longitude double, reach_km double"),
        spark.createDataFrame([(k, *at) for k, at in places.items()], "place string, latitude double, longitude double"), "id", "place",
    ).collect()
    assert {x.id: x.place for x in found} == want and len(found) == len(want)
    assert all(abs(x.distance_km - km(points[x.id], places[x.place])) < 1e-6 for x in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_po_boxes_get_the_address_in_the_middle_of_their_area(spark, data_dir, folder):
    tables = str(data_dir / folder)
    rows = repairs.payment_addresses(spark, tables).select(
        F.col("address_geocode_key"), "payment_count", "is_po_box", "geocode_status", "address_latitude", "address_longitude", "census_tract").collect()
    located = {r[0]: (r[4], r[5]) for r in rows if r[3] == "matched" and None not in r[4:7] and r[6] != "0" * 11}
    tract = {r[0]: r[6] for r in rows}
    want = {}
    for key, n, is_box, *_ in rows:
        if is_box and key not in located:
            want[key] = (n, None, None)
            for digits in (5, 4, 3):
                area = [at for k, at in located.items() if k[-5:][:digits] == key[-5:][:digits]]
                if area:
                    middle = tuple(sum(x) / len(area) for x in zip(*area, strict=True))
                    best = closest(middle, located)
                    want[key] = (n, digits, (best, tract[best], round(km(middle, located[best]), 6)))
                    break
    got = {
        r.address_geocode_key: (r.payment_count, r.zip_digits, r.nearest_key and (r.nearest_key, r.census_tract, round(r.distance_km, 6)))
        for r in repairs.po_box_places(spark, tables).collect()
    }
    assert got == want and any(w[1] for w in want.values())
