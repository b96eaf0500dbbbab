"""The search for nearer places against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from furrow.operators import place_search
from tests.test_nearest import km


@pytest.mark.parametrize("few", [1, 32])
def test_search_equals_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(place_search, "FEW_SPOTS", few)
    r = random.Random(4)
    spots = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(100)] + [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    spots += [(40 + r.random() / 20, -90 + r.random() / 20) for _ in range(200)] + [(41.0, -91.0)] * 40  # a town, and one tower
    searches = []
    for i in range(300):
        at = r.choice([(r.uniform(-90, 90), r.uniform(-180, 180)), (40 + r.random() / 10, -90.0), r.choice(spots)])
        searches.append((i, *at, km(at, r.choice(spots))))
    found = place_search.search_places(
        spark.createDataFrame(searches, "id long, latitude double, longitude double, reach_km double"),
        spark.createDataFrame(spots, "latitude double, longitude double"), "id",
    ).collect()
    assert len(found) == len(searches)
    for row in found:
        _, lat, lon, reach = searches[row.id]
        away = [km((lat, lon), at) for at in spots]
        assert row.nearest_km == pytest.approx(min(away), abs=1e-6)
        assert row.nearer == sum(reach - d > 0.001 for d in away)
