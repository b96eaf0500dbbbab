"""Hand-made cases of the research jobs: polygons around points, connected payees, and name scores."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from furrow.operators.boundary_match import containing_polygons
from furrow.operators.components import connected_components
from furrow.operators.name_scores import organisation_scores
from furrow.plans import loan_lookups, payees


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def polygon(*rings):
    body = b"".join(struct.pack("<I", len(r)) + b"".join(struct.pack("<2d", *p) for p in r) for r in rings)
    return struct.pack("<BII", 1, 3, len(rings)) + body


def test_points_meet_the_polygons_around_them(spark):
    several = struct.pack("<BII", 1, 6, 2) + polygon(square(20, 0, 1)) + polygon(square(30, 0, 1), square(30.4, 0.4, 0.2))
    shapes = [("hole", polygon(square(0, 0, 4), square(1, 1, 1))), ("inner", polygon(square(1, 1, 1))),
              ("parts", several), ("none", None)]
    places = [("rim", 0.5, 0.5), ("middle", 1.5, 1.5), ("away", 5.0, 5.0), ("first part", 20.5, 0.5),
              ("second part", 30.1, 0.1), ("its hole", 30.5, 0.5), ("between", 25.0, 0.5)]
    found = containing_polygons(
        spark.createDataFrame(places, "name string, longitude double, latitude double"),
        spark.createDataFrame(shapes, "id string, geometry binary"), "id",
    )
    assert {(r.name, r.id) for r in found.collect()} == {
        ("rim", "hole"), ("middle", "inner"), ("first part", "parts"), ("second part", "parts")}


def test_components_of_text_nodes(spark):
    links = spark.createDataFrame([("d", "c"), ("b", "c"), ("a", "b"), ("x", "y"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        ("a", "a"), ("b", "a"), ("c", "a"), ("d", "a"), ("x", "x"), ("y", "x")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recipient_groups_equal_a_search_over_shared_addresses(spark, data_dir, folder):
    tables = str(data_dir / folder)
    rows = payees.classified_payments(spark, tables).select(
        "payee_name_clean", "address_geocode_key", F.col("amount").try_cast("decimal(38,2)").alias("amount"), "payee_type").collect()
    rows = [r for r in rows if r[0] is not None and r[3] not in payees.INTERMEDIARIES]
    group, sums = {r[0]: r[0] for r in rows}, {}
    for name, _, amount, _ in rows:
        sums[name] = sums.get(name, 0) + (amount or 0)
    changed = True
    while changed:  # names take the first group name seen at their addresses until nothing changes
        first, before = {}, dict(group)
        for name, address, *_ in rows:
            if address is not None:
                first[address] = min(first.get(address, group[name]), group[name])
        for name, address, *_ in rows:
            if address is not None:
                group[name] = min(group[name], first[address])
        changed = group != before
    members = {}
    for name, top in group.items():
        members.setdefault(top, []).append(name)
    want = {(n, g, len(members[g]), float(sums[n]), float(sum(sums[m] for m in members[g]))) for n, g in group.items()}
    got = [tuple(r) for r in payees.recipient_groups(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_names_like_those_of_organisations_score_higher(spark):
    # Names are made up for the test.
    firms = [(f"{n} GRAIN LLC", True) for n in ("OAK", "ELM", "FIR")]
    people = [(f"{n} {i} SMITHSON", False) for n in ("ANNA", "OTTO", "MARY") for i in "ABC"]
    names = spark.createDataFrame([*firms, *people, ("ASH GRAIN", False), ("LLC", False)], "name string, organisation boolean")
    scores = {r.name: r.score for r in organisation_scores(names, "name", "organisation", ("LLC",)).collect()}
    assert len(scores) == len(people) + 2
    assert scores["ASH GRAIN"] > max(scores[n] for n, _ in people)


def test_candidate_order_counts_pairs(spark):
    ranked = spark.createDataFrame([("A", 0.9, 1), ("B", 0.5, 2), ("C", 0.5, 3), ("D", 0.1, 4)],
                                   "payee_name_clean string, organisation_score double, candidate_rank int")
    manual = spark.createDataFrame([("a", "other", "x"), ("c", "other", "x"), ("D", "person", "x")],
                                   "payee_name_upper string, payee_type_manual string, payee_type_detail_manual string")
    # A beats B and D; C beats D and ties with B
    assert tuple(payees.candidate_order(ranked, manual).first()) == (2, 2, 0.875)


def test_drilldown_filters_keep_exactly_their_rows(spark, tables_dir):
    full = [tuple(r) for r in payees.payee_drilldown(spark, tables_dir).collect()]
    name, state = next((r[0], r[1]) for r in full if r[0] and r[1] and r[4] == "matched")
    got = payees.payee_drilldown(spark, tables_dir, payees=[f" {name} "], states=[state], statuses=["matched"])
    want = [r for r in full if (r[0], r[1], r[4]) == (name, state, "matched")]
    assert want and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_loan_lookup_goes_on_and_hands_its_cache_over(spark, tables_dir, scratch):
    first = loan_lookups.loan_lookup_run(spark, tables_dir, scratch)
    again = loan_lookups.loan_lookup_run(spark, tables_dir, scratch)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    reasons = {r.reason for r in first.select("reason").distinct().collect()}
    assert {"cached", "matched", "no_match"} <= reasons
    fresh = loan_lookups.loan_lookup_run(spark, tables_dir, refresh=True)
    assert fresh.filter("reason = 'cached'").count() == 0 and fresh.count() == first.count()
