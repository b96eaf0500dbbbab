"""Payees behind several spellings. All names and addresses are made up for the test."""

from __future__ import annotations

import random

from furrow.operators import identities
from furrow.operators.identities import link_payees


def word(r: random.Random) -> str:
    return "".join(r.choices("BDFGKLMNPRST", k=1) + r.choices("AEIOU", k=1) + r.choices("LMNRST", k=1) + r.choices("AEIOU", k=1) + r.choices("NRST", k=1))


def people(n: int) -> list[tuple[str, str]]:
    r = random.Random(4)
    return [(f"{word(r)} {word(r)} {word(r)}", f"{r.randint(100, 999)} {word(r)} ST, {word(r)}, IA, {r.randint(50000, 50099)}") for _ in range(n)]


def groups(spark, rows):
    linked = link_payees(spark.createDataFrame(rows, "payee_name string, address_text string"))
    return {(r.payee_name, r.address_text): r.payee_id for r in linked.collect()}


def test_other_spellings_are_one_payee_and_relatives_are_not(spark):
    rows = people(150)
    spelled = []
    for i, (name, address) in enumerate(rows):
        first, middle, last = name.split()
        other = [f"{first[:2]}{first[3:]} {middle} {last}", f"{last} {first} {middle}", f"{first[0]} {middle[0]} {last}"][i % 3]
        spelled.append((other, address[1:]))
    relatives = [(f"{name.split()[0][0]}ILBO {name.split(' ', 1)[1]}", address) for name, address in rows[:40]]
    found = groups(spark, [*rows, *rows[:3], *spelled, *relatives, (None, "1 X ST, Y, IA, 50000"), ("NO ADDRESS", None)])
    assert len(found) == len({*rows, *spelled, *relatives})
    assert sum(found[a] == found[b] for a, b in zip(rows, spelled, strict=True)) >= 0.97 * len(rows)
    assert len({found[r] for r in rows}) == len(rows)
    assert not any(found[a] == found[b] for a, b in zip(rows, relatives, strict=False))


def test_one_spelling_each_and_no_records(spark):
    rows = people(5)
    assert len(set(groups(spark, rows).values())) == 5
    assert groups(spark, []) == {}


def test_probabilities_follow_the_counts():
    compared = {("one character", "same"): 500, ("other", "same"): 300, ("same", "other"): 40}
    strangers = {("other", "other"): 10_000, ("other", "same"): 50, ("same", "other"): 1}
    p = identities.match_probabilities(compared, strangers)
    assert p["one character", "same"] > 0.99 and p["other", "same"] < 0.1
