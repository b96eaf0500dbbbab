"""Misspelled addresses, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from furrow.operators.enrich import KEY
from furrow.operators.spellings import nearest_spellings


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def house(key: str) -> str:
    return re.sub("[^0-9]", "", key.split(",")[0])


def test_nearest_spellings_equal_a_search_over_all_pairs(spark):
    r = random.Random(5)
    located = {"", "7", "AB", "ÉLAN, X"} | {
        f"{r.choice(['1', '12', 'PO BOX 1', ''])} {''.join(r.choices('AB', k=r.randint(1, 6)))} ST, {r.choice(['AX', 'AXE'])}, {r.randint(1, 3)}"
        for _ in range(150)
    }
    mistyped = {"A", "ELAN, X", "9 NOWHERE"}
    for key in sorted(located):
        letters = list(key)
        for _ in range(r.randint(1, 3)):
            at = r.randrange(len(letters) + 1)
            letters[at : at + r.randint(0, 1)] = r.choice(["", "A", "B", "1", ","])
        mistyped.add("".join(letters))
    want = {}
    for key in mistyped:
        near = sorted((edits(key, k), k) for k in located if k and key and house(k) == house(key))
        near = [n for n in near if n[0] <= 2]
        if near:
            want[key] = (near[0][1], near[0][0], sum(n[0] == near[0][0] for n in near))
    tables = [spark.createDataFrame([(k, 1) for k in [*keys, *sorted(keys)[:5], None]], f"{KEY} string, sign int") for keys in (mistyped, located)]
    rows = nearest_spellings(*tables).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 50


def test_no_addresses(spark):
    none = spark.createDataFrame([], f"{KEY} string")
    assert nearest_spellings(none, none).count() == 0
