"""Quantiles from merged distributions against the sorted amounts of every group."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from furrow.functions.text import pad_code
from furrow.plans import distributions
from furrow.plans.payments import ingested_payments


def within_a_point(amounts, value, rank):
    n = len(amounts)
    return bisect_left(amounts, value) <= (rank + 0.01) * n + 1e-9 and bisect_right(amounts, value) >= (rank - 0.01) * n - 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_of_every_level(spark, data_dir, folder):
    tables = str(data_dir / folder)
    rows = ingested_payments(spark, tables).select(
        pad_code("state_fsa_code", 2), pad_code("county_fsa_code", 3), "accounting_program_description", "amount").collect()
    groups = defaultdict(list)
    for state, county, program, amount in rows:
        if amount is not None:
            for key in (("county_program", state, county, program), ("county", state, county, None), ("state", state, None, None),
                        ("program", None, None, program), ("all", None, None, None)):
                groups[key].append(amount)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in distributions.payment_size_distribution(spark, tables).collect()}
    assert found.keys() == groups.keys()
    for key, (count, *values) in found.items():
        amounts = sorted(groups[key])
        assert count == len(amounts) and values == sorted(values) and set(values) <= set(amounts)
        assert all(within_a_point(amounts, v, rank) for v, rank in zip(values, distributions.QUANTILES.values(), strict=True))


def test_merged_sketches_stay_exact_enough(spark):
    rows = spark.range(400_000).selectExpr("id % 200 AS part", "CAST(id * id % 1000003 AS double) AS amount")
    merged = distributions.merge_distributions(distributions.size_distributions(rows, ["part"]), [])
    amounts = sorted(i * i % 1000003 for i in range(400_000))
    row = distributions.quantile_columns(merged).first()
    assert all(within_a_point(amounts, row[name], rank) for name, rank in distributions.QUANTILES.items())


def test_no_amounts(spark):
    none = spark.createDataFrame([("x", None)], "part string, amount double")
    assert distributions.merge_distributions(distributions.size_distributions(none, ["part"]), []).count() == 0
