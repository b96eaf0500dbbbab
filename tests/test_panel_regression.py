"""Treatment effects, against least squares with a column for every tract and year."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from furrow.operators.panel_regression import treatment_estimates
from furrow.plans import tracts


def plain_fit(rows, outcome):
    """(estimate, standard error) of rows (unit, period, treated, outcomes...) by one wide regression."""
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.array([[r[0] == u for u in units] + [r[1] == p for p in periods] for r in rows], float)
    y, t = (np.array([r[i] for r in rows], float) for i in (outcome, 2))
    d = t - effects @ np.linalg.lstsq(effects, t, rcond=None)[0]
    if d @ d < 1e-9:
        return None, None
    full = np.column_stack([effects, t])
    fit = np.linalg.lstsq(full, y, rcond=None)[0]
    e = y - full @ fit
    s = [sum(d[i] * e[i] for i, r in enumerate(rows) if r[0] == u) for u in units]
    return fit[-1], math.sqrt(len(units) / (len(units) - 1) * sum(x * x for x in s)) / (d @ d)


def same(got, want):
    return got == want if want is None else math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("level", [0, 1e7])
def test_estimates_of_a_panel_with_gaps(spark, level):
    r = random.Random(1)
    rows = []
    for unit in range(40):
        start = r.randint(0, 6)
        for year in range(5):
            if r.random() < 0.8:
                treated = year >= start
                rows.append((f"u{unit}", 2000 + year, treated, 3.0 * treated + unit + year**2 + r.gauss(0, 1) + level * (unit == 3), r.random()))
    panel = spark.createDataFrame(rows, "unit string, year int, treated boolean, y double, z double")
    found = treatment_estimates(panel, ["y", "z"], "treated", "unit", "year").collect()
    for row, column in zip(found, (3, 4), strict=True):
        estimate, error = plain_fit(rows, column)
        assert same(row.estimate, estimate) and same(row.std_error, error)
        assert (row.observations, row.units) == (len(rows), len({x[0] for x in rows}))


@pytest.mark.parametrize("treated", [lambda u, y: False, lambda u, y: u == "a", lambda u, y: y == 1])
def test_treatment_that_the_effects_explain(spark, treated):
    rows = [(u, y, treated(u, y), 1.5) for u in "abc" for y in (1, 2)]
    row = treatment_estimates(spark.createDataFrame(rows, "u string, y int, t boolean, v double"), ["v"], "t", "u", "y").first()
    assert tuple(row) == ("v", None, None, 6, 3)


def test_empty_panel(spark):
    none = spark.createDataFrame([], "u string, y int, t boolean, v double")
    assert [tuple(x) for x in treatment_estimates(none, ["v"], "t", "u", "y").collect()] == [("v", None, None, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_of_the_tract_panel(spark, data_dir, folder):
    tables = str(data_dir / folder)
    outcomes = ["payment_count", "payee_count", "total_amount"]
    rows = [tuple(x) for x in tracts.tract_year_panel(spark, tables).select("census_tract", "panel_year", "treated", *outcomes).collect()]
    found = {x.outcome: x for x in tracts.treatment_effects(spark, tables).collect()}
    for i, name in enumerate(outcomes, 3):
        estimate, error = plain_fit(rows, i)
        assert same(found[name].estimate, estimate) and same(found[name].std_error, error)
        assert found[name].observations == len(rows)
