"""Yearly shares, coverage, exact sums, rankings and reconciliation on small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.operators import checks, summaries

SCHEMA = ("source_row long, payment_date date, accounting_program_description string, payee_type string, "
          "state_abbreviation string, census_tract string, amount double")


def payments(spark):
    d18, d19 = dt.date(2018, 10, 1), dt.date(2019, 3, 1)
    rows = [
        (1, d18, "PROG A", "person", "IA", "19153020101", 0.1),
        (2, d18, "PROG A", "person", "IA", None, 0.2),
        (3, d18, None, None, None, "19153020101", None),
        (4, d18, "PROG B", "farm_ranch", "NE", None, 100.0),
        (5, d19, "PROG A", "person", "IA", None, 5.0),
        (6, d19, "PROG A", "person", "IA", None, -5.0),
        (7, None, "PROG B", "person", "NE", "31001000100", 3.0),
    ]
    return summaries.analysis_fields(spark.createDataFrame(rows, SCHEMA))


def test_amount_shares_exact_and_null_share_for_zero_year(spark):
    out = {(r.payment_year, r.payee_type): r for r in summaries.share_within(payments(spark), "payee_type", "amount").collect()}
    assert out[(2018, "person")].total_amount == 0.3  # 0.1 + 0.2 summed in cents, not as doubles
    assert out[(2018, "missing_payee_type")].total_amount == 0.0
    assert out[(2018, "farm_ranch")].year_total_amount == 100.3
    assert out[(2019, "person")].amount_share is None
    assert out[(None, "person")].amount_share == 1.0


def test_count_shares_sum_to_one_per_year(spark):
    shares = summaries.share_within(payments(spark), "accounting_program_description", "count")
    per_year = {r.payment_year: r.s for r in shares.groupBy("payment_year").agg(F.sum("payment_share").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in per_year.values())
    progs = {r.accounting_program_description for r in shares.collect()}
    assert "Missing program description" in progs


def test_cube_path_equals_row_path(spark):
    df = payments(spark)
    cube = summaries.summary_cube(df)
    for by in ("payee_type", "accounting_program_description"):
        for measure in ("count", "amount"):
            a = summaries.share_within(df, by, measure)
            b = summaries.share_within(cube, by, measure, pre_aggregated=True)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert summaries.state_amounts(df).exceptAll(summaries.state_amounts(cube, pre_aggregated=True)).count() == 0


def test_coverage_audit_keeps_null_year_and_overall(spark):
    out = {r.payment_year: r for r in summaries.coverage_audit(payments(spark)).collect()}
    assert set(out) == {"2018", "2019", None, "Overall"}
    assert (out["Overall"].total_rows, out["Overall"].rows_with_census_tract) == (7, 3)
    assert out[None].share_with_census_tract == 1.0


def test_top_states_ties_by_state(spark):
    totals = spark.createDataFrame(
        [(2018, "IA", 10.0, 1), (2018, "NE", 10.0, 1), (2018, "KS", 5.0, 1), (2018, "Missing", 20.0, 1)],
        "payment_year int, state_abbreviation string, total_amount double, payment_count long",
    )
    got = [(r.rank, r.state_abbreviation) for r in summaries.top_states(totals, k=3).orderBy("rank").collect()]
    assert got == [(1, "Missing"), (2, "IA"), (3, "NE")]


def test_reconcile_passes_and_catches_a_corrupted_summary(spark):
    df = payments(spark)
    tables = summaries.summary_tables(df)
    assert all(r.ok for r in summaries.reconcile_totals(df, tables).collect())
    tables["payee_amounts"] = tables["payee_amounts"].withColumn(
        "total_amount", F.when(F.col("payee_type") == "farm_ranch", F.col("total_amount") + 0.01).otherwise(F.col("total_amount")))
    bad = {r.check: r.ok for r in summaries.reconcile_totals(df, tables).collect()}
    assert bad["payee_amounts"] is False and bad["program_amounts"] is True
    with pytest.raises(checks.DataCheckError):
        checks.assert_ok(summaries.reconcile_totals(df, tables), "reconcile")


def test_null_checks_fail_on_empty_input(spark):
    empty = spark.createDataFrame([], "payee_type string, payment_year int")
    assert checks.null_checks(empty).first().ok is False


def test_frequency_table_and_distinct_gap(spark):
    from furrow.operators import audits

    df = spark.createDataFrame(
        [("IA", "A", "k1"), ("IA", "A", "k2"), ("IA", None, "k3"), ("NE", "B", "k4"), ("NE", "C", None), ("IA", "A", "k1")],
        "state string, county string, address string",
    )
    freq = [tuple(r) for r in audits.frequency_table(df, ["state"]).collect()]
    assert freq == [("IA", 4), ("NE", 2)]
    within = [tuple(r) for r in audits.frequency_table(df, ["county"], F.col("state") == "IA").collect()]
    assert within == [("A", 3), (None, 1)]
    gap = {r.state: (r.n_county, r.n_address, r.diff) for r in audits.distinct_gap(df, "state", "county", "address").collect()}
    assert gap == {"IA": (2, 3, -1)}
