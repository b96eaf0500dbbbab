"""Payee rules, overrides and the substring classifier on made-up names."""

from __future__ import annotations

from furrow.operators import classify

# All payee names below are made up for the test.
CASES = [
    (None, "missing_payee_name", "other"),
    ("   ", "missing_payee_name", "other"),
    ("usda farm service agency", "government_fsa_usda", "government"),
    ("FIRST STATE BANK", "financial_bank", "financial_institution"),
    ("MIDWEST BANK NATIONAL ASSOCIATION", "financial_bank", "financial_institution"),
    ("PRAIRIE FARM CREDIT ACA", "financial_credit", "financial_institution"),
    ("VALLEY FINANCE CO", "financial_finance_company", "financial_institution"),
    ("JANE DOE REVOCABLE TRUST", "person_trust", "person_trust"),
    ("SUNNY ACRES FARMS LLC", "farm_ranch_entity", "farm_ranch"),
    ("HILLTOP DAIRY", "farm_ranch_keyword", "farm_ranch"),
    ("ACME HOLDINGS INC", "other_business_entity", "other"),
    ("GRACE BAPTIST CHURCH", "other_organization", "other"),
    ("CITY OF SPRINGDALE", "other_organization", "other"),
    ("AB&C-D", "other_compact_org_name", "other"),
    ("JOHN Q PUBLIC", "residual_person", "person"),
    ("BANKSTON FARMSTEAD", "residual_person", "person"),
    ("TRUSTY NEIGHBOR", "residual_person", "person"),
]


def test_ordered_rules(spark):
    df = spark.createDataFrame([(i, n) for i, (n, _, _) in enumerate(CASES)], "id int, formatted_payee_name string")
    got = {r.id: (r.payee_type_detail, r.payee_type) for r in classify.classify_payees(df).collect()}
    assert got == {i: (d, t) for i, (_, d, t) in enumerate(CASES)}


def test_flags_never_null_and_overlap_counts_financial_once(spark):
    rows = [(1, "FARM CREDIT BANK FINANCE TRUST"), (2, None), (3, "SMITH FARMS LLC")]
    df = spark.createDataFrame(rows, "id int, formatted_payee_name string")
    flagged = classify.rule_flags(df)
    out = {r.id: r for r in flagged.collect()}
    assert out[1].rule_overlap_count == 3  # financial (once), trust, farm word
    assert out[2].rule_overlap_count == 0 and out[2].flag_missing_name
    assert out[3].rule_overlap_count == 2
    flag_cols = [c for c in flagged.columns if c.startswith("flag_")]
    assert all(getattr(r, c) is not None for r in out.values() for c in flag_cols)


def test_overrides_apply_clean_names_and_skip_conflicts(spark):
    payments = spark.createDataFrame(
        [(1, "Oakridge Grain"), (2, "ELMWOOD AND SONS"), (3, "PINE HOLLOW ACRES"), (4, "NOBODY SPECIAL")],
        "id int, formatted_payee_name string",
    )
    overrides = spark.createDataFrame(
        [
            (" oakridge  grain ", "farm_ranch", "manual_override_farm_ranch"),
            ("OAKRIDGE GRAIN", "farm_ranch", "manual_override_farm_ranch"),
            ("ELMWOOD AND SONS", "other", "manual_override_other"),
            ("ELMWOOD AND SONS", "farm_ranch", "manual_override_farm_ranch"),
            ("PINE HOLLOW ACRES", "person_trust", "manual_override_person_trust"),
        ],
        "payee_name_upper string, payee_type_manual string, payee_type_detail_manual string",
    )
    out = {r.id: r for r in classify.classify_payees(payments, overrides).collect()}
    assert (out[1].payee_type, out[1].flag_manual_override) == ("farm_ranch", True)
    assert (out[2].payee_type_detail, out[2].flag_manual_override) == ("residual_person", False)
    assert out[3].payee_type_detail == "manual_override_person_trust"
    assert not out[4].flag_manual_override
    conflicts = {r.payee_name_upper: r for r in classify.override_conflicts(overrides).collect()}
    assert set(conflicts) == {"OAKRIDGE GRAIN", "ELMWOOD AND SONS"}
    assert conflicts["ELMWOOD AND SONS"].conflicting and not conflicts["OAKRIDGE GRAIN"].conflicting


def test_substring_classifier_matches_inside_words(spark):
    rows = [(1, "BANKSTON FSAB"), (2, "CREDIT UNIONTOWN"), (3, "DAIRYLAND"), (4, "JOHN DOE"), (5, None)]
    df = spark.createDataFrame(rows, "id int, formatted_payee_name string")
    got = {r.id: r.payee_category_draft for r in classify.classify_substring(df).collect()}
    assert got == {1: "government", 2: "bank_fi", 3: "farm_holding_company", 4: "other", 5: "other"}
