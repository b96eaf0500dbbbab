"""Jobs that use the payments more than once store what they need, so that every cell is read and cleaned once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furrow.operators import classify
from furrow.operators.identities import sharing_signatures
from furrow.operators.summaries import SUMMARY_COLUMNS
from furrow.plans import outputs, payments


def test_the_summary_bundle_stores_only_what_summaries_need(spark, tables_dir, scratch):
    outputs.store_summary_bundle(spark, tables_dir, out_dir=f"{scratch}/bundle")
    assert spark.read.parquet(f"{scratch}/bundle/_work/categorized").columns == list(SUMMARY_COLUMNS)


def test_each_family_is_searched_only_in_names_with_a_keyword(spark):
    names = ["ANN LEE", "LEE FARMS LLC", "FIRST BANK", "ABCD", "FARMSTEAD", None]
    flagged = classify.rule_flags(spark.createDataFrame([(n,) for n in names], "formatted_payee_name string"))
    for family, pattern in classify.FAMILY_PATTERNS.items():
        expected = F.coalesce("payee_name_clean", F.lit("")).rlike(pattern)
        assert flagged.where(F.col(classify.flag_col(family)) != expected).count() == 0
    assert "_has_keyword" not in flagged.columns


def test_pairs_are_found_by_number(spark):
    rows = [(1, "ANN LEE", "1 OAK ST, TOWN, WI, 50000"), (2, "ANNE LEE", "1 OAK ST, TOWN, WI, 50000"), (3, "BO RAY", "9 ELM ST, TOWN, WI, 50001")]
    pairs = sharing_signatures(spark.createDataFrame(rows, "id long, name string, address string"))
    assert [(r.id_a, r.name_a, r.id_b, r.name_b) for r in pairs.collect()] == [(1, "ANN LEE", 2, "ANNE LEE")]
