"""Guarded writes, stage hand-off, summary bundles and single-file CSV audits."""

from __future__ import annotations

import os

import pytest

from furrow.operators.checks import DataCheckError
from furrow.sources import commits, storage


def small(spark):
    return spark.createDataFrame([(1, None, "a"), (2, 2.5, None)], "id int, x double, s string")


def test_guarded_write_writes_all_or_nothing(spark, scratch):
    outputs = {f"{scratch}/one": small(spark), f"{scratch}/two": small(spark)}
    storage.guarded_write(outputs)
    again = {f"{scratch}/three": small(spark), f"{scratch}/two": small(spark)}
    with pytest.raises(storage.OutputExistsError):
        storage.guarded_write(again)
    assert not os.path.exists(f"{scratch}/three")
    assert spark.read.parquet(f"{scratch}/two").count() == 2


def test_versions_are_replaced_on_request_only(spark, scratch):
    root = f"{scratch}/outputs"
    first = commits.write_version({"a": small(spark)}, root)
    with pytest.raises(storage.OutputExistsError):
        commits.write_version({"a": small(spark)}, root)
    second = commits.write_version({"a": small(spark).limit(1)}, root, overwrite=True)
    assert commits.current_version(spark, root) == second != first
    assert spark.read.parquet(f"{second}/a").count() == 1 and spark.read.parquet(f"{first}/a").count() == 2


def test_stage_handoff_fails_on_missing_input(spark, scratch):
    stored = storage.store_stage(small(spark), f"{scratch}/stage")
    assert stored.count() == 2
    with pytest.raises(DataCheckError, match="enriched"):
        storage.load_stage(spark, f"{scratch}/nothing", "enriched")


def test_bundle_names_every_missing_table(spark, scratch):
    storage.write_bundle({"a": small(spark)}, scratch)
    with pytest.raises(DataCheckError, match="b, c"):
        storage.load_bundle(spark, scratch, ["a", "b", "c"])


def test_audit_csv_single_file_with_null_token(spark, scratch):
    path = storage.audit_csv(small(spark), f"{scratch}/audit.csv", null_token="NA")
    with open(path) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,x,s"
    assert sorted(lines[1:]) == ["1,NA,a", "2,2.5,NA"]
    empty_token = storage.audit_csv(small(spark), f"{scratch}/audit_empty.csv", null_token="")
    with open(empty_token) as fh:
        assert sorted(fh.read().splitlines()[1:]) == ["1,,a", "2,2.5,"]
    with pytest.raises(storage.OutputExistsError):
        storage.audit_csv(small(spark), path)


def test_classification_outputs_refuse_existing_targets(spark, tables_dir, scratch):
    from furrow.plans import outputs

    first = outputs.guarded_classification_outputs(spark, tables_dir, out_dir=f"{scratch}/cls")
    assert {r.table_name for r in first.collect()} == {"classified_payments", "payee_audit", "override_conflicts"}
    paths = {r.table_name: r.path for r in first.collect()}
    with pytest.raises(storage.OutputExistsError):
        outputs.guarded_classification_outputs(spark, tables_dir, out_dir=f"{scratch}/cls")
    with open(paths["payee_audit"]) as fh:
        assert fh.readline().startswith("audit_table,payee_type")
    again = outputs.guarded_classification_outputs(spark, tables_dir, out_dir=f"{scratch}/cls", overwrite=True)
    replaced = {r.table_name: r.path for r in again.collect()}
    assert replaced.keys() == paths.keys() and not set(replaced.values()) & set(paths.values())
    assert commits.current_version(spark, f"{scratch}/cls") in replaced["payee_audit"]
    assert spark.read.parquet(paths["classified_payments"]).count() == spark.read.parquet(replaced["classified_payments"]).count()


def test_summary_bundle_stores_nine_tables(spark, tables_dir, scratch):
    from furrow.plans import outputs

    manifest = outputs.store_summary_bundle(spark, tables_dir, out_dir=f"{scratch}/bundle")
    assert manifest.count() == 9
    tables = outputs.load_summary_bundle(spark, f"{scratch}/bundle")
    meta = tables["metadata"].first()
    assert meta.source_row_total == spark.read.parquet(f"{tables_dir}/farm_payments.parquet").count()
