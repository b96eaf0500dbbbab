"""Physical plans: filters and columns reach the scan, Python stays out of the payment jobs."""

from __future__ import annotations

import pytest

from furrow.plans import payments, summaries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    payments.payment_ingest, payments.geocode_enrich, payments.payee_classification,
    summaries.payee_type_amount_shares, summaries.coverage_audit,
])
def test_no_python_evaluation_in_payment_jobs(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(summaries.tract_payment_counts(spark, tables_dir))
    scan = [line for line in text.splitlines() if "farm_payments" in line and "ReadSchema" in line]
    assert scan and "formatted_payee_name" not in scan[0] and "disbursement_amount" not in scan[0]
