"""The live-lookup stage with a canned transport: retries, quarantine, preflight, reruns without calls."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from furrow.operators import lookup_calls
from furrow.operators.checks import DataCheckError
from furrow.plans import lookups
from furrow.plans.tables import read_table

SETTINGS = lookups.LookupSettings(batch_size=40, attempts=3, wait_seconds=0.0, max_concurrent=2, preflight_size=5)


def canned_transport(log_dir: str, fail_ids: frozenset[str] = frozenset(), flaky_ids: frozenset[str] = frozenset()):
    """A stand-in for the service, made up for the test: every address matches at made-up coordinates.

    A batch holding an id in ``fail_ids`` always gets a 503; one holding an id in
    ``flaky_ids`` gets a markup body on its first try. Each call leaves a file in
    ``log_dir`` so the test can count calls made in the executors.
    """

    def transport(text: str):
        rows = list(csv.reader(io.StringIO(text)))
        ids = {r[0] for r in rows}
        tries = len([f for f in os.listdir(log_dir) if f.startswith(min(ids) + ".")])
        with open(os.path.join(log_dir, f"{min(ids)}.{tries}"), "w"):
            pass
        if ids & fail_ids:
            return 503, ""
        if ids & flaky_ids and tries == 0:
            return 200, "<html>busy</html>"
        lines = []
        for i, (rid, street, city, state, zip5) in enumerate(rows):
            key = f"{street.upper()}, {city}, {state}, {zip5}"
            quoted = [rid, key, "Match", "Exact", key, f"-93.{i:04d},41.5", "1", "L", "19", "153", "020101", "1"]
            lines.append(",".join('"' + v.replace('"', '""') + '"' for v in quoted))
        return 200, "\n".join(lines)

    return transport


def calls(log_dir: str) -> int:
    return len(os.listdir(log_dir))


def test_modes_that_cannot_combine(spark, tables_dir, scratch):
    with pytest.raises(ValueError):
        lookups.run_lookup_stage(spark, tables_dir, canned_transport(scratch), check_only=True, preflight_only=True)


def test_check_only_plans_without_calls_or_writes(spark, tables_dir, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    out = lookups.run_lookup_stage(spark, tables_dir, canned_transport(log), out_dir=f"{scratch}/run",
                                   check_only=True, settings=SETTINGS)
    assert out["batch_plan"].count() > 1
    assert calls(log) == 0 and not os.path.exists(f"{scratch}/run")


def test_full_run_quarantines_failed_batch_and_rerun_sends_only_what_is_missing(spark, tables_dir, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    pending = lookups.run_lookup_stage(spark, tables_dir, canned_transport(log), check_only=True, settings=SETTINGS)
    assert pending["batch_plan"].count() >= 3
    first = lookups.run_lookup_stage(
        spark, tables_dir, canned_transport(log, fail_ids=frozenset({"ADDR_99999"})), out_dir=f"{scratch}/run1",
        settings=SETTINGS)
    replies = first["replies"]
    assert replies.filter("batch_no = 0").count() == 1  # the preflight
    lookup = first["lookup"]
    assert lookup.count() == lookup.select("address_geocode_key").distinct().count()
    payments = read_table(spark, tables_dir, "farm_payments")
    assert first["enriched"].count() == payments.count()
    assert first["batch_failures"].count() == 0

    # A second run whose service fails one batch, flakes on another: only one batch is quarantined.
    flaky_dir = os.path.join(scratch, "log2")
    os.makedirs(flaky_dir)
    plan = lookups.run_lookup_stage(spark, tables_dir, canned_transport(flaky_dir), refresh=True, check_only=True,
                                    settings=SETTINGS)["batch_plan"]
    ids = {r.batch_no: f"ADDR_{r.first_ordinal}" for r in plan.collect()}
    refresh = lookups.run_lookup_stage(
        spark, tables_dir,
        canned_transport(flaky_dir, fail_ids=frozenset({ids[1]}), flaky_ids=frozenset({ids[2]})),
        out_dir=f"{scratch}/run2", refresh=True, skip_preflight=True, settings=SETTINGS)
    failures = [tuple(r) for r in refresh["batch_failures"].collect()]
    assert failures == [("payments", 1, 3, 503, lookup_calls.FAILED_STATUS)]
    statuses = {r.geocode_status for r in refresh["lookup"].collect()}
    assert lookup_calls.FAILED_STATUS in statuses and "matched" in statuses
    assert refresh["replies"].filter("batch_no = 2").count() == 2

    # Rerun on run 2's lookup: only the quarantined keys are sent again, then nothing is.
    rerun_dir = os.path.join(scratch, "log3")
    os.makedirs(rerun_dir)
    again = lookups.run_lookup_stage(spark, tables_dir, canned_transport(rerun_dir), out_dir=f"{scratch}/run3",
                                     previous_lookup=refresh["lookup"], skip_preflight=True, settings=SETTINGS)
    assert calls(rerun_dir) == 1
    assert again["lookup"].filter(F.col("geocode_status") == lookup_calls.FAILED_STATUS).count() == 0
    final_dir = os.path.join(scratch, "log4")
    os.makedirs(final_dir)
    lookups.run_lookup_stage(spark, tables_dir, canned_transport(final_dir), out_dir=f"{scratch}/run4",
                             previous_lookup=again["lookup"], settings=SETTINGS)
    assert calls(final_dir) == 0


def test_failed_preflight_stops_the_run(spark, tables_dir, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    with pytest.raises(DataCheckError, match="preflight"):
        lookups.run_lookup_stage(spark, tables_dir, canned_transport(log, fail_ids=frozenset({"ADDR_1"})),
                                 out_dir=f"{scratch}/run", refresh=True, settings=SETTINGS)


def test_stopped_run_goes_on_and_sends_no_answered_address_twice(spark, tables_dir, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    service = canned_transport(log)

    def stopping(text: str):
        if len(os.listdir(log)) >= 4:
            os._exit(1)  # the worker dies, which stops the run
        return service(text)

    run = {"out_dir": f"{scratch}/run", "refresh": True, "settings": SETTINGS}
    with pytest.raises(Exception):
        lookups.run_lookup_stage(spark, tables_dir, stopping, **run)
    answered = set(os.listdir(log))
    assert len(answered) >= 4
    done = lookups.run_lookup_stage(spark, tables_dir, service, **run)
    assert all(name.endswith(".0") for name in os.listdir(log))  # no batch was sent a second time
    assert answered < set(os.listdir(log))
    assert done["enriched"].count() == read_table(spark, tables_dir, "farm_payments").count()
