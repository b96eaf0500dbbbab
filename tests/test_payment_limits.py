"""Payees above the payment limit, against a plain walk through their payments. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from furrow.operators.ingest import RAW_PAYMENT_COLUMNS
from furrow.sources.commits import read_committed
from furrow.streaming import payment_limits
from furrow.streaming.payment_limits import LimitWatcher, read_crossings, read_reports, watch_limits

SCHEMA = "source_row long, " + ", ".join(f"{c} string" for c in RAW_PAYMENT_COLUMNS)


def payments(seed=1, n=400):
    r = random.Random(seed)
    names = ["Ann Lee", " ann  LEE", "BO", "Cy", None]
    return [
        (i, r.choice(names), r.choice(["2018", "2019", None]), f"{r.randint(1, 3)}/{r.randint(1, 9)}/2019", r.choice(["10.10", "25", "-30", "0.01", "n/a", "90"]))
        for i in range(n)
    ]


def frame(spark, rows):
    names = ["formatted_payee_name", "accounting_program_year", "payment_date", "disbursement_amount"]
    return spark.createDataFrame([(row[0], *[dict(zip(names, row[1:], strict=True)).get(c) for c in RAW_PAYMENT_COLUMNS]) for row in rows], SCHEMA)


def walk(rows, limit):
    """(payee, year) to date and row of the payment that passed the limit, total and count."""
    payees = defaultdict(list)
    for row, name, year, day, amount in rows:
        if None not in (name, year) and amount != "n/a":
            month, d, y = map(int, day.split("/"))
            payees[" ".join(name.upper().split()), year].append((date(y, month, d), row, Decimal(amount)))
    out = {}
    for payee, paid in payees.items():
        total = 0
        for day, row, amount in sorted(paid):
            total += amount
            if total > limit and payee not in out:
                out[payee] = (day, row, float(sum(p[2] for p in paid)), len(paid))
    return out


def result(spark, folder, limit):
    return {tuple(r)[:2]: tuple(r)[2:] for r in read_crossings(spark, folder, limit).collect()}


@pytest.mark.parametrize("limit", [0, 60, 300, 99_999])
def test_result_does_not_depend_on_arrival(spark, scratch, limit):
    rows = payments()
    shuffled = random.Random(2).sample(rows, len(rows))
    watcher = LimitWatcher(scratch, limit, snapshot_batches=2)
    for batch in range(5):
        watcher(frame(spark, shuffled[batch * 80 : batch * 80 + 80]), batch)
        watcher(frame(spark, shuffled[batch * 80 : batch * 80 + 80]), batch)  # sent again
    assert result(spark, scratch, limit) == walk(rows, limit)


def test_stream_reports_and_goes_on_after_a_stop(spark, scratch):
    rows, limit = payments(3, 200), 100

    def run(part):
        frame(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        watch_limits(stream, f"{scratch}/out", limit).awaitTermination()
        return result(spark, f"{scratch}/out", limit)

    assert run(rows[100:]) == walk(rows[100:], limit)
    assert run(rows[:100]) == walk(rows, limit)
    reports = read_reports(spark, f"{scratch}/out")
    assert {r.batch_id for r in reports.collect()} == {0, 1}
    assert {tuple(r) for r in reports.select(*payment_limits.PAYEE).collect()} <= walk(rows, limit).keys() | walk(rows[100:], limit).keys()


def test_nothing_arrived(spark, scratch):
    assert result(spark, scratch, 1) == {} and read_reports(spark, scratch) is None
    LimitWatcher(scratch)(frame(spark, []), 0)
    assert result(spark, scratch, 1) == {}


def test_a_batch_in_one_file_is_read_by_all_cores(spark, scratch):
    LimitWatcher(scratch)(frame(spark, payments()).coalesce(1), 0)
    stored = read_committed(spark, f"{scratch}/payments")
    assert len(stored.inputFiles()) == spark.sparkContext.defaultParallelism > 1
