"""Changes between two editions and the totals they lead to, against a plain count. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from furrow.operators import editions
from furrow.operators.checks import DataCheckError
from furrow.operators.ingest import RAW_PAYMENT_COLUMNS
from furrow.plans.editions import take_in_edition

SCHEMA = ", ".join(f"{c} string" for c in RAW_PAYMENT_COLUMNS)


def edition(spark, rows):
    cells = [{"state_abbreviation": s, "payment_date": d, "disbursement_amount": a, "formatted_payee_name": n} for s, d, a, n in rows]
    return spark.createDataFrame([tuple(c.get(name) for name in RAW_PAYMENT_COLUMNS) for c in cells], SCHEMA)


def test_totals_follow_the_changed_rows(spark, scratch):
    r = random.Random(3)
    pick = lambda: (r.choice(["IA", "TX", None]), r.choice(["1/2/2018", "1/2/2019", None]), r.choice(["1.10", "-2", "n/a", "30"]), r.choice("AB"))
    old = [pick() for _ in range(200)] + [("NE", "1/2/2018", "5", "gone")] * 3
    new = old[20:180] + [(s, d, a, f" {n}  ") for s, d, a, n in old[:10]] + [pick() for _ in range(30)] + [("WA", "1/2/2020", "7.25", "new")]
    removed, added = (Counter({k: n for k, n in x.items()}) for x in self_difference(old, new))
    rows = take_in_edition(edition(spark, old), edition(spark, new), scratch).collect()
    groups = {key(x) for x in old + new}
    assert {(x.payment_year, x.state_abbreviation) for x in rows} == groups and len(rows) == len(groups)
    for x in rows:
        at = x.payment_year, x.state_abbreviation
        assert (x.rows_removed, x.rows_added) == (sum(n for k, n in removed.items() if key(k) == at), sum(n for k, n in added.items() if key(k) == at))
        assert (x.old_amount, x.new_amount) == (dollars(old, at), dollars(new, at)) and x.new_count == sum(key(k) == at for k in new)
    changes = spark.read.parquet(f"{scratch}/changed_rows")
    assert changes.where("copies < 0").groupBy().sum("copies").first()[0] == -sum(removed.values())
    again = take_in_edition(edition(spark, new), edition(spark, old), f"{scratch}/back", totals_path=f"{scratch}/state_totals").collect()
    assert {(x.payment_year, x.state_abbreviation): x.new_amount for x in again} == {at: dollars(old, at) for at in groups}


def self_difference(old, new):
    clean = lambda rows: Counter((s, d, a, n.strip()) for s, d, a, n in rows)
    return clean(old) - clean(new), clean(new) - clean(old)


def key(row):
    return (int(row[1][-4:]) if row[1] else None), row[0] or "Missing"


def dollars(rows, at):
    return float(sum(Decimal(x[2]) for x in rows if key(x) == at and x[2] != "n/a"))


def test_stored_totals_of_another_edition_are_refused(spark, scratch):
    one, two = (edition(spark, [("IA", "1/2/2018", amount, "A")]) for amount in ("1", "2"))
    take_in_edition(one, one, scratch)
    with pytest.raises(DataCheckError, match="updated state totals"):
        take_in_edition(two, two, f"{scratch}/again", totals_path=f"{scratch}/state_totals")


def test_the_comparison_of_editions_is_compiled(spark):
    rows = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in RAW_PAYMENT_COLUMNS])
    spark.conf.set("spark.sql.adaptive.enabled", False)  # an adaptive plan has no code before it runs
    try:
        stages = editions.changed_rows(rows, rows)._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000  # bytes of a method beyond which the JVM only interprets it
