"""Properties on generated input: cleaning matches a plain model, shares sum to one, rows are preserved."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions import clean_text, parse_amount, zip5
from furrow.operators import enrich, summaries

# Characters that exercise the rules: letters, digits, signs, and ASCII and Unicode spaces.
ALPHABET = "aZ\u00e909.,$-+ \t\n\u00a0\u2003\u3000"
SPACES = "[ \t\n\u00a0\u2003\u3000]+"

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_clean(s):
    if s is None:
        return None
    out = re.sub(SPACES, " ", s).strip(" ")
    return out or None


def model_amount(s):
    t = model_clean(s)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def model_zip5(s):
    t = model_clean(s)
    m = re.search(r"[0-9]{5}", t or "")
    return m.group(0) if m else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=40)


@SLOW
@given(texts)
def test_cleaning_and_parsing_match_models(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", clean_text("v").alias("c"), parse_amount("v").alias("a"), zip5("v").alias("z")).collect()
    got = {r.i: (r.c, r.a, r.z) for r in rows}
    assert got == {i: (model_clean(v), model_amount(v), model_zip5(v)) for i, v in enumerate(values)}
    again = df.select("i", clean_text(clean_text("v")).alias("c")).collect()
    assert {r.i: r.c for r in again} == {i: c for i, (c, _, _) in got.items()}


rows_strategy = st.lists(
    st.tuples(st.sampled_from([2018, 2019, None]), st.sampled_from(["person", "farm_ranch", None]),
              st.one_of(st.none(), st.integers(-10_000, 10_000).map(lambda c: c / 100))),
    min_size=1, max_size=60,
)


@SLOW
@given(rows_strategy, st.integers(1, 7))
def test_count_shares_sum_to_one_under_any_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, "payment_year int, payee_type string, amount double").repartition(partitions)
    df = df.withColumn("payment_date", F.make_date("payment_year", F.lit(6), F.lit(1)))
    shares = summaries.share_within(summaries.analysis_fields(df), "payee_type", "count")
    totals = shares.groupBy("payment_year").agg(F.sum("payment_share").alias("s"), F.sum("payment_count").alias("n"))
    assert sum(r.n for r in totals.collect()) == len(rows)
    assert all(abs(r.s - 1) < 1e-12 for r in totals.collect())


@SLOW
@given(st.lists(st.one_of(st.none(), st.sampled_from(["K1", "K2", "K3", "K4"])), min_size=1, max_size=50),
       st.integers(1, 5))
def test_lookup_join_keeps_one_row_per_payment(spark, keys, partitions):
    payments = spark.createDataFrame([(i, k, None) for i, k in enumerate(keys)],
                                     "source_row long, address_geocode_key string, address_street string")
    lookup = spark.createDataFrame(
        [("K1", "matched", "Exact", "K1", 41.0, -93.0, "19153020101"), ("K2", "no_match", None, None, None, None, None)],
        "address_geocode_key string, geocode_status string, geocode_match_type string, census_matched_address string, "
        "address_latitude double, address_longitude double, census_tract string")
    out = enrich.attach_lookup(payments.repartition(partitions), lookup).collect()
    assert sorted(r.source_row for r in out) == list(range(len(keys)))
    expected = {None: "invalid_address", "K1": "matched", "K2": "no_match", "K3": "no_match", "K4": "no_match"}
    assert all(r.geocode_status == expected[keys[r.source_row]] for r in out)
