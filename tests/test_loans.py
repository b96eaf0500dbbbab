"""Loan roles: full-state keys, per-role answers, and every reason of the unmatched review."""

from __future__ import annotations

import datetime as dt

from furrow.operators import enrich, loans

T0 = dt.datetime(2021, 1, 1)
LOAN_SCHEMA = ("loan_id long, borr_street string, borr_city string, borr_state string, borr_zip string, "
               "bank_street string, bank_city string, bank_state string, bank_zip string")
REPLY_SCHEMA = ("reply_id long, request_set string, batch_no int, attempt int, http_status int, "
                "received_at timestamp, body string")


def line(rid, key, status, coords="-93.0,41.0", tract=("19", "153", "020101")):
    if status != "Match":
        return f'"{rid}","{key}","{status}"'
    return f'"{rid}","{key}","Match","Exact","{key}","{coords}","1","L","{tract[0]}","{tract[1]}","{tract[2]}","1"'


def test_roles_and_review_reasons(spark):
    # Addresses and lenders are made up for the test.
    rows = [
        (1, "1 Oak St", "Ames", "ia", "50010-1234", "9 Bank Rd", "Des Moines", "Iowa", "50309"),
        (2, "2 Elm St", "Ames", "Iowa", "50010", "9 Bank Rd", "Des Moines", "IA", "50309"),
        (3, "3 Fir St", "Juneau", "AK", "99801", None, "Des Moines", "IA", "50309"),
        (4, "4 Ash St", "Ames", "IA", "50010", "8 Loan Ave", "Omaha", "NE", "68102"),
    ]
    keyed = loans.loan_address_keys(spark.createDataFrame(rows, LOAN_SCHEMA))
    keys = {r.loan_id: (r.borr_address_key, r.bank_address_key) for r in keyed.collect()}
    assert keys[1] == ("1 Oak St, Ames, Iowa, 50010", "9 Bank Rd, Des Moines, Iowa, 50309")
    assert keys[3] == (None, None)

    body1 = "\n".join([line("L0_1", "1 Oak St, Ames, Iowa, 50010", "Match"),
                       line("L0_2", "2 Elm St, Ames, Iowa, 50010", "No_Match")])
    body3 = line("L0_5", "9 Bank Rd, Des Moines, Iowa, 50309", "Match", coords="-93.6,41.6")
    replies = spark.createDataFrame([
        (1, "loans", 1, 1, 200, T0, body1),
        (2, "loans", 2, 1, 503, T0, ""), (3, "loans", 2, 2, 0, T0, None), (4, "loans", 2, 3, 502, T0, "<html/>"),
        (5, "loans", 3, 1, 200, T0, body3),
    ], REPLY_SCHEMA)
    parsed = enrich.reply_parse(replies)
    matches = enrich.latest_answers(parsed, "loans", statuses=("Match",))
    enriched = loans.attach_role_answers(keyed, matches)
    placed = {r.loan_id: (r.borr_latitude, r.borr_census_tract, r.bank_latitude) for r in enriched.collect()}
    assert placed[1] == (41.0, "19153020101", 41.6)
    assert placed[2] == (None, None, 41.6)

    requests = spark.createDataFrame([
        ("L0_4", "loans", "4 Ash St, Ames, Iowa, 50010", 4), ("L0_2", "loans", "2 Elm St, Ames, Iowa, 50010", 4),
        ("L0_6", "loans", "8 Loan Ave, Omaha, Nebraska, 68102", 5), ("L0_7", "loans", "8 Loan Ave, Omaha, Nebraska, 68102", 4),
        ("L0_8", "payments", "8 Loan Ave, Omaha, Nebraska, 68102", 4),
    ], "request_id string, request_set string, input_address string, last_reply_id long")
    failed = enrich.failed_requests(requests, replies, "loans")
    review = {(r.role, r.address_text): r.reason for r in loans.unmatched_review(
        enriched, enrich.latest_answers(parsed, "loans"), failed).collect()}
    assert review == {
        ("borrower", "2 Elm St, Ames, Iowa, 50010"): "no_match",
        ("borrower", "3 Fir St, Juneau, AK, 99801"): loans.MISSING_KEY_REASON,
        ("bank", ", Des Moines, IA, 50309"): loans.MISSING_KEY_REASON,
        ("borrower", "4 Ash St, Ames, Iowa, 50010"): "batch_request_failed",
        ("bank", "8 Loan Ave, Omaha, Nebraska, 68102"): "no_response",
    }
    summary = loans.role_match_summary(enriched).first()
    assert (summary.total_rows, summary.borrower_matched_rows, summary.bank_matched_rows) == (4, 1, 2)
