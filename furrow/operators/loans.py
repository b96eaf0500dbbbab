"""Loans with two addresses per row: borrower and lender.

Each role gets its own full-state-name key. The distinct keys of both roles
are looked up once; the answers then join back per role with prefixed
columns. Only the borrower gets a census tract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.states import full_address_key, state_name


@dataclass(frozen=True)
class Role:
    """One address role of a loan row."""

    name: str
    prefix: str
    street: str
    city: str
    state: str
    zip: str
    wants_tract: bool


BORROWER = Role("borrower", "borr_", "borr_street", "borr_city", "borr_state", "borr_zip", True)
LENDER = Role("bank", "bank_", "bank_street", "bank_city", "bank_state", "bank_zip", False)
DEFAULT_ROLES = (BORROWER, LENDER)

MISSING_KEY_REASON = "missing_or_non_contiguous_state_or_zip"


def loan_address_keys(loans: DataFrame, roles: tuple[Role, ...] = DEFAULT_ROLES) -> DataFrame:
    """Add ``<prefix>state_name`` and ``<prefix>address_key`` for every role."""
    cols = {}
    for r in roles:
        cols[f"{r.prefix}state_name"] = state_name(r.state)
        cols[f"{r.prefix}address_key"] = full_address_key(r.street, r.city, r.state, r.zip)
    return loans.withColumns(cols)


def attach_role_answers(keyed: DataFrame, answers: DataFrame, roles: tuple[Role, ...] = DEFAULT_ROLES) -> DataFrame:
    """Per role, coordinates (and for tract roles the tract) from ``answers`` keyed by input address.

    ``answers`` has one row per input address; it is joined once per role. It
    is stored first, so that the joins shuffle both sides and can split a hot
    address (one lender may hold half of the loans).
    """
    out = keyed
    answers = answers.checkpoint()
    for r in roles:
        cols = [F.col("input_address").alias(f"{r.prefix}address_key"),
                F.col("latitude").alias(f"{r.prefix}latitude"), F.col("longitude").alias(f"{r.prefix}longitude")]
        if r.wants_tract:
            cols.append(F.col("census_tract").alias(f"{r.prefix}census_tract"))
        out = out.join(answers.select(*cols), f"{r.prefix}address_key", "left")
    return out


def role_match_summary(enriched: DataFrame) -> DataFrame:
    """One row: loans, loans with both coordinates per role, and the borrower tract check."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("borr_latitude").isNotNull() & F.col("borr_longitude").isNotNull()).alias(
            "borrower_matched_rows"
        ),
        F.count_if(F.col("bank_latitude").isNotNull() & F.col("bank_longitude").isNotNull()).alias(
            "bank_matched_rows"
        ),
        F.coalesce(F.bool_and(F.length("borr_census_tract") == 11), F.lit(True)).alias("tract_length_11_check"),
    )


def unmatched_review(
    enriched: DataFrame,
    any_answers: DataFrame,
    failed: DataFrame,
    roles: tuple[Role, ...] = DEFAULT_ROLES,
) -> DataFrame:
    """Distinct (role, address text, reason) for addresses that could not be placed.

    A role needing a tract is unplaced without both coordinates or a tract;
    other roles without both coordinates. The reason is the missing key, the
    answer's status in lower case, a failed request batch, or no answer line.
    ``any_answers`` holds the latest line per input address whatever its
    status; ``failed`` the addresses none of whose request batches succeeded.
    """
    parts = []
    for r in roles:
        key = F.col(f"{r.prefix}address_key")
        placed = F.col(f"{r.prefix}latitude").isNotNull() & F.col(f"{r.prefix}longitude").isNotNull()
        if r.wants_tract:
            placed = placed & F.col(f"{r.prefix}census_tract").isNotNull()
        raw = F.concat_ws(", ", *[F.coalesce(F.col(c), F.lit("")) for c in (r.street, r.city, r.state, r.zip)])
        parts.append(
            enriched.filter(~placed).select(
                F.lit(r.name).alias("role"),
                key.alias("address_key"),
                F.coalesce(key, raw).alias("address_text"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    distinct = stacked.distinct()
    statuses = any_answers.select(F.col("input_address").alias("address_key"), F.col("match_status"))
    failed = failed.select(F.col("input_address").alias("address_key"), F.lit(True).alias("_failed"))
    joined = distinct.join(statuses, "address_key", "left").join(failed, "address_key", "left")
    reason = (
        F.when(F.col("address_key").isNull(), MISSING_KEY_REASON)
        .when(F.col("match_status").isNotNull(), F.lower("match_status"))
        .when(F.col("_failed"), "batch_request_failed")
        .otherwise("no_response")
    )
    return joined.select("role", "address_text", reason.alias("reason")).distinct()
