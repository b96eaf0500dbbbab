"""Summary and audit jobs over the classified, enriched payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import audits, classify, summaries
from furrow.plans.tables import scratch_dir
from furrow.plans.payments import (
    FLAG_OUTPUT,
    _flagged,
    categorized_payments,
    classified_payments,
    enriched_payments,
    ingested_payments,
)


def summary_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized payments with payment year, tract flag and filled labels."""
    return summaries.analysis_fields(categorized_payments(spark, tables_dir))


def program_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with payment year and filled program: all that tables by program or state need."""
    return summaries.analysis_fields(ingested_payments(spark, tables_dir))


def payee_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified payments with payment year, without the address lookup."""
    return summaries.analysis_fields(classified_payments(spark, tables_dir))


def program_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment year, each program's payment count and share of the year's payments."""
    return summaries.share_within(program_input(spark, tables_dir), "accounting_program_description", "count")


def program_amount_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment year, each program's dollars and share of the year's dollars."""
    return summaries.share_within(program_input(spark, tables_dir), "accounting_program_description", "amount")


def payee_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment year, each payee type's payment count and share of the year's payments."""
    return summaries.share_within(payee_input(spark, tables_dir), "payee_type", "count")


def payee_type_amount_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of each payment year's dollars went to each type of payee."""
    return summaries.share_within(payee_input(spark, tables_dir), "payee_type", "amount")


def state_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and dollars per payment year and mailing state."""
    return summaries.state_amounts(program_input(spark, tables_dir))


def coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment year and overall, payments with and without a census tract."""
    return summaries.coverage_audit(summary_input(spark, tables_dir))


def tract_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per census tract over all years."""
    return summaries.tract_counts(enriched_payments(spark, tables_dir))


def tract_payment_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars per census tract over all years."""
    return summaries.tract_amounts(enriched_payments(spark, tables_dir))


def summary_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row totals stored with the summary bundle: all payment rows and rows with a tract."""
    return summaries.summary_metadata(enriched_payments(spark, tables_dir))


def top_states_by_year(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` mailing states with the most dollars in each payment year."""
    return summaries.top_states(state_amounts(spark, tables_dir), k)


def payee_type_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payee types ranked by their dollars over all years, for a stable display order."""
    return summaries.payee_order(payee_type_amount_shares(spark, tables_dir))


def descriptive_summary_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The nine named summary tables, all derived from one shared aggregate."""
    return summaries.summary_tables(summary_input(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the summaries against the source rows they came from.

    The categorized payments feed the source totals and both shared
    aggregates, so the columns that these need are checkpointed (written once
    to the shared checkpoint folder) instead of being recomputed for each.
    """
    scratch_dir(spark)
    source = summary_input(spark, tables_dir).select(*summaries.SUMMARY_COLUMNS).checkpoint(eager=True)
    return summaries.reconcile_totals(source, summaries.summary_tables(source))


# Payee audits ------------------------------------------------------------------


def payee_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows per broad payee type."""
    return audits.category_counts(audits.name_level_counts(classified_payments(spark, tables_dir)))


def payee_detail_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows per broad and detailed payee type."""
    return audits.detail_counts(audits.name_level_counts(classified_payments(spark, tables_dir)))


def top_payee_names_by_detail(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent payee names within each detailed payee type."""
    return audits.top_names_by_detail(audits.name_level_counts(classified_payments(spark, tables_dir)), k)


def rule_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per number of keyword families hit, and how many were overridden."""
    return audits.overlap_counts(audits.name_level_counts(classified_payments(spark, tables_dir)))


def payee_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category, detail, top-name and overlap audits stacked into one table."""
    return audits.payee_audit(classified_payments(spark, tables_dir))


def rule_hit_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per keyword family, the rows it hits and its ``k`` most frequent names."""
    scratch_dir(spark)
    return audits.rule_hit_profile(_flagged(spark, tables_dir), FLAG_OUTPUT, k)


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "classify")]
