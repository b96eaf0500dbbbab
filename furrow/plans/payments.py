"""Payment jobs: ingest, enrichment, classification and their audits.

Each public function takes a Spark session and the folder of input tables
and returns a DataFrame. They build lazy plans; nothing is collected on the
driver except bounded statistics (quantile bounds for dense ids, and row
counts of small tables before broadcasting them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import clean_text
from furrow.operators import audits, checks, classify, enrich, ingest
from furrow.plans.tables import read_table


# Stage inputs -------------------------------------------------------------------


def ingested_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment rows with address parts and key (no row ids)."""
    return ingest.ingest_payments(read_table(spark, tables_dir, "farm_payments"))


def cached_lookup(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The earlier run's answers, one row per address key (latest cached row wins)."""
    return enrich.lookup_cache(read_table(spark, tables_dir, "geocode_cache"), refresh=refresh)


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer line of the usable stored lookup replies."""
    return enrich.reply_parse(read_table(spark, tables_dir, "geocoder_replies"))


def reply_lookup(spark: SparkSession, tables_dir: str, request_set: str = "payments") -> DataFrame:
    """Latest answer per input address of one request set, as lookup rows."""
    return enrich.answers_as_lookup(enrich.latest_answers(parsed_replies(spark, tables_dir), request_set))


def resolved_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per address key: cache first, then stored replies."""
    return enrich.resolve_lookup(cached_lookup(spark, tables_dir), reply_lookup(spark, tables_dir))


def enriched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the lookup outcome of their address: cache first, then stored replies."""
    return enrich.attach_lookup(ingested_payments(spark, tables_dir), resolved_lookup(spark, tables_dir))


def classified_payments(spark: SparkSession, tables_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Payments with payee labels from the keyword rules and the override table."""
    base = base if base is not None else ingested_payments(spark, tables_dir)
    overrides = read_table(spark, tables_dir, "payee_overrides")
    return classify.classify_payees(base, overrides)


def categorized_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested, enriched and classified payments: the input of the summaries."""
    return classified_payments(spark, tables_dir, enriched_payments(spark, tables_dir))


# Ingest ------------------------------------------------------------------------


def payment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned payment rows numbered in workbook order, with address parts and geocode key."""
    rows = ingest.with_row_ids(ingested_payments(spark, tables_dir))
    return rows.select(
        "source_row", "row_id", "source_sheet_name", "formatted_payee_name", "state_abbreviation", "amount",
        "payment_date", "accounting_program_description", "accounting_program_year", *ingest.ADDRESS_COLUMNS,
    )


def ingest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all payment rows, rows with an address key and exact distinct keys."""
    return ingest.ingest_profile(ingested_payments(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet and raw column: rows, values missing after cleaning and typing, and the sheet's date range."""
    return ingest.column_profile(ingested_payments(spark, tables_dir))


# Addresses and lookups ------------------------------------------------------------


def unique_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct geocode-ready addresses numbered by first appearance, spelled as their first row, with row counts."""
    return enrich.unique_addresses(ingested_payments(spark, tables_dir))


def pending_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ready addresses that the cache does not answer yet (numbers assigned before removal)."""
    addresses = unique_addresses(spark, tables_dir).drop("n_rows")
    pending = enrich.pending_addresses(addresses, cached_lookup(spark, tables_dir))
    return pending.select("address_id", "address_ordinal", enrich.KEY, *enrich.REQUEST_COLUMNS[1:])


def batch_plan(spark: SparkSession, tables_dir: str, size: int = 10_000) -> DataFrame:
    """Lookup batches of at most ``size`` pending addresses in first-appearance order: size and ordinal range."""
    return enrich.batch_plan(enrich.batch_assign(pending_addresses(spark, tables_dir), size))


def request_lines(spark: SparkSession, tables_dir: str, size: int = 10_000) -> DataFrame:
    """The fully quoted CSV request line of each pending address, with its batch number."""
    return enrich.request_lines(enrich.batch_assign(pending_addresses(spark, tables_dir), size))


def preflight_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` pending addresses beside their lookup outcomes, a smoke check before a full run."""
    report = enrich.preflight_report(pending_addresses(spark, tables_dir), reply_lookup(spark, tables_dir), n)
    return report.drop("address_ordinal")


def batch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request batches none of whose attempts got a usable reply, with attempts and last status."""
    return enrich.batch_failures(read_table(spark, tables_dir, "geocoder_replies"))


def lookup_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier run's answers, one row per address key (latest cached row wins)."""
    return cached_lookup(spark, tables_dir)


def reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lookup replies parsed into one row per answered address: status, coordinates, tract."""
    return parsed_replies(spark, tables_dir).drop("received_at", "line_no")


def lookup_table(spark: SparkSession, tables_dir: str, ingested: DataFrame | None = None) -> DataFrame:
    """Cached answers plus an answer for every pending key: the next run's cache.

    ``ingested`` may hold the payments with their keys if they are stored already.
    """
    cache = cached_lookup(spark, tables_dir)
    ingested = ingested if ingested is not None else ingested_payments(spark, tables_dir)
    ready_keys = ingested.select(enrich.KEY).filter(F.col(enrich.KEY).isNotNull())
    pending = enrich.pending_addresses(ready_keys.distinct(), cache)
    return enrich.lookup_table(cache, pending, reply_lookup(spark, tables_dir))


def geocode_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with its address's lookup outcome: cache first, stored replies next, else no match."""
    return enriched_payments(spark, tables_dir).select(
        "source_row", enrich.KEY, "geocode_status", *enrich.PAYLOAD_COLUMNS, "is_po_box"
    )


def geocode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit of the enrichment: rows and addresses by status, tract length check, PO Box counts."""
    return enrich.geocode_audit(enriched_payments(spark, tables_dir), lookup_table(spark, tables_dir))


def tract_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every census tract code of the enriched payments has eleven characters."""
    return checks.code_length_check(enriched_payments(spark, tables_dir), "census_tract", 11)


def address_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per matched address and per payee name, and per program over all rows."""
    enriched = enriched_payments(spark, tables_dir)
    matched = enriched.filter(F.col("geocode_status") == "matched")
    parts = [
        matched.groupBy(F.lit("address").alias("dimension"), F.col(enrich.KEY).alias("value")).count(),
        matched.groupBy(F.lit("payee").alias("dimension"), F.col("formatted_payee_name").alias("value")).count(),
        enriched.groupBy(F.lit("program").alias("dimension"),
                         F.col("accounting_program_description").alias("value")).count(),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("dimension", "value", F.col("count").alias("n_rows"))


def payee_distinct_gap(spark: SparkSession, tables_dir: str, payee: str | None = None) -> DataFrame:
    """States where one payee has fewer distinct counties than distinct addresses.

    Without ``payee``, the most frequent clean payee name is used (ties by
    name); it is found by an aggregate plus a bounded top-1, not on the driver.
    """
    enriched = enriched_payments(spark, tables_dir)
    if payee is None:
        top = (
            enriched.filter(F.col("formatted_payee_name").isNotNull())
            .groupBy("formatted_payee_name").count()
            .orderBy(F.col("count").desc(), F.col("formatted_payee_name")).limit(1)
            .select(F.col("formatted_payee_name").alias("_payee"))
        )
        rows = enriched.join(F.broadcast(top), enriched["formatted_payee_name"] == top["_payee"], "left_semi")
    else:
        rows = enriched.filter(F.col("formatted_payee_name") == clean_text(F.lit(payee)))
    keyed = rows.select("state_fsa_name", F.col("county_fsa_name").alias("county"), F.col(enrich.KEY).alias("address"))
    return audits.distinct_gap(keyed, "state_fsa_name", "county", "address")


# Classification ------------------------------------------------------------------


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.rule_flags(ingested_payments(spark, tables_dir))


FLAG_OUTPUT = [
    "government", "bank", "credit", "finance", "trust", "farm", "suffix", "organization", "compact", "missing_name",
]


def payee_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every payment, the keyword families its payee name hits before precedence, and their overlap."""
    flags = _flagged(spark, tables_dir)
    names = {f: ("flag_missing_name" if f == "missing_name" else classify.flag_col(f)) for f in FLAG_OUTPUT}
    return flags.select(
        "source_row",
        *[F.col(src).alias(f"flag_{f}") for f, src in names.items()],
        F.col("rule_overlap_count").cast("int").alias("rule_overlap_count"),
    )


def payee_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed and broad payee type of every payment from the ordered rules and manual overrides."""
    return classified_payments(spark, tables_dir).select(
        "source_row", "payee_name_clean", "payee_type_detail", "payee_type"
    )


def substring_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-draft payee category from keywords matched anywhere in the name."""
    return classify.classify_substring(read_table(spark, tables_dir, "farm_payments")).select(
        "source_row", "payee_category_draft"
    )


def override_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override names that repeat, and whether their labels disagree."""
    return classify.override_conflicts(read_table(spark, tables_dir, "payee_overrides"))


def payee_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guard on the classified payments: no null payee type, and some dated row."""
    rows = classified_payments(spark, tables_dir).withColumn("payment_year", F.year("payment_date"))
    return checks.null_checks(rows)


def row_preservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage, whether each input payment row comes out exactly once."""
    raw = read_table(spark, tables_dir, "farm_payments").select("source_row")
    ingested = ingested_payments(spark, tables_dir)
    enriched = enriched_payments(spark, tables_dir)
    stages = {
        "ingest": ingested,
        "enrich": enriched,
        "classify": classified_payments(spark, tables_dir, enriched),
    }
    return checks.row_preservation(raw, stages)
