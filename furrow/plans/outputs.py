"""Jobs that store stage outputs: the summary bundle, stage hand-off, guarded writes and CSV audits.

Each job writes under a new folder inside the session's shared scratch folder
(``spark.checkpoint.dir``) unless an output folder is given, and returns a
DataFrame read back from what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import audits, checks, classify, enrich, summaries
from furrow.plans import payments, places
from furrow.plans.tables import read_table, scratch_dir
from furrow.sources import commits, storage

STAGES = ("ingested", "enriched", "classified")


def _folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or storage.run_folder(scratch_dir(spark), label)


def store_summary_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the nine named summary tables, check they add back to the source, and store them as one bundle.

    The categorized payments are computed once and stored, in the columns that
    the summaries need; the shared yearly
    aggregate and the per-tract measures are computed once from that table
    and stored; the nine tables derive from those two small tables. Returns
    the bundle's manifest (table name, path, rows) read back from storage.
    """
    folder = _folder(spark, out_dir, "summary-bundle")
    work = f"{folder}/_work"
    categorized = summaries.analysis_fields(payments.categorized_payments(spark, tables_dir))
    source = storage.store_stage(categorized.select(*summaries.SUMMARY_COLUMNS), f"{work}/categorized")
    cube = storage.store_stage(summaries.summary_cube(source), f"{work}/summary_cube")
    tracts = storage.store_stage(summaries.tract_measures(source), f"{work}/tract_measures")
    tables = summaries.summary_tables(None, cube=cube, tracts=tracts)
    checks.assert_ok(summaries.reconcile_totals(source, tables), "summary reconciliation")
    paths = storage.write_bundle(tables, f"{folder}/tables")
    return storage.manifest(spark, paths)


def load_summary_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a bundle stored by :func:`store_summary_bundle`; names every missing table."""
    return storage.load_bundle(spark, f"{folder.rstrip('/')}/tables", summaries.SUMMARY_TABLE_NAMES)


def staged_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ingest, enrichment and classification as stages that hand off stored tables.

    Each stage writes its typed output and the next stage starts from the
    stored copy, failing if it is missing. Returns the classified stage read
    back from storage.
    """
    folder = _folder(spark, out_dir, "stages")
    paths = {s: f"{folder}/{s}" for s in STAGES}
    storage.store_stage(payments.ingested_payments(spark, tables_dir), paths["ingested"])

    ingested = storage.load_stage(spark, paths["ingested"], "ingested")
    lookup = enrich.resolve_lookup(payments.cached_lookup(spark, tables_dir), payments.reply_lookup(spark, tables_dir))
    storage.store_stage(enrich.attach_lookup(ingested, lookup), paths["enriched"])

    enriched = storage.load_stage(spark, paths["enriched"], "enriched")
    overrides = read_table(spark, tables_dir, "payee_overrides")
    storage.store_stage(classify.classify_payees(enriched, overrides), paths["classified"])
    classified = storage.load_stage(spark, paths["classified"], "classified")
    checks.assert_ok(checks.null_checks(classified.withColumn("payment_year", F.year("payment_date"))),
                     "classified payments null check")
    return classified.select("source_row", *[c for c in classified.columns if c != "source_row"])


def guarded_classification_outputs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The classification stage's outputs, written as a set: labelled payments, payee audit, override report.

    If ``out_dir`` holds outputs already, nothing is computed or written
    (:class:`OutputExistsError`), unless ``overwrite`` is set: then the new
    set takes over at once when it is complete, and the old files stay for
    its readers. The payments are classified once and stored; the stage stops
    (:class:`DataCheckError`) when a payee type is null or no payment has a
    year. The payee audit is a CSV file with empty fields for nulls, built
    from the stored labels. Returns the manifest of the written tables.
    """

    def write(folder: str) -> None:
        payments.classified_payments(spark, tables_dir).write.parquet(f"{folder}/classified_payments")
        stored = spark.read.parquet(f"{folder}/classified_payments")
        checks.assert_ok(checks.null_checks(stored.withColumn("payment_year", F.year("payment_date"))),
                         "classified payments null check")
        classify.override_conflicts(read_table(spark, tables_dir, "payee_overrides")).write.parquet(
            f"{folder}/override_conflicts")
        storage.audit_csv(audits.payee_audit(stored), f"{folder}/payee_audit.csv", null_token="")

    folder = commits.write_next_version(spark, _folder(spark, out_dir, "classification"), write, overwrite)
    names = {"classified_payments": "classified_payments", "payee_audit": "payee_audit.csv", "override_conflicts": "override_conflicts"}
    return storage.manifest(spark, {name: f"{folder}/{file}" for name, file in names.items()})


def store_loan_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loan stage's outputs: the enriched loans and the unmatched-address review as CSV.

    Each distinct address of either role is looked up once in the stored
    replies. Returns the manifest of the written tables.
    """
    folder = _folder(spark, out_dir, "loans")
    # The review grows with the loans, so it is a folder of CSV parts.
    paths = {"enriched_loans": f"{folder}/enriched_loans", "unmatched_review": f"{folder}/unmatched_review.csv"}
    places.enriched_loans(spark, tables_dir).write.mode("errorifexists").parquet(paths["enriched_loans"])
    storage.csv_parts(places.unmatched_review(spark, tables_dir), paths["unmatched_review"], null_token="NA")
    return storage.manifest(spark, paths)


# Audits exported as CSV, with the null token each one uses.
AUDIT_NULL_TOKENS = {
    "geocode_audit": "NA",
    "payee_audit": "",
    "coverage_audit": "NA",
    "reconcile_totals": "NA",
}

# All that these audits read of a payment.
AUDITED_COLUMNS = (
    enrich.KEY, "geocode_status", "census_tract", "is_po_box", "payee_type", "payee_type_detail", "formatted_payee_name",
    "rule_overlap_count", "flag_manual_override", "payment_date", "accounting_program_description", "state_abbreviation", "amount",
)


def export_audits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the bounded audit tables as single CSV files with a header.

    The categorized payments are computed once and stored, in the columns that
    the audits need; all four derive from that stored table, so the cleaning,
    lookup join and rules run once for the whole export. The payee audit writes nulls as empty
    fields, the others as ``NA``. Returns one row per file: name, path and
    data rows read back from the CSV.
    """
    folder = _folder(spark, out_dir, "audits")
    categorized = storage.store_stage(payments.categorized_payments(spark, tables_dir).select(*AUDITED_COLUMNS), f"{folder}/_work/categorized")
    source = summaries.analysis_fields(categorized)
    tables = {
        "geocode_audit": enrich.geocode_audit(categorized, payments.lookup_table(spark, tables_dir, categorized)),
        "payee_audit": audits.payee_audit(categorized),
        "coverage_audit": summaries.coverage_audit(source),
        "reconcile_totals": summaries.reconcile_totals(source, summaries.summary_tables(source)),
    }
    paths = {name: storage.audit_csv(df, f"{folder}/{name}.csv", AUDIT_NULL_TOKENS[name])
             for name, df in tables.items()}
    checks.assert_ok(tables["reconcile_totals"], "reconciled totals (see the exported file)")
    return storage.manifest(spark, paths, "csv", header="true", escape='"')
