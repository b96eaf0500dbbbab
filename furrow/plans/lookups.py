"""The enrichment stage with live lookups: plan, preflight, send, store, merge, attach.

:func:`run_lookup_stage` is the whole stage for one run. It reduces the
payments to distinct addresses, removes those the previous run's lookup
table already answers, cuts the rest into request batches and sends them
through the caller's transport. Replies are stored once; the merged lookup
table (cached answers, then new ones) is written to a new folder as the
next run's cache, and the payments are enriched from it. A rerun that
passes that table as ``previous_lookup`` sends only addresses that are
still unanswered, so a finished run's rerun makes no calls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import enrich, lookup_calls
from furrow.operators.checks import DataCheckError
from furrow.plans.payments import ingested_payments
from furrow.plans.tables import read_table, scratch_dir
from furrow.sources import storage
from furrow.sources.commits import commit_batch, read_committed


@dataclass(frozen=True)
class LookupSettings:
    """How the stage calls the service."""

    batch_size: int = 10_000
    attempts: int = 3
    wait_seconds: float = 3.0
    max_concurrent: int = 4
    preflight_size: int = 10


def _validate_modes(check_only: bool, preflight_only: bool, skip_preflight: bool) -> None:
    if preflight_only and (check_only or skip_preflight):
        raise ValueError("preflight_only cannot be combined with check_only or skip_preflight")


def _new_answers(pending: DataFrame, parsed: DataFrame, failed: DataFrame) -> DataFrame:
    """Lookup rows for the pending keys: their answer, else failed batch, else no_match."""
    answers = enrich.answers_as_lookup(enrich.latest_answers(parsed, "payments")).withColumn("_answered", F.lit(True))
    failed_keys = failed.select(enrich.KEY, F.lit(True).alias("_failed"))
    joined = pending.select(enrich.KEY).join(answers, enrich.KEY, "left").join(failed_keys, enrich.KEY, "left")
    status = (
        F.when(F.col("_answered"), F.col("geocode_status"))
        .when(F.col("_failed"), lookup_calls.FAILED_STATUS)
        .otherwise("no_match")
    )
    return joined.withColumn("geocode_status", status).select(*enrich.LOOKUP_COLUMNS)


def stored_once(df: DataFrame, root: str, *partition_by: str) -> DataFrame:
    """``df`` read back from ``root``, where the first finished attempt to store it counts."""
    commit_batch(df.sparkSession, root, "all", lambda folder: df.write.partitionBy(*partition_by).parquet(folder))
    return read_committed(df.sparkSession, root, df.schema)


def run_lookup_stage(
    spark: SparkSession,
    tables_dir: str,
    transport: lookup_calls.Transport,
    out_dir: str | None = None,
    previous_lookup: DataFrame | None = None,
    refresh: bool = False,
    check_only: bool = False,
    preflight_only: bool = False,
    skip_preflight: bool = False,
    settings: LookupSettings = LookupSettings(),
) -> dict[str, DataFrame]:
    """Run the enrichment stage; returns its tables, read back from ``out_dir``.

    ``previous_lookup`` is the last run's lookup table (default: the
    ``geocode_cache`` input table); ``refresh`` ignores it. ``check_only``
    stops after planning: it returns only ``batch_plan``, calls nothing and
    writes no output (numbering the distinct addresses still checkpoints
    them to Spark's checkpoint folder). The preflight sends the first ``preflight_size`` pending
    addresses first and stops the run if that batch fails; its answers are
    reused by the full run. ``preflight_only`` stops after it.

    A run that was stopped goes on when it is started again with the same
    ``out_dir``: every finished step and every answered batch is stored there
    and not repeated.
    """
    _validate_modes(check_only, preflight_only, skip_preflight)
    payments = ingested_payments(spark, tables_dir)
    previous = previous_lookup if previous_lookup is not None else read_table(spark, tables_dir, "geocode_cache")
    cache = enrich.lookup_cache(previous, refresh=refresh)
    addresses = enrich.unique_addresses(payments).drop("n_rows")
    pending = enrich.pending_addresses(addresses, cache)
    if check_only:
        return {"batch_plan": enrich.batch_plan(enrich.batch_assign(pending, settings.batch_size))}

    folder = (out_dir or storage.run_folder(scratch_dir(spark), "lookup-stage")).rstrip("/")
    pending = stored_once(pending, f"{folder}/pending")
    call = {"transport": transport, "attempts": settings.attempts, "wait_seconds": settings.wait_seconds,
            "max_concurrent": settings.max_concurrent}

    parts = []
    sent_first = pending.limit(0)
    if not skip_preflight:
        sample = enrich.preflight_sample(pending, settings.preflight_size).withColumn("batch_no", F.lit(0).cast("long"))
        lines = enrich.request_lines(sample).join(sample.select("address_id", "address_ordinal"), "address_id")
        pre = lookup_calls.send_batches(stored_once(lines, f"{folder}/preflight_requests"),
                                        f"{folder}/preflight_replies", **call)
        if pre.limit(1).count() and enrich.batch_failures(pre).limit(1).count():
            raise DataCheckError("the preflight batch failed on every attempt; the run is stopped")
        parts.append(pre)
        sent_first = sample
        if preflight_only:
            report = enrich.preflight_report(sample, enrich.answers_as_lookup(
                enrich.latest_answers(enrich.reply_parse(pre), "payments")), settings.preflight_size)
            return {"preflight_report": report.drop("address_ordinal")}

    rest = pending.join(sent_first.select(enrich.KEY), enrich.KEY, "left_anti")
    assigned = stored_once(enrich.batch_assign(rest, settings.batch_size), f"{folder}/requests")
    requests = enrich.request_lines(assigned).join(assigned.select("address_id", "address_ordinal"), "address_id")
    # One folder per batch, so that sending a batch reads no other.
    requests = stored_once(requests, f"{folder}/request_lines", "batch_no")
    main = lookup_calls.send_batches(requests, f"{folder}/replies", **call)
    parts.append(main)

    replies = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    failed = lookup_calls.failed_batch_keys(assigned, main)
    new = _new_answers(pending, enrich.reply_parse(replies), failed)
    lookup = stored_once(
        cache.select(*enrich.LOOKUP_COLUMNS, F.lit("cached").alias("origin")).unionByName(
            new.withColumn("origin", F.lit("new"))),
        f"{folder}/lookup",
    )
    enriched = stored_once(enrich.attach_lookup(payments, lookup), f"{folder}/enriched")
    audit_path = f"{folder}/geocode_audit.csv"
    if not storage.path_exists(spark, audit_path):
        storage.audit_csv(enrich.geocode_audit(enriched, lookup), audit_path, "NA")
    return {
        "replies": replies,
        "batch_failures": enrich.batch_failures(replies),
        "lookup": lookup,
        "enriched": enriched,
        "geocode_audit": storage.read_audit_csv(spark, audit_path),
    }
