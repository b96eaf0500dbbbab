"""The loans' own address lookup, role by role, from its cache and the stored replies of its request batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import enrich, loans
from furrow.operators.checks import DataCheckError
from furrow.plans.lookups import stored_once
from furrow.plans.tables import read_table, scratch_dir
from furrow.sources import storage
from furrow.sources.commits import commit_batch

ADDRESS = ["role", "address_text"]
PLACE = ["latitude", "longitude", "census_tract"]
FAILED = "batch_request_failed"


def cached_places(cache: DataFrame) -> DataFrame:
    """The latest place of each role and address that has both coordinates; ties go to the greatest place."""
    latest = cache.dropna(subset=[*ADDRESS, "latitude", "longitude"]).groupBy(*ADDRESS).agg(
        F.max(F.struct("cached_at", *PLACE)).alias("c")
    )
    return latest.select(*ADDRESS, "c.*")


def requested_places(requests: DataFrame, replies: DataFrame, roles: list[str]) -> DataFrame:
    """What became of the latest request for each role and address: ``reason`` and place.

    A request counts by the last reply of its batch. If that is missing or
    unusable the batch has failed; if it has no line for the request, there
    was no response.
    """
    latest = (
        requests.filter(F.col("request_set").isin(roles))
        .groupBy(F.col("request_set").alias("role"), F.col("input_address").alias("address_text"))
        .agg(F.max(F.struct("last_reply_id", "request_id", "batch_no")).alias("r"))
        .select(*ADDRESS, F.col("r.last_reply_id").alias("reply_id"), "r.request_id", "r.batch_no")
    )
    good = replies.filter(enrich.successful_replies(replies)).select("reply_id", F.col("received_at").alias("cached_at"))
    lines = enrich.reply_parse(replies).groupBy("reply_id", "request_id").agg(
        F.max_by(F.struct("geocode_status", *PLACE), "line_no").alias("a")
    )
    reason = F.when(F.col("cached_at").isNull(), FAILED).otherwise(F.coalesce("a.geocode_status", F.lit("no_response")))
    matched = F.col("a.geocode_status") == "matched"
    return latest.join(good, "reply_id", "left").join(lines, ["reply_id", "request_id"], "left").select(
        *ADDRESS, "batch_no", "request_id", "cached_at", reason.alias("reason"), *[F.when(matched, F.col(f"a.{c}")).alias(c) for c in PLACE]
    )


def loan_lookup_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, refresh: bool = False, check_size: int = 10
) -> DataFrame:
    """The outcome of looking up every borrower and lender address: cached, matched, no match, or why there is none.

    ``refresh`` ignores the cache. The first ``check_size`` addresses sent per
    role are looked at first; if none of a role's got a usable reply, the run
    stops. ``out_dir`` (or a new folder) receives ``check.csv``, the addresses
    of failed batches as CSV (``failed``), the next run's cache (``cache``) and
    the loans with the coordinates of both roles (``loans``). A stopped run
    that is started again with the same ``out_dir`` goes on after its last
    finished step.
    """
    folder = (out_dir or storage.run_folder(scratch_dir(spark), "loan-lookup")).rstrip("/")
    roles = {r.name: r for r in loans.DEFAULT_ROLES}
    keyed = loans.loan_address_keys(read_table(spark, tables_dir, "sba_loans"))
    each_role = F.array(*[F.struct(F.lit(n).alias("role"), F.col(f"{r.prefix}address_key").alias("address_text")) for n, r in roles.items()])
    addresses = keyed.select(F.inline(each_role)).dropna().distinct()
    cache = cached_places(read_table(spark, tables_dir, "loan_cache"))
    cache = cache.limit(0) if refresh else cache
    requested = requested_places(
        read_table(spark, tables_dir, "lookup_requests"), read_table(spark, tables_dir, "loan_replies"), list(roles)
    )

    pending = addresses.join(cache, ADDRESS, "left_anti").join(requested, ADDRESS, "left")
    pending = stored_once(pending.withColumn("reason", F.coalesce("reason", F.lit("no_response"))), f"{folder}/pending")
    check = None
    for name in roles:
        sent_first = pending.filter(F.col("role") == name).orderBy(F.asc_nulls_last("batch_no"), "request_id", "address_text").limit(check_size)
        check = sent_first if check is None else check.unionByName(sent_first)
    check = check.select(*ADDRESS, "reason", *PLACE).checkpoint()
    if not storage.path_exists(spark, f"{folder}/check.csv"):
        storage.audit_csv(check, f"{folder}/check.csv")
    unusable = check.groupBy("role").agg(F.bool_and(F.col("reason") == FAILED).alias("all_failed")).filter("all_failed")
    if failed := [row.role for row in unusable.collect()]:
        raise DataCheckError(f"the first addresses got no usable reply for: {', '.join(sorted(failed))}; the run is stopped")

    known = addresses.join(cache, ADDRESS).withColumn("reason", F.lit("cached"))
    columns = [*ADDRESS, "reason", *PLACE, "cached_at"]
    tract = F.when(F.col("role").isin([n for n, r in roles.items() if r.wants_tract]), F.col("census_tract"))
    outcome = known.select(*columns).unionByName(pending.select(*columns)).withColumn("census_tract", tract)
    outcome = stored_once(outcome, f"{folder}/outcome")

    commit_batch(spark, f"{folder}/failed", "all",
                 lambda path: storage.csv_parts(outcome.filter(F.col("reason") == FAILED).select(*ADDRESS, "reason"), path))
    stored_once(outcome.filter("latitude IS NOT NULL AND longitude IS NOT NULL").select(*ADDRESS, *PLACE, "cached_at"), f"{folder}/cache")
    placed = keyed
    for name, role in roles.items():
        answers = outcome.filter(F.col("role") == name).withColumnRenamed("address_text", "input_address")
        placed = loans.attach_role_answers(placed, answers, (role,))
    stored_once(placed, f"{folder}/loans")
    return outcome.select(*ADDRESS, "reason", *PLACE)
