"""Looking into payees: drill-down to addresses, connected recipients, and names worth a manual label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import clean_text
from furrow.operators import classify, enrich
from furrow.operators.components import connected_components
from furrow.operators.name_scores import organisation_scores
from furrow.operators.ordering import rank_within_groups
from furrow.operators.summaries import money_sum
from furrow.plans.payments import classified_payments, ingested_payments, resolved_lookup
from furrow.plans.tables import read_table, scratch_dir
from furrow.sources import storage

# Types that receive money for others, so that sharing their address connects nobody.
INTERMEDIARIES = ("government", "financial_institution")


def payee_drilldown(
    spark: SparkSession,
    tables_dir: str,
    payees: Sequence[str] | None = None,
    states: Sequence[str] | None = None,
    counties: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Payments per payee, administering state and county, and address, to explain addresses with many payments.

    Each filter keeps the given values, compared as clean text; null passes
    none that is set. Payments are added up before they meet the lookup.
    """
    places = ["formatted_payee_name", "state_fsa_name", "county_fsa_name"]
    rows = ingested_payments(spark, tables_dir)
    for column, wanted in zip(places, (payees, states, counties), strict=True):
        if wanted is not None:
            rows = rows.filter(F.col(column).isin([clean_text(F.lit(v)) for v in wanted]))
    summed = rows.groupBy(*places, enrich.KEY).agg(
        F.count("*").alias("payment_count"), money_sum().cast("double").alias("total_amount")
    )
    answers = resolved_lookup(spark, tables_dir).select(enrich.KEY, "geocode_status")
    found = summed.join(answers, enrich.KEY, "left").withColumn("geocode_status", enrich.row_status())
    if statuses is not None:
        found = found.filter(F.col("geocode_status").isin(list(statuses)))
    return found.select(*places, enrich.KEY, "geocode_status", "payment_count", "total_amount")


def recipient_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payee names connected through shared addresses, with the money of each name and of its group.

    Shows how much reaches one household or operation under several names.
    Every name at an address is linked to the first one there, so an address
    of many names makes as many links, not pairs.
    """
    name = "payee_name_clean"
    at_address = (
        classified_payments(spark, tables_dir)
        .filter(F.col(name).isNotNull() & ~F.coalesce(F.col("payee_type").isin(*INTERMEDIARIES), F.lit(False)))
        .groupBy(name, enrich.KEY)
        .agg(money_sum().alias("amount"))
        .checkpoint()
    )
    shared = at_address.dropna(subset=[enrich.KEY]).groupBy(enrich.KEY).agg(F.min(name).alias("b"), F.count("*").alias("n"))
    links = at_address.join(shared.filter("n > 1").checkpoint(), enrich.KEY).select(F.col(name).alias("a"), "b")
    components = connected_components(links).withColumnsRenamed({"node": name, "component": "group_name"})
    members = (
        at_address.groupBy(name)
        .agg(F.sum("amount").alias("amount"))
        .join(components, name, "left")
        .select(name, F.coalesce("group_name", name).alias("group_name"), "amount")
        .checkpoint()
    )
    groups = members.groupBy("group_name").agg(F.count("*").alias("group_payees"), F.sum("amount").alias("total")).checkpoint()
    return members.join(groups, "group_name").select(
        name, "group_name", "group_payees", F.col("amount").cast("double").alias("payee_amount"),
        F.col("total").cast("double").alias("group_amount"),
    )


def override_candidates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names that the rules left as persons, those that look most like organisations first.

    The next manual labels are best spent at the top. The score is learned from
    the names the rules did label. Existing manual labels only judge it: the
    share of (organisation, person) pairs in the right order is written to
    ``candidate_order.csv``, in ``out_dir`` or a new folder.
    """
    name = "payee_name_clean"
    counted = (
        classify.classify_payees(ingested_payments(spark, tables_dir))
        .filter(F.col(name).isNotNull())
        .groupBy(name, "payee_type_detail", "payee_type")
        .agg(F.count("*").alias("payment_count"))
        .checkpoint()
    )
    person = F.col("payee_type_detail") == classify.RESIDUAL_DETAIL
    # Trusts are named after persons, so they show neither kind.
    labelled = counted.filter("payee_type != 'person_trust'").select(name, (~person).alias("organisation"))
    scores = organisation_scores(labelled, name, "organisation", classify.KEYWORDS)
    listed = counted.filter(person).join(scores, name).select(
        name, "payment_count", F.col("score").alias("organisation_score"), F.lit(0).alias("all")
    )
    ranked = rank_within_groups(listed, "all", [F.desc("organisation_score"), F.col(name)], "candidate_rank")
    ranked = ranked.drop("all").withColumn("candidate_rank", F.col("candidate_rank").cast("int")).checkpoint()
    folder = out_dir or storage.run_folder(scratch_dir(spark), "override-candidates")
    order = candidate_order(ranked, read_table(spark, tables_dir, "payee_overrides"))
    storage.audit_csv(order, f"{folder.rstrip('/')}/candidate_order.csv")
    return ranked


def candidate_order(ranked: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row: listed organisations and persons by manual label, and the share of their pairs in the right order.

    Equal scores count half. The share follows from the organisations' ranks,
    so no pairs are built; it is null without organisations or persons.
    """
    manual = classify.clean_overrides(overrides).filter("payee_type_manual != 'person'").select("payee_name_clean", F.lit(1).alias("hit"))
    ties = ranked.join(manual, "payee_name_clean", "left").groupBy("organisation_score").agg(
        F.count("hit").alias("yes"), F.count("*").alias("n"), F.min("candidate_rank").alias("top")
    )
    middle = F.col("top") + (F.col("n") - 1) / 2
    sums = ties.agg(
        F.coalesce(F.sum("yes"), F.lit(0)).alias("organisations"),
        F.coalesce(F.sum(F.col("n") - F.col("yes")), F.lit(0)).alias("persons"),
        F.sum(F.col("yes") * middle).alias("ranks"),
    )
    yes, no = F.col("organisations"), F.col("persons")
    wrong = F.col("ranks") - yes * (yes + 1) / 2
    return sums.select("organisations", "persons", (1 - F.try_divide(wrong, yes * no)).alias("share_in_order"))
