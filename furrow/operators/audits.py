"""Payee audits: counts by label, top names per detail, overlap histogram, rule hits.

The payee audit tables all derive from one name-level aggregate (rows per
type, detail, name and overlap count), so the payments are aggregated once
and Spark reuses that shuffle for every part of the stacked audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = [
    "audit_table", "payee_type", "payee_type_detail", "formatted_payee_name", "rank_within_detail",
    "rule_overlap_count", "n_rows",
]


def name_level_counts(classified: DataFrame) -> DataFrame:
    """Rows per (type, detail, case-kept clean name, overlap count, overridden)."""
    return classified.groupBy(
        "payee_type", "payee_type_detail", "formatted_payee_name", "rule_overlap_count", "flag_manual_override"
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def category_counts(names: DataFrame) -> DataFrame:
    return names.groupBy("payee_type").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def detail_counts(names: DataFrame) -> DataFrame:
    return names.groupBy("payee_type", "payee_type_detail").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def top_names_by_detail(names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null names per (type, detail); ties by name.

    Names that differ only in case are different names. The filter on
    ``row_number`` lets Spark keep only ``k`` rows per group in each
    partition before the shuffle, so a detail with millions of names costs
    no more than ``k`` rows per partition.
    """
    per_name = (
        names.filter(F.col("formatted_payee_name").isNotNull())
        .groupBy("payee_type", "payee_type_detail", "formatted_payee_name")
        .agg(F.sum("n_rows").cast("long").alias("n_rows"))
    )
    w = Window.partitionBy("payee_type", "payee_type_detail").orderBy(
        F.col("n_rows").desc(), F.col("formatted_payee_name")
    )
    return (
        per_name.withColumn("rank_within_detail", F.row_number().over(w))
        .filter(F.col("rank_within_detail") <= k)
        .select("payee_type", "payee_type_detail", "formatted_payee_name", "rank_within_detail", "n_rows")
    )


def overlap_counts(names: DataFrame) -> DataFrame:
    """Rows per ``rule_overlap_count`` and how many of them were overridden."""
    return names.groupBy("rule_overlap_count").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("flag_manual_override"), F.col("n_rows")).otherwise(0)).cast("long").alias("n_overridden"),
    )


def payee_audit(classified: DataFrame, k: int = 10) -> DataFrame:
    """The four audits stacked into one table tagged by ``audit_table``."""
    names = name_level_counts(classified)
    parts = {
        "category_counts": category_counts(names),
        "detail_counts": detail_counts(names),
        "top_names_by_detail": top_names_by_detail(names, k),
        "rule_overlap_counts": overlap_counts(names).drop("n_overridden"),
    }
    stacked = None
    for tag, part in parts.items():
        tagged = part.withColumn("audit_table", F.lit(tag))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked.select(
        "audit_table",
        F.col("payee_type").cast("string"),
        F.col("payee_type_detail").cast("string"),
        F.col("formatted_payee_name").cast("string"),
        F.col("rank_within_detail").cast("int"),
        F.col("rule_overlap_count").cast("int"),
        F.col("n_rows").cast("long"),
    )


def rule_hit_profile(flagged: DataFrame, families: list[str], k: int = 10) -> DataFrame:
    """Per keyword family: rows it hits before precedence, and its ``k`` most frequent names.

    Flags depend only on the name, so the rows are first reduced to one row
    per name with its row count; the families are then unpivoted over that
    much smaller table. The per-name table feeds both the family totals and
    the name ranking, so it is checkpointed (the session needs
    ``spark.checkpoint.dir``) and the payments are read and matched once.
    """
    flag_cols = [f"flag_{f}" for f in families]
    per_name = flagged.groupBy("payee_name_clean", *flag_cols).agg(
        F.count(F.lit(1)).alias("name_rows")).checkpoint(eager=True)
    hits = per_name.select(
        "payee_name_clean",
        "name_rows",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(f).alias("family"), F.col(c).alias("hit")) for f, c in zip(families, flag_cols)]),
                lambda s: s["hit"],
            )
        ).alias("h"),
    ).select(F.col("h.family").alias("family"), "payee_name_clean", "name_rows")
    family_rows = hits.groupBy("family").agg(F.sum("name_rows").cast("long").alias("family_rows"))
    names = hits.filter(F.col("payee_name_clean").isNotNull()).groupBy("family", "payee_name_clean").agg(
        F.sum("name_rows").cast("long").alias("name_rows")
    )
    w = Window.partitionBy("family").orderBy(F.col("name_rows").desc(), F.col("payee_name_clean"))
    top = names.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(F.broadcast(family_rows), "family").select(
        "family", "family_rows", "rank", "payee_name_clean", "name_rows"
    )


def frequency_table(df: DataFrame, columns: list[str], where: Column | None = None, count_col: str = "n_rows") -> DataFrame:
    """Rows per combination of ``columns`` (optionally within ``where``), largest first.

    Null values form their own group. The ordering is a global sort of the
    aggregated table, so only the distinct combinations are sorted.
    """
    rows = df if where is None else df.filter(where)
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return counted.orderBy(F.col(count_col).desc(), *[F.col(c).asc_nulls_first() for c in columns])


def distinct_gap(df: DataFrame, by: str, a: str, b: str) -> DataFrame:
    """Per ``by``: distinct ``a`` values, distinct ``b`` values (null counting as one value) and their gap.

    Returns ``n_<a>``, ``n_<b>`` and ``diff`` = ``n_<a>`` - ``n_<b>``, keeping
    groups where the gap is negative (fewer ``a`` than ``b``). Distinct
    counts of a one-field struct count null as a value, as the struct itself
    is never null.
    """
    per_group = df.groupBy(by).agg(
        F.count_distinct(F.struct(a)).alias(f"n_{a}"),
        F.count_distinct(F.struct(b)).alias(f"n_{b}"),
    )
    return per_group.withColumn("diff", F.col(f"n_{a}") - F.col(f"n_{b}")).filter(F.col("diff") < 0)
