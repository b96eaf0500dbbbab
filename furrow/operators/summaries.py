"""Descriptive summaries of the classified, enriched payments.

Money is stored as a double but summed through a fixed-scale decimal, so
totals are exact to the cent and do not depend on the order in which
partitions are combined. All summaries aggregate first; windows and joins
then run on the small aggregated tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.text import safe_share
from furrow.operators.checks import one_row, require_columns

MISSING_PROGRAM = "Missing program description"
MISSING_PAYEE_TYPE = "missing_payee_type"
MISSING_STATE = "Missing"

# Names of the tables in a stored summary bundle.
SUMMARY_TABLE_NAMES = (
    "program_counts",
    "program_amounts",
    "payee_counts",
    "payee_amounts",
    "state_amounts",
    "overall_tract_count_summary",
    "overall_tract_amount_summary",
    "coverage_audit",
    "metadata",
)

# All that the summary tables and their check read of a payment after ``analysis_fields``.
SUMMARY_COLUMNS = (
    "payment_year",
    "accounting_program_description",
    "payee_type",
    "state_abbreviation",
    "census_tract",
    "has_census_tract",
    "amount",
)

# Decimal type amounts are summed in: 38 digits, two after the point.
MONEY_SCALE = 2
_MONEY = f"decimal(38,{MONEY_SCALE})"


def money_sum(c: str = "amount") -> Column:
    """Exact sum of a double amount column; skips nulls and amounts too large for money, and gives 0 for no values."""
    return F.coalesce(F.sum(F.col(c).try_cast(_MONEY)), F.lit(0).cast(_MONEY))


def analysis_fields(df: DataFrame) -> DataFrame:
    """Add ``payment_year`` and ``has_census_tract``; fill missing program and payee type.

    The year is the calendar year of the payment date, not the program year.
    """
    require_columns(df, ["payment_date"], "summary input")
    out = df.withColumn("payment_year", F.year("payment_date"))
    if "accounting_program_description" in df.columns:
        out = out.withColumn(
            "accounting_program_description",
            F.coalesce(F.col("accounting_program_description"), F.lit(MISSING_PROGRAM)),
        )
    if "payee_type" in df.columns:
        out = out.withColumn("payee_type", F.coalesce(F.col("payee_type"), F.lit(MISSING_PAYEE_TYPE)))
    if "census_tract" in df.columns:
        out = out.withColumn("has_census_tract", F.col("census_tract").isNotNull())
    return out


def summary_cube(df: DataFrame) -> DataFrame:
    """One shared aggregate from which all yearly summaries are derived.

    Grouped by year, program, payee type, mailing state and tract coverage,
    with the row count and the exact amount. Its size is bounded by the
    number of distinct combinations, not by the number of payments.
    """
    state = F.coalesce(F.col("state_abbreviation"), F.lit(MISSING_STATE)).alias("state_abbreviation")
    return df.groupBy(
        "payment_year", "accounting_program_description", "payee_type", state, "has_census_tract"
    ).agg(F.count(F.lit(1)).alias("payment_count"), money_sum("amount").alias("total_amount"))


def _count_share(df: DataFrame, by: str, counted: bool) -> DataFrame:
    year = Window.partitionBy("payment_year")
    if counted:
        agg = df.groupBy("payment_year", by).agg(F.count(F.lit(1)).alias("payment_count"))
    else:
        agg = df.groupBy("payment_year", by).agg(F.sum("payment_count").cast("long").alias("payment_count"))
    total = F.sum("payment_count").over(year)
    return agg.select(
        "payment_year",
        by,
        "payment_count",
        total.cast("long").alias("year_total_count"),
        safe_share(F.col("payment_count").cast("double"), total.cast("double")).alias("payment_share"),
    )


def _amount_share(df: DataFrame, by: str, counted: bool) -> DataFrame:
    year = Window.partitionBy("payment_year")
    measure = money_sum("amount") if counted else F.sum("total_amount")
    agg = df.groupBy("payment_year", by).agg(measure.alias("total_amount"))
    total = F.sum("total_amount").over(year)
    return agg.select(
        "payment_year",
        by,
        F.col("total_amount").cast("double").alias("total_amount"),
        total.cast("double").alias("year_total_amount"),
        safe_share(F.col("total_amount").cast("double"), total.cast("double")).alias("amount_share"),
    )


def share_within(df: DataFrame, by: str, measure: str, pre_aggregated: bool = False) -> DataFrame:
    """Per payment year and ``by``: a count or an amount and its share of the year.

    ``measure`` is ``count`` or ``amount``. With ``pre_aggregated=True`` the
    input is :func:`summary_cube` output instead of payment rows. A year whose
    amounts net to zero gets a null share.
    """
    if measure == "count":
        return _count_share(df, by, not pre_aggregated)
    if measure == "amount":
        return _amount_share(df, by, not pre_aggregated)
    raise ValueError(f"measure must be 'count' or 'amount', not {measure!r}")


def state_amounts(df: DataFrame, pre_aggregated: bool = False) -> DataFrame:
    """Payment count and exact total per payment year and mailing state (null state is Missing)."""
    if pre_aggregated:
        agg = df.groupBy("payment_year", "state_abbreviation").agg(
            F.sum("payment_count").cast("long").alias("payment_count"), F.sum("total_amount").alias("total_amount")
        )
    else:
        state = F.coalesce(F.col("state_abbreviation"), F.lit(MISSING_STATE)).alias("state_abbreviation")
        agg = df.groupBy("payment_year", state).agg(
            F.count(F.lit(1)).alias("payment_count"), money_sum("amount").alias("total_amount")
        )
    return agg.withColumn("total_amount", F.col("total_amount").cast("double"))


def coverage_audit(df: DataFrame, flag: str = "has_census_tract", pre_aggregated: bool = False) -> DataFrame:
    """Rows with and without a census tract, per year as text plus an ``Overall`` row.

    The null year keeps a null label; the overall row is derived from the
    small per-year table, so the payments are aggregated once.
    """
    if pre_aggregated:
        per_year = df.groupBy("payment_year").agg(
            F.sum("payment_count").cast("long").alias("total_rows"),
            F.sum(F.when(F.col(flag), F.col("payment_count")).otherwise(0)).cast("long").alias("with_tract"),
        )
    else:
        per_year = df.groupBy("payment_year").agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(flag)).alias("with_tract")
        )
    years = per_year.select(F.col("payment_year").cast("string").alias("payment_year"), "total_rows", "with_tract")
    overall = per_year.agg(
        F.lit("Overall").alias("payment_year"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("with_tract"), F.lit(0)).cast("long").alias("with_tract"),
    )
    both = years.unionByName(overall)
    total = F.col("total_rows").cast("double")
    return both.select(
        "payment_year",
        "total_rows",
        F.col("with_tract").alias("rows_with_census_tract"),
        (F.col("total_rows") - F.col("with_tract")).alias("rows_missing_census_tract"),
        safe_share((F.col("total_rows") - F.col("with_tract")).cast("double"), total).alias(
            "share_missing_census_tract"
        ),
        safe_share(F.col("with_tract").cast("double"), total).alias("share_with_census_tract"),
    )


def tract_measures(df: DataFrame) -> DataFrame:
    """Payment count and exact total per non-null census tract over all years (one pass)."""
    return (
        df.filter(F.col("census_tract").isNotNull())
        .groupBy("census_tract")
        .agg(F.count(F.lit(1)).alias("payment_count"), money_sum("amount").alias("total_amount"))
        .withColumn("total_amount", F.col("total_amount").cast("double"))
    )


def tract_counts(df: DataFrame) -> DataFrame:
    return tract_measures(df).select("census_tract", "payment_count")


def tract_amounts(df: DataFrame) -> DataFrame:
    return tract_measures(df).select("census_tract", "total_amount")


def summary_metadata(df: DataFrame) -> DataFrame:
    """One row: all payment rows and rows with a census tract."""
    return df.agg(
        F.count(F.lit(1)).alias("source_row_total"),
        F.count("census_tract").alias("tract_row_total"),
    )


def top_states(state_totals: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states with the most dollars per year, ties by state; no shared ranks."""
    w = Window.partitionBy("payment_year").orderBy(F.col("total_amount").desc(), F.col("state_abbreviation"))
    return (
        state_totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("payment_year", "rank", "state_abbreviation", "total_amount", "payment_count")
    )


def payee_order(amount_shares: DataFrame) -> DataFrame:
    """Payee types by their dollars over all years, largest first, with a rank column."""
    overall = amount_shares.groupBy("payee_type").agg(money_sum("total_amount").cast("double").alias("overall_amount"))
    w = Window.orderBy(F.col("overall_amount").desc(), F.col("payee_type"))
    return overall.withColumn("type_rank", F.row_number().over(w))


def reconcile_totals(source: DataFrame, summaries: dict[str, DataFrame], rel_tol: float = 1e-8) -> DataFrame:
    """One row per check: the source value, the summary value and whether they agree.

    ``summaries`` holds ``program_counts``, ``payee_counts``,
    ``program_amounts``, ``payee_amounts``, ``coverage_audit`` and
    ``metadata``. Amounts agree within ``rel_tol`` of the larger value, or
    when both are zero.
    """
    src = source.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        money_sum("amount").cast("double").alias("amount"),
    )
    parts = [
        src,
        *[
            summaries[name].agg(F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias(name))
            for name, column in (
                ("program_counts", "payment_count"),
                ("payee_counts", "payment_count"),
                ("program_amounts", "total_amount"),
                ("payee_amounts", "total_amount"),
            )
        ],
        summaries["coverage_audit"].filter(F.col("payment_year") == "Overall").agg(
            F.max("rows_with_census_tract").cast("double").alias("tract_rows")
        ),
        summaries["metadata"].agg(F.max("tract_row_total").cast("double").alias("tract_expected")),
    ]
    row = one_row(*parts)
    def check(name: str, expected: str, actual: str, is_amount: bool) -> Column:
        return F.struct(F.lit(name).alias("check"), F.col(expected).alias("expected"),
                        F.col(actual).alias("actual"), F.lit(is_amount).alias("is_amount"))

    checks = F.array(
        check("program_counts", "rows", "program_counts", False),
        check("payee_counts", "rows", "payee_counts", False),
        check("program_amounts", "amount", "program_amounts", True),
        check("payee_amounts", "amount", "payee_amounts", True),
        check("tract_rows", "tract_expected", "tract_rows", False),
    )
    rows = row.select(F.inline(checks))
    exp, act = F.col("expected"), F.col("actual")
    close = (F.abs(exp - act) <= F.lit(rel_tol) * F.greatest(F.abs(exp), F.abs(act))) | ((exp == 0) & (act == 0))
    ok = F.when(F.col("is_amount"), close).otherwise(exp == act)
    return rows.select("check", "expected", "actual", F.coalesce(ok, F.lit(False)).alias("ok"))


def summary_tables(df: DataFrame | None, cube: DataFrame | None = None,
                   tracts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine named summary tables, derived from one shared aggregate where possible.

    ``df`` holds classified, enriched payments after :func:`analysis_fields`.
    ``cube`` and ``tracts`` may be given already computed (for example stored
    once and read back) so that the nine tables do not each rescan ``df``.
    """
    cube = cube if cube is not None else summary_cube(df)
    tracts = tracts if tracts is not None else tract_measures(df)
    tables = {
        "program_counts": share_within(cube, "accounting_program_description", "count", pre_aggregated=True),
        "program_amounts": share_within(cube, "accounting_program_description", "amount", pre_aggregated=True),
        "payee_counts": share_within(cube, "payee_type", "count", pre_aggregated=True),
        "payee_amounts": share_within(cube, "payee_type", "amount", pre_aggregated=True),
        "state_amounts": state_amounts(cube, pre_aggregated=True),
        "overall_tract_count_summary": tracts.select("census_tract", "payment_count"),
        "overall_tract_amount_summary": tracts.select("census_tract", "total_amount"),
        "coverage_audit": coverage_audit(cube, pre_aggregated=True),
    }
    meta = one_row(
        cube.agg(F.sum("payment_count").cast("long").alias("source_row_total")),
        tracts.agg(F.coalesce(F.sum("payment_count"), F.lit(0)).cast("long").alias("tract_row_total")),
    )
    tables["metadata"] = meta
    return tables
