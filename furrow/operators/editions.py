"""Two editions of the payment rows: what changed, and totals brought up to date from that alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import clean_text, match_name, parse_amount
from furrow.operators.ingest import RAW_PAYMENT_COLUMNS, payment_day
from furrow.operators.summaries import MISSING_STATE, money_sum

GROUP = ["payment_year", "state_abbreviation"]
COPIES = "copies"


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one edition has, as clean text: ``copies`` is negative for removed and positive for added ones.

    Editions number and order their rows anew, so only content counts. A row
    that the old edition has three times and the new one once is removed twice.
    """
    def rows(edition: DataFrame, sign: int) -> DataFrame:
        # One function over all cells: code written out for each would be too long for the JVM to compile.
        cells = F.transform(F.array(*[F.col(c).cast("string") for c in RAW_PAYMENT_COLUMNS]), clean_text)
        return edition.select(cells.alias("cells"), F.lit(sign).alias(COPIES))

    both = rows(old, -1).union(rows(new, 1))
    changed = both.groupBy("cells").agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)
    return changed.select(*[F.col("cells")[i].alias(c) for i, c in enumerate(RAW_PAYMENT_COLUMNS)], COPIES)


def _totals(raw: DataFrame, *by: str) -> DataFrame:
    """Payment rows and dollars per payment year, mailing state and the columns ``by``.

    Rows are added up by their date and state as written first, so that each
    spelling is read once and not in every row.
    """
    amounts = raw.withColumn("amount", parse_amount("disbursement_amount"))
    spelled = amounts.groupBy("payment_date", "state_abbreviation", *by).agg(F.count("*").alias("payment_count"), money_sum().alias("total_amount"))
    state = F.coalesce(match_name("state_abbreviation"), F.lit(MISSING_STATE))
    return spelled.groupBy(F.year(payment_day(raw)).alias("payment_year"), state.alias("state_abbreviation"), *by).agg(
        F.sum("payment_count").alias("payment_count"), F.sum("total_amount").cast("decimal(38,2)").alias("total_amount")
    )


def state_totals(raw: DataFrame) -> DataFrame:
    """Payment rows and dollars, exact to the cent, per payment year and mailing state."""
    return _totals(raw)


def update_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` of the old edition carried on to the new one by the rows of :func:`changed_rows`.

    Gives the old and new count and dollars of every group that either edition
    has, and its ``rows_removed`` and ``rows_added``. A group without rows in
    one of them has zeros there.
    """
    old = totals.select(*GROUP, F.col("payment_count").alias("old_count"), F.col("total_amount").alias("old_amount"))
    copies = F.col(COPIES)
    rows = F.col("payment_count") * F.abs(copies)
    moved = _totals(changes, COPIES).select(
        *GROUP, F.when(copies < 0, rows).alias("rows_removed"), F.when(copies > 0, rows).alias("rows_added"),
        (F.col("total_amount") * copies.cast("decimal(20,0)")).cast("decimal(38,2)").alias("moved_amount"),
    )
    names = ["old_count", "old_amount", "rows_removed", "rows_added", "moved_amount"]
    both = old.unionByName(moved, allowMissingColumns=True).groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return both.select(
        *GROUP, "rows_removed", "rows_added", "old_count", "old_amount",
        (F.col("old_count") - F.col("rows_removed") + F.col("rows_added")).alias("new_count"),
        (F.col("old_amount") + F.col("moved_amount")).cast("decimal(38,2)").alias("new_amount"),
    )


def totals_check(updated: DataFrame, new: DataFrame) -> DataFrame:
    """Every group with its updated totals beside those of the new edition, and whether they agree: ``ok``."""
    names = ["new_count", "new_amount"]
    fresh = state_totals(new).select(*GROUP, *[F.col(c).alias(f"fresh_{c}") for c in ("payment_count", "total_amount")])
    both = updated.select(*GROUP, *names).unionByName(fresh, allowMissingColumns=True).groupBy(*GROUP).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*names, "fresh_payment_count", "fresh_total_amount")]
    )
    return both.withColumn("ok", (F.col("new_count") == F.col("fresh_payment_count")) & (F.col("new_amount") == F.col("fresh_total_amount")))
