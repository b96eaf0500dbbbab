"""Data checks shared by the stages: required columns, null guards, row preservation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(RuntimeError):
    """A stage input or output broke one of its guarantees."""


def require_columns(df: DataFrame, names: Iterable[str], label: str = "input") -> DataFrame:
    """Fail with one error that names every missing column."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise DataCheckError(f"{label} is missing required columns: {', '.join(missing)}")
    return df


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates that have disjoint columns into a single row.

    The parts are stacked by name and folded with ``max``, which keeps each
    column's only non-null value. No join is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = []
    for p in parts:
        names += [c for c in p.columns if c not in names]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def code_length_check(df: DataFrame, col: str, width: int = 11) -> DataFrame:
    """One row: non-null codes, codes whose length is not ``width``, and ok."""
    return df.filter(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_tracts"),
        F.count_if(F.length(col) != width).alias("n_bad"),
    ).withColumn("ok", F.col("n_bad") == 0)


def row_preservation(input_ids: DataFrame, stages: dict[str, DataFrame], id_col: str = "source_row") -> DataFrame:
    """Per stage: input and output rows, ids lost, ids added or repeated, and ok.

    Ids of the input and of every stage output are stacked and counted per
    (stage, id) in one aggregation, so no join of the large tables is needed.
    """
    stacked = None
    for stage, out in stages.items():
        part = input_ids.select(F.lit(stage).alias("stage"), F.col(id_col).alias("_id"),
                                F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
            out.select(F.lit(stage).alias("stage"), F.col(id_col).alias("_id"),
                       F.lit(0).alias("_in"), F.lit(1).alias("_out")))
        stacked = part if stacked is None else stacked.unionByName(part)
    per_id = stacked.groupBy("stage", "_id").agg(F.sum("_in").alias("n_in"), F.sum("_out").alias("n_out"))
    result = per_id.groupBy("stage").agg(
        F.sum("n_in").cast("long").alias("input_rows"),
        F.sum("n_out").cast("long").alias("output_rows"),
        F.count_if((F.col("n_in") > 0) & (F.col("n_out") == 0)).alias("missing_ids"),
        F.count_if((F.col("n_out") > 0) & ((F.col("n_in") == 0) | (F.col("n_out") > 1))).alias("extra_ids"),
    )
    return result.withColumn(
        "ok",
        (F.col("input_rows") == F.col("output_rows")) & (F.col("missing_ids") == 0) & (F.col("extra_ids") == 0),
    )


def null_checks(classified: DataFrame, type_col: str = "payee_type", year_col: str = "payment_year") -> DataFrame:
    """One row: rows with a null type, rows with a year, and ok (so empty input fails)."""
    return classified.agg(
        F.count_if(F.col(type_col).isNull()).alias("null_type_rows"),
        F.count(year_col).alias("dated_rows"),
    ).withColumn("ok", (F.col("null_type_rows") == 0) & (F.col("dated_rows") > 0))


def assert_ok(check: DataFrame, label: str, ok_col: str = "ok") -> DataFrame:
    """Run a check table and raise :class:`DataCheckError` when a row is not ok."""
    failing = check.filter(~F.coalesce(F.col(ok_col), F.lit(False))).limit(20).collect()
    if failing:
        raise DataCheckError(f"{label} failed: {[r.asDict() for r in failing]}")
    return check
