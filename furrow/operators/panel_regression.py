"""Least squares with unit and period effects, and errors that allow for correlation within units.

The effects are removed from every column first, exactly and without a column
for each unit: means by unit, then period effects from one small system of
equations whose sums Spark computes. What remains is a regression on one
number for each row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOTHING_LEFT = 1e-9  # a treatment with a smaller sum of squares is explained by the effects


def remove_effects(panel: DataFrame, unit: str, period: str, columns: list[str]) -> DataFrame:
    """``panel`` with what remains of each column after a least-squares fit on unit and period effects.

    Units may lack periods. There may be a few thousand periods and any number
    of units; the driver solves a system with one equation for each period.
    """
    each = Window.partitionBy(unit)
    centred = panel.withColumns({c: F.col(c).cast("double") - F.avg(F.col(c).cast("double")).over(each) for c in columns}).checkpoint()
    sums = centred.groupBy(period).agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns]).orderBy(period).toPandas()
    at = {p: i for i, p in enumerate(sums[period])}
    system = np.diag(sums["n"].to_numpy(float))
    together = (
        centred.groupBy(unit).agg(F.collect_list(period).alias("p"))
        .select(F.explode("p").alias("a"), "p").select("a", F.explode("p").alias("b"), (1 / F.size("p")).alias("share"))
        .groupBy("a", "b").agg(F.sum("share").alias("share"))
    )
    for a, b, share in together.toLocalIterator():
        system[at[a], at[b]] -= share
    # The system leaves a common level open, so take the shortest solution.
    effects = np.linalg.lstsq(system, sums[columns].to_numpy(float), rcond=1e-10)[0] if len(sums) else np.empty((0, len(columns)))
    table = panel.sparkSession.createDataFrame(
        [(p, effects[i].tolist()) for p, i in at.items()], f"_period {dict(panel.dtypes)[period]}, _effects array<double>"
    )
    joined = centred.join(F.broadcast(table), F.col(period) == F.col("_period"))  # one row for each period
    effect = {c: F.get("_effects", F.lit(i)) for i, c in enumerate(columns)}
    return joined.withColumns({c: F.col(c) - (e - F.avg(e).over(each)) for c, e in effect.items()}).drop("_period", "_effects")


def treatment_estimates(panel: DataFrame, outcomes: list[str], treated: str, unit: str, period: str) -> DataFrame:
    """One row per outcome: ``estimate`` of the treatment, ``std_error``, ``observations`` and number of units ``units``.

    Fits outcome = unit effect + period effect + estimate * treated over all
    rows, equally weighted. Both values are null where the effects explain the
    treatment fully, as in an empty panel. ``treated`` is 0 or 1 (or a boolean).
    """
    rest = remove_effects(panel.select(unit, period, F.col(treated).cast("int").alias(treated), *outcomes), unit, period, [treated, *outcomes]).checkpoint()
    totals = rest.agg(F.sum(F.col(treated) ** 2).alias("left"), *[F.sum(F.col(treated) * F.col(y)).alias(y) for y in outcomes]).first()
    left = totals["left"] or 0.0
    estimates = {y: totals[y] / left if left > NOTHING_LEFT else None for y in outcomes}
    scores = [F.sum(F.col(treated) * (F.col(y) - F.lit(estimates[y]) * F.col(treated))).alias(y) for y in outcomes]
    by_unit = rest.groupBy(unit).agg(F.count("*").alias("rows"), *scores)
    n = F.count("*")
    sizes = by_unit.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("observations"), n.alias("units"), *[F.sum(F.col(y) ** 2).alias(y) for y in outcomes])
    spread = F.col("units") / F.nullif(F.col("units") - 1, F.lit(0))
    rows = [
        F.struct(
            F.lit(y).alias("outcome"), F.lit(estimates[y]).cast("double").alias("estimate"),
            (F.sqrt(spread * F.col(y)) / F.lit(left or None)).cast("double").alias("std_error"), "observations", "units",
        )
        for y in outcomes
    ]
    return sizes.select(F.inline(F.array(*rows)))
