"""How large payments are: stored distributions that answer for any group of them.

Each distribution is a sketch of bounded size. Sketches of parts merge into
that of the whole, so states, programs or everything need no second look at the
payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import pad_code
from furrow.plans.payments import ingested_payments
from furrow.plans.tables import scratch_dir
from furrow.sources import storage

CELL = ["state_fsa_code", "county_fsa_code", "accounting_program_description"]
LEVELS = {"county_program": CELL, "county": CELL[:2], "state": CELL[:1], "program": CELL[2:], "all": []}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_ITEMS = 1600  # ranks are off by a quarter of a percentage point at most, in 99 of 100 sketches


def size_distributions(payments: DataFrame, by: list[str], amount: str = "amount") -> DataFrame:
    """One distribution of the non-null amounts for each group: ``payment_count`` and ``sizes``, a binary sketch."""
    known = payments.where(F.col(amount).isNotNull())
    return known.groupBy(*by).agg(F.count("*").alias("payment_count"), F.kll_sketch_agg_double(amount, F.lit(SKETCH_ITEMS)).alias("sizes"))


def merge_distributions(stored: DataFrame, by: list[str]) -> DataFrame:
    """The distributions of larger groups, from those of their parts."""
    merged = stored.groupBy(*by).agg(F.sum("payment_count").alias("payment_count"), F.kll_merge_agg_double("sizes", F.lit(SKETCH_ITEMS)).alias("sizes"))
    return merged.where("payment_count > 0")


def quantile_columns(distributions: DataFrame) -> DataFrame:
    """``sizes`` replaced by the amounts at the ranks of ``QUANTILES``, each an amount that occurs in the group."""
    found = {name: F.kll_sketch_get_quantile_double("sizes", F.lit(rank)) for name, rank in QUANTILES.items()}
    return distributions.withColumns(found).drop("sizes")


def payment_size_distribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amounts at four ranks by county and program, and for counties, states, programs and all payments.

    Writes one distribution per county and program to ``county_programs`` in
    ``out_dir`` or a new folder; all rows come from that table. A null code or
    program is a value of its own; columns that don't belong to a level are null.
    """
    payments = ingested_payments(spark, tables_dir).withColumns(
        {"state_fsa_code": pad_code("state_fsa_code", 2), "county_fsa_code": pad_code("county_fsa_code", 3)}
    )
    folder = out_dir or storage.run_folder(scratch_dir(spark), "payment-sizes")
    stored = storage.store_stage(size_distributions(payments, CELL), f"{folder.rstrip('/')}/county_programs")
    levels = None
    for level, by in LEVELS.items():
        part = quantile_columns(stored if by == CELL else merge_distributions(stored, by))
        part = part.select(
            F.lit(level).alias("level"), *[F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in CELL], "payment_count", *QUANTILES
        )
        levels = part if levels is None else levels.unionByName(part)
    return levels
