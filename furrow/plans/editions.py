"""Taking in a corrected edition of the payment workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import checks, editions
from furrow.plans.tables import scratch_dir
from furrow.sources import storage


def take_in_edition(old: DataFrame, new: DataFrame, out_dir: str | None = None, totals_path: str | None = None) -> DataFrame:
    """Bring the stored yearly state totals up to date with a corrected edition, from the changed rows alone.

    ``totals_path`` holds the old edition's totals (``state_totals`` of an
    earlier run); without it they are computed and stored first. Writes
    ``changed_rows`` (removed and added rows) and ``state_totals`` (the new
    ones) to ``out_dir`` or a new folder, after checking them against the new
    edition.
    """
    spark = old.sparkSession
    folder = (out_dir or storage.run_folder(scratch_dir(spark), "edition")).rstrip("/")
    if totals_path is None:
        totals_path = f"{folder}/old_state_totals"
        storage.store_stage(editions.state_totals(old), totals_path)
    changes = storage.store_stage(editions.changed_rows(old, new), f"{folder}/changed_rows")
    updated = editions.update_totals(storage.load_stage(spark, totals_path, "state totals"), changes).checkpoint()
    checks.assert_ok(editions.totals_check(updated, new), "updated state totals")
    kept = updated.where("new_count > 0").select(*editions.GROUP, F.col("new_count").alias("payment_count"), F.col("new_amount").alias("total_amount"))
    storage.store_stage(kept, f"{folder}/state_totals")
    return updated.select(
        *editions.GROUP, "rows_removed", "rows_added", F.col("old_amount").cast("double").alias("old_amount"),
        F.col("new_amount").cast("double").alias("new_amount"), "new_count",
    )
