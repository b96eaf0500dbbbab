"""Reading the input tables of a run from one folder of Parquet tables.

A run's folder holds ``farm_payments``, ``geocode_cache``,
``geocoder_replies``, ``payee_overrides``, ``tract_boundaries``,
``tract_panel``, ``sba_loans``, ``lookup_requests``, ``loan_replies`` and
``loan_cache``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.checks import DataCheckError
from furrow.session import ensure_checkpoint_dir, make_python_importable
from furrow.sources.storage import spread_scan


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read one input table; a missing table is an error that names it.

    A Parquet file is split by row groups only, so a table stored as one
    large row group scans in a single task, and every per-row expression
    after the scan (cleaning, parsing, rule matching) would run in that one
    task. When the scan has fewer partitions than ``min_partitions`` (the
    cluster's default parallelism unless given), the rows are spread over
    that many partitions by a hash of the table's first column (the row id
    or key of every input table), which needs no sort, unlike a round-robin
    spread. A table stored as many files or row groups scans in parallel
    already and is returned as read.

    Also prepares the session for the jobs: Python workers can import this
    package, and a checkpoint folder is available.
    """
    make_python_importable(spark)
    ensure_checkpoint_dir(spark)
    path = table_path(tables_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise DataCheckError(f"input table {name!r} not found at {path}") from exc
        raise
    return spread_scan(df, df.columns[0], min_partitions)


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints there. It must be set on
    the session (or with ``SparkContext.setCheckpointDir``) before a job that
    needs it runs.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")
