"""Stage storage: typed hand-off tables, guarded writes, table bundles and CSV audits.

Every stage of a run stores its typed output as Parquet and the next stage
reads it back, so a rerun of one stage never recomputes the ones before it
and each stage starts from a plan with short lineage. Paths may be on any
file system Hadoop can reach (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.checks import DataCheckError


class OutputExistsError(DataCheckError):
    """A write found an existing output; outputs are never replaced, so each run writes to a new folder."""


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop path."""
    return _fs_path(spark, path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def run_folder(base: str, label: str) -> str:
    """A new folder name under ``base`` for one run of a job."""
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def spread_scan(df: DataFrame, by: str, min_partitions: int | None = None) -> DataFrame:
    """The rows of a scan over at least ``min_partitions`` partitions, by default one for every core.

    A scan with fewer is dealt out by a hash of the column ``by``; any other
    stays as it is.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted, by) if df.rdd.getNumPartitions() < wanted else df


# Stage hand-off -----------------------------------------------------------------


def store_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage's typed table as Parquet to a new ``path`` and return it read back from storage.

    An existing ``path`` is an error: a stored stage is never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_stage(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """Read a stored stage table; a missing one is an error that names the stage."""
    if not path_exists(spark, path):
        raise DataCheckError(f"stage input {label or path!r} not found at {path}")
    return spark.read.parquet(path)


# Guarded writes -------------------------------------------------------------------


def existing_outputs(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    return [p for p in paths if path_exists(spark, p)]


def guarded_write(
    outputs: Mapping[str, DataFrame],
    fmt: str = "parquet",
    check_paths: Iterable[str] = (),
    spark: SparkSession | None = None,
) -> list[str]:
    """Write every ``path -> table`` of one stage, or none of them.

    All targets, and any further ``check_paths`` the caller will write
    itself, are checked before anything is written: if any exists, the call
    fails and leaves every target as it was. Outputs are never replaced;
    write a rerun's outputs to a new folder (see :func:`run_folder`).
    Returns the written paths.
    """
    targets = [*outputs, *check_paths]
    if not targets:
        return []
    spark = spark or next(iter(outputs.values())).sparkSession
    found = existing_outputs(spark, targets)
    if found:
        raise OutputExistsError(f"outputs already exist (write this run to a new folder): {', '.join(found)}")
    for path, df in outputs.items():
        df.write.mode("errorifexists").format(fmt).save(path)
    return list(outputs)


# Table bundles ---------------------------------------------------------------------


def bundle_paths(folder: str, names: Iterable[str]) -> dict[str, str]:
    return {n: f"{folder.rstrip('/')}/{n}" for n in names}


def write_bundle(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Store named tables as one Parquet folder each under ``folder`` (guarded)."""
    paths = bundle_paths(folder, tables)
    guarded_write({paths[n]: df for n, df in tables.items()})
    return paths


def load_bundle(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read a stored bundle; one error names every missing table."""
    paths = bundle_paths(folder, names)
    missing = [n for n, p in paths.items() if not path_exists(spark, p)]
    if missing:
        raise DataCheckError(f"summary bundle at {folder} is missing tables: {', '.join(missing)}")
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def manifest(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", **options: str) -> DataFrame:
    """One row per stored table: its name, path and row count, read back from storage.

    Paths ending in ``.csv`` are read as CSV with a header; the others in ``fmt``.
    """
    def read(p: str) -> DataFrame:
        if p.endswith(".csv") and fmt != "csv":
            return spark.read.option("header", True).option("escape", '"').csv(p)
        return spark.read.format(fmt).options(**options).load(p)

    parts = [
        read(p).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(p).alias("path"), "n_rows")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# CSV audits ---------------------------------------------------------------------------


def csv_parts(df: DataFrame, path: str, null_token: str = "NA") -> str:
    """Write a table of any size as a new folder of CSV files, each with a header."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", null_token)
       .option("emptyValue", "").option("escape", '"').csv(path))
    return path


def audit_csv(df: DataFrame, path: str, null_token: str = "NA") -> str:
    """Write a bounded audit table as one CSV file with a header.

    Audits are small by construction (a row per status, type or tract), so
    the table is gathered into one task to make a single file; tables that
    grow with the input go to :func:`csv_parts`. Nulls are written as ``null_token``. An existing file is never replaced;
    write each run's audits into a new folder (see :func:`run_folder`).
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise OutputExistsError(f"audit file already exists: {path}")
    staging = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (df.coalesce(1).write.mode("errorifexists")
       .option("header", True).option("nullValue", null_token).option("emptyValue", "")
       .option("escape", '"').csv(staging))
    fs, staging_path = _fs_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise DataCheckError(f"expected one CSV part for {path}, found {len(parts)}")
    if not fs.rename(parts[0], _fs_path(spark, path)[1]):
        raise DataCheckError(f"could not move the CSV part to {path}")
    fs.delete(staging_path, True)
    return path


def read_audit_csv(spark: SparkSession, path: str, null_token: str = "NA") -> DataFrame:
    """Read an audit CSV written by :func:`audit_csv`, all columns as text."""
    return (spark.read.option("header", True).option("nullValue", null_token)
            .option("escape", '"').csv(path))
