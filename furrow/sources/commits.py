"""Commit records: which attempt of a named batch counts, decided once.

Every attempt of a batch writes to a folder of its own. The first to create
the batch's record wins; creating a file that must not exist yet is atomic on
HDFS and local file systems. Later attempts learn which folder counts, so a
batch that is sent again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.sources.storage import OutputExistsError


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def committed_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The counting folder of every committed batch under ``root``."""
    fs, at = _file_system(spark, f"{root}/commits")
    if not fs.exists(at):
        return {}
    records = [json.loads(row.value) for row in spark.read.text(f"{root}/commits").toLocalIterator()]
    return {r["batch"]: r["folder"] for r in records}


def committed_folder(spark: SparkSession, root: str, batch: str) -> str | None:
    """The counting folder of one batch, or None; opens that batch's record only."""
    fs, record = _file_system(spark, f"{root}/commits/{batch.encode().hex()}.json")
    if not fs.exists(record):
        return None
    return json.loads(spark.read.text(record.toString()).first().value)["folder"]


def commit_batch(spark: SparkSession, root: str, batch: str, write: Callable[[str], None]) -> bool:
    """Write a batch and commit it; False, with nothing written, if it is committed already.

    ``write`` gets a new folder. A crash before the record leaves a folder that
    nobody reads, and the batch can be sent again.
    """
    name = batch.encode().hex()
    fs, record = _file_system(spark, f"{root}/commits/{name}.json")
    if fs.exists(record):
        return False
    folder = f"{root}/batches/{name}-{uuid.uuid4().hex}"
    write(folder)
    try:
        out = fs.create(record, False)
    except Exception:
        if fs.exists(record):  # another attempt was first
            return False
        raise
    try:
        out.write(bytearray(json.dumps({"batch": batch, "folder": folder}).encode()))
    finally:
        out.close()
    return True


def read_committed(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of all committed batches, or None before the first commit.

    ``schema`` is needed for a partitioned batch that may have no rows.
    """
    folders = sorted(committed_folders(spark, root).values())
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders) if folders else None


def write_next_version(spark: SparkSession, root: str, write: Callable[[str], None], overwrite: bool = False) -> str:
    """Let ``write`` fill a new folder under ``root``, which then is the current version; returns that folder.

    Fails before anything is written if ``root`` has a version already, unless
    ``overwrite`` is set. The new version takes over at once when ``write``
    has returned; readers of the old one are not disturbed, and its files stay.
    """
    versions = len(committed_folders(spark, root))
    if versions and not overwrite:
        raise OutputExistsError(f"{root} has outputs already; set overwrite to replace them")
    if not commit_batch(spark, root, str(versions + 1), write):
        raise OutputExistsError(f"another run has written to {root} at the same time")
    return current_version(spark, root)


def write_version(outputs: Mapping[str, DataFrame], root: str, overwrite: bool = False) -> str:
    """Write named tables as the next version of ``root`` (see :func:`write_next_version`)."""

    def write(folder: str) -> None:
        for name, table in outputs.items():
            table.write.parquet(f"{folder}/{name}")

    return write_next_version(next(iter(outputs.values())).sparkSession, root, write, overwrite)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version written last, or None."""
    folders = committed_folders(spark, root)
    return folders[max(folders, key=int)] if folders else None
