"""Session helpers: a configured SparkSession and making the package importable on workers."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE_ROOT = str(Path(__file__).resolve().parent.parent)

# Settings the payment jobs rely on: adaptive execution (runtime broadcast
# choice, partition coalescing and skew splitting), UTC dates, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def make_python_importable(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package (used by the pandas functions).

    Adds the package's parent folder to the ``PYTHONPATH`` that Spark passes
    to the Python workers it starts. On a cluster, ship the package with
    ``--py-files`` or install it on the executors instead.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])
    return spark


def build_session(master: str | None = None, app_name: str = "furrow", **conf: str) -> SparkSession:
    """A SparkSession with the settings above plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return make_python_importable(builder.getOrCreate())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When none is set and Spark runs in local mode, a fresh folder under the
    system temporary folder is created and set. On a cluster the setting must
    name a shared folder, so a missing one is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="furrow-checkpoint-")
    sc.setCheckpointDir(path)
    return path
