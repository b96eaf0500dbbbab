"""Join helpers: broadcast only behind a size check, key difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large table is returned unmarked and
    joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def pending_keys(keys: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Rows of ``keys`` whose ``key`` does not occur in ``done``."""
    return keys.join(done.select(key), key, "left_anti")
