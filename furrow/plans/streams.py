"""Streaming jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.payments import cached_lookup, reply_lookup
from furrow.plans.tables import scratch_dir
from furrow.sources.storage import run_folder
from furrow.streaming import enrich_stream

STREAM_COLUMNS = [
    "source_row", "address_geocode_key", "geocode_status", "address_latitude", "address_longitude",
    "census_tract", "is_po_box",
]


def incremental_enrich(
    spark: SparkSession,
    tables_dir: str,
    raw_stream: DataFrame,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Enrich a stream of raw payment rows until its input is used up, and return the result.

    The earlier run's cache in ``tables_dir`` is the starting lookup state;
    keys it lacks are answered from the stored replies, each key once over
    the whole stream. Give the same ``out_dir`` and ``checkpoint_dir`` again
    to resume a stopped run.
    """
    folder = out_dir or run_folder(scratch_dir(spark), "enrich-stream")
    # Every micro-batch reads the starting cache and the answer source; store
    # both once (in the shared checkpoint folder) instead of re-reducing the
    # cache and re-parsing every reply body in each batch.
    cache = cached_lookup(spark, tables_dir).checkpoint(eager=True)
    answers = reply_lookup(spark, tables_dir).checkpoint(eager=True)
    query = enrich_stream.start_incremental_enrich(
        raw_stream,
        cache,
        enrich_stream.answers_lookup(answers),
        folder,
        checkpoint_dir or f"{folder}/_checkpoint",
    )
    query.awaitTermination()
    return enrich_stream.read_enriched(spark, folder).select(*STREAM_COLUMNS)
