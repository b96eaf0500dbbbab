"""Incremental enrichment of payment rows that arrive as a stream.

Each micro-batch of raw payment rows is ingested, and only the address keys
that no earlier batch (and no earlier run's cache) answered are looked up.
Their answers are appended to a lookup table that lives next to the output,
so the cache is carried from batch to batch and from run to run.

Restarts lose and repeat nothing, and nothing is ever deleted. Structured
Streaming's checkpoint replays an unfinished batch with the same id. Each
attempt of a batch writes to a folder of its own, and a commit record decides
once which attempt counts. A batch reads only the answers of the batches
before it, so every attempt of it finds the same pending keys and writes the
same rows.

Per batch the work is one anti-join of the batch's distinct keys against the
known answers, one join with the answer source for the pending keys, and one
join of the batch with all answers. A batch that arrives as one large file is
spread over all cores first. Every ``SNAPSHOT_BATCHES`` batches
the answers so far are merged into one table, so a batch opens a bounded
number of folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators import enrich, ingest
from furrow.operators.checks import DataCheckError
from furrow.sources.commits import commit_batch, committed_folder, read_committed
from furrow.sources.storage import spread_scan

KEY = enrich.KEY
BATCH = "batch_id"
SNAPSHOT_BATCHES = 50

# Columns of the enriched stream output.
OUTPUT_COLUMNS = [
    "source_row", KEY, "geocode_status", "geocode_match_type", "census_matched_address",
    "address_latitude", "address_longitude", "census_tract", "is_po_box",
]

# What a batch's rows need for that, besides the answers.
BATCH_COLUMNS = ["source_row", KEY, "address_street"]

LookupFn = Callable[[DataFrame], DataFrame]


def answers_lookup(answers: DataFrame) -> LookupFn:
    """A lookup function over a table of answers (one row per key, lookup columns).

    Pending keys without an answer come back as ``no_match``; the payload is
    kept only for ``matched`` answers.
    """

    def lookup(pending: DataFrame) -> DataFrame:
        return enrich.attach_outcomes(pending.select(KEY), answers).select(*enrich.LOOKUP_COLUMNS)

    return lookup


class IncrementalEnricher:
    """The ``foreachBatch`` function of the enrichment stream.

    ``out_dir`` receives three tables of committed batches: ``lookup`` (the
    answers found in each batch, one row per key over all batches),
    ``snapshots`` (all answers before a batch, every ``snapshot_batches``
    batches) and ``enriched`` (the enriched payment rows of each batch).
    ``cache`` holds the answers of an earlier run; its keys are never looked up
    again.
    """

    def __init__(self, cache: DataFrame, lookup: LookupFn, out_dir: str, snapshot_batches: int = SNAPSHOT_BATCHES):
        self.cache = cache.select(*enrich.LOOKUP_COLUMNS)
        self.lookup = lookup
        self.snapshot_batches = snapshot_batches
        out_dir = out_dir.rstrip("/")
        self.lookup_dir, self.snapshot_dir, self.enriched_dir = (f"{out_dir}/{t}" for t in ("lookup", "snapshots", "enriched"))

    def answer_folders(self, spark: SparkSession, before_batch: int) -> list[str]:
        """Where the answers of the batches before ``before_batch`` are: the last snapshot and the batches since."""
        since = max(before_batch - 1, 0) // self.snapshot_batches * self.snapshot_batches
        found = [committed_folder(spark, self.lookup_dir, str(b)) for b in range(since, before_batch)]
        if since:
            found.append(committed_folder(spark, self.snapshot_dir, str(since)))
        return [f for f in found if f]

    def known_answers(self, spark: SparkSession, before_batch: int) -> DataFrame:
        """The cache plus every answer stored by batches before ``before_batch``."""
        folders = self.answer_folders(spark, before_batch)
        if not folders:
            return self.cache
        return self.cache.unionByName(spark.read.parquet(*folders).select(*enrich.LOOKUP_COLUMNS))

    def __call__(self, raw_batch: DataFrame, batch_id: int) -> None:
        spark, batch = raw_batch.sparkSession, str(batch_id)
        if committed_folder(spark, self.enriched_dir, batch):
            return
        if batch_id and batch_id % self.snapshot_batches == 0:
            folders = self.answer_folders(spark, batch_id)
            merged = spark.read.parquet(*folders).select(*enrich.LOOKUP_COLUMNS)
            commit_batch(spark, self.snapshot_dir, batch, lambda folder: merged.write.parquet(folder))
        # The batch is read twice (its keys, then its rows); keep what both passes need.
        rows = ingest.ingest_payments(spread_scan(raw_batch, "source_row")).select(*BATCH_COLUMNS).persist()
        known = self.known_answers(spark, batch_id)
        keys = rows.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
        found = self.lookup(keys.join(known.select(KEY), KEY, "left_anti")).withColumn(BATCH, F.lit(batch_id).cast("long"))
        commit_batch(spark, self.lookup_dir, batch, lambda folder: found.write.parquet(folder))
        new = spark.read.parquet(committed_folder(spark, self.lookup_dir, batch))
        answers = known.unionByName(new.select(*enrich.LOOKUP_COLUMNS))
        enriched = enrich.attach_lookup(rows, answers).select(*OUTPUT_COLUMNS)
        commit_batch(spark, self.enriched_dir, batch, lambda folder: enriched.write.parquet(folder))
        rows.unpersist()


def start_incremental_enrich(
    raw_stream: DataFrame,
    cache: DataFrame,
    lookup: LookupFn,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the enrichment stream over ``raw_stream`` (raw payment rows).

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running on new input. Restarting with the same
    ``checkpoint_dir`` and ``out_dir`` resumes after the last finished batch.
    """
    writer = raw_stream.writeStream.foreachBatch(IncrementalEnricher(cache, lookup, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched rows of every finished batch."""
    table = read_committed(spark, f"{out_dir.rstrip('/')}/enriched")
    if table is None:
        raise DataCheckError(f"no finished batch in {out_dir}")
    return table.select(*OUTPUT_COLUMNS)


def read_lookup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answers found by the stream, with the batch that found each."""
    table = read_committed(spark, f"{out_dir.rstrip('/')}/lookup")
    if table is None:
        raise DataCheckError(f"no finished batch in {out_dir}")
    return table
