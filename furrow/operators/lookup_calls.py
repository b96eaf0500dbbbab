"""Sending address batches to a lookup service, with retries, inside Spark tasks.

The caller supplies the transport: a function that takes the text of one
request file (headerless CSV lines, see :func:`furrow.operators.enrich.request_lines`)
and returns ``(http_status, body)``. It runs on the executors, one request
batch per call. Batches are grouped by ``batch_no``; the number of
partitions caps how many calls run at once.

A call that raises, answers with a status other than 200, or returns a body
that is blank or markup is retried up to ``attempts`` times, with a pause
between tries. Every attempt becomes one row with the same columns as the
stored replies table, so the parsing and joining jobs work on live replies
and stored ones alike. A batch whose every attempt failed is not an error:
its addresses get the status ``batch_request_failed``, and the next run
tries them again.

Calls are side effects inside a lazy plan, and a retried task or a second
action would repeat them. :func:`send_batches` therefore stores each batch's
replies once, as soon as they arrive, and returns them read back from there.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import enrich
from furrow.operators.checks import require_columns
from furrow.sources.commits import commit_batch, committed_folders, read_committed

Transport = Callable[[str], tuple[int, str | None]]

REPLY_SCHEMA = ("reply_id long, request_set string, batch_no int, attempt int, http_status int, "
                "received_at timestamp, body string")

FAILED_STATUS = "batch_request_failed"


def usable_body(status: int, body: str | None) -> bool:
    """The rule of :func:`furrow.operators.enrich.successful_replies`, for one reply in Python."""
    text = (body or "").strip()
    return status == 200 and bool(text) and not text.startswith("<")


def _caller(transport: Transport, request_set: str, attempts: int, wait_seconds: float):
    def call(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("address_ordinal")
        batch_no = int(batch["batch_no"].iloc[0])
        text = "\n".join(batch["request_line"]) + "\n"
        rows = []
        for attempt in range(1, attempts + 1):
            try:
                status, body = transport(text)
            except Exception:  # a failed call is an attempt like a bad reply
                status, body = 0, None
            received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows.append((batch_no * 100 + attempt, request_set, batch_no, attempt, int(status), received, body))
            if usable_body(status, body):
                break
            if attempt < attempts and wait_seconds > 0:
                time.sleep(wait_seconds)
        return pd.DataFrame(rows, columns=["reply_id", "request_set", "batch_no", "attempt", "http_status",
                                           "received_at", "body"])

    return call


def batch_lookup(
    requests: DataFrame,
    transport: Transport,
    request_set: str = "payments",
    attempts: int = 3,
    wait_seconds: float = 3.0,
    max_concurrent: int = 4,
) -> DataFrame:
    """Send each request batch through ``transport``; one row per attempt.

    ``requests`` has ``address_id``, ``address_ordinal``, ``batch_no`` and
    ``request_line``. At most ``max_concurrent`` batches are in flight at
    once. ``reply_id`` is ``batch_no * 100 + attempt``. An empty input gives
    an empty table of the same schema.
    """
    require_columns(requests, ["address_ordinal", "batch_no", "request_line"], "lookup requests")
    spread = requests.select("address_ordinal", F.col("batch_no").cast("int").alias("batch_no"), "request_line")
    spread = spread.repartition(max_concurrent, "batch_no")
    return spread.groupBy("batch_no").applyInPandas(
        _caller(transport, request_set, attempts, wait_seconds), REPLY_SCHEMA
    )


def send_batches(requests: DataFrame, root: str, max_concurrent: int = 4, **call) -> DataFrame:
    """Send every batch of ``requests`` and store each one's replies under ``root`` as soon as they arrive.

    Each batch is a job and a commit of its own, with ``max_concurrent`` of them at
    once. A run that stops and starts again on the same ``root`` sends only
    the batches without stored replies. ``requests`` must be a stored table;
    ``call`` goes to :func:`batch_lookup`. Returns all stored replies.
    """
    spark = requests.sparkSession
    done = set(committed_folders(spark, root))
    batches = [r.batch_no for r in requests.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()]

    def send(batch_no: int) -> None:
        def write(folder: str) -> None:
            part = requests.filter(F.col("batch_no") == batch_no)
            batch_lookup(part, max_concurrent=1, **call).write.parquet(folder)

        commit_batch(spark, root, str(batch_no), write)

    with ThreadPoolExecutor(max_concurrent) as pool:
        sent = [pool.submit(send, b) for b in batches if str(b) not in done]
        try:
            for s in sent:
                s.result()
        except BaseException:
            pool.shutdown(cancel_futures=True)  # batches in flight are still stored
            raise
    stored = read_committed(spark, root)
    return stored if stored is not None else spark.createDataFrame([], REPLY_SCHEMA)


def failed_batch_keys(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Lookup rows with status ``batch_request_failed`` for the keys of exhausted batches."""
    failed = enrich.batch_failures(replies).select(F.col("batch_no").cast("long").alias("batch_no"))
    keys = requests.select(enrich.KEY, F.col("batch_no").cast("long").alias("batch_no"))
    rows = keys.join(failed, "batch_no", "left_semi").select(enrich.KEY)
    payload = {c: F.lit(None).cast(t) for c, t in (
        ("geocode_match_type", "string"), ("census_matched_address", "string"), ("address_latitude", "double"),
        ("address_longitude", "double"), ("census_tract", "string"))}
    return rows.select(enrich.KEY, F.lit(FAILED_STATUS).alias("geocode_status"),
                       *[v.alias(k) for k, v in payload.items()])

