"""Address enrichment: deduplicate, batch, parse lookup replies and join answers back.

The lookup service answers batches of addresses with CSV text. This module
does everything around the service: it reduces payments to distinct
addresses, removes addresses answered by an earlier run, plans request
batches, turns stored reply bodies into one row per answered address, merges
cached and new answers into the next run's lookup table, and attaches the
answers to the payments. Calling the service itself is in
:mod:`furrow.operators.lookup_calls`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import has_text, is_po_box, split_coordinates, tract_geoid
from furrow.operators.checks import one_row, require_columns
from furrow.operators.joins import broadcast_if_small, pending_keys
from furrow.operators.ordering import dense_ids

KEY = "address_geocode_key"

# Payload columns of a lookup answer, in table order.
PAYLOAD_COLUMNS = [
    "geocode_match_type",
    "census_matched_address",
    "address_latitude",
    "address_longitude",
    "census_tract",
]
LOOKUP_COLUMNS = [KEY, "geocode_status", *PAYLOAD_COLUMNS]

REQUEST_COLUMNS = ["address_id", "address_street", "address_city", "address_state", "address_zip5"]

# Statuses a reply line may carry; anything else is not an answer line.
REPLY_STATUSES = ("Match", "No_Match", "Tie")

REPLY_TASKS_PER_CORE = 4

# Twelve fields of a reply line: request id, input address, status, match
# type, matched address, "lon,lat", line id, side, state, county, tract, block.
_REPLY_SCHEMA = (
    "request_id string, input_address string, match_status string, match_type string, "
    "matched_address string, coordinates string, line_id string, side string, "
    "state_code string, county_code string, tract_code string, block_code string"
)
_REPLY_FIELDS = [f.split()[0] for f in _REPLY_SCHEMA.split(", ")]


# Replies -------------------------------------------------------------------


def successful_replies(replies: DataFrame) -> Column:
    """Condition for a usable reply: HTTP 200 and a body that is not blank or markup."""
    return (F.col("http_status") == 200) & has_text("body", but_not_first="<")


def reply_parse(replies: DataFrame) -> DataFrame:
    """One row per answer line of the usable replies.

    Each non-blank body line is a CSV record with double-quoted fields and
    doubled inner quotes; empty and ``NULL`` fields are null and missing
    fields are null. Only lines with a request id and a known status are
    kept. Coordinates come from field 6 (longitude first); the tract id is
    built from fields 9 to 11 and is null unless the status is ``Match``.

    A reply answers thousands of addresses, so even one small file of replies
    is much work; they are dealt out to all cores before they are read.
    """
    require_columns(replies, ["reply_id", "request_set", "http_status", "body", "received_at"], "replies")
    replies = replies.repartition(REPLY_TASKS_PER_CORE * replies.sparkSession.sparkContext.defaultParallelism, "reply_id")
    good = replies.filter(successful_replies(replies))
    lines = good.select(
        "reply_id",
        "request_set",
        "received_at",
        F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("line_no", "line"),
    ).filter(has_text("line"))
    # Made columns by a generator, which filters on them don't pass: they would read the line anew for each field they use.
    record = F.from_csv(F.col("line"), _REPLY_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = lines.select("reply_id", "request_set", "received_at", "line_no", F.inline(F.array(record)))
    fields = {f: F.when(~F.col(f).isin("", "NULL"), F.col(f)) for f in _REPLY_FIELDS}
    typed = parsed.select("reply_id", "request_set", "received_at", "line_no", *[v.alias(k) for k, v in fields.items()])
    typed = typed.filter(F.col("request_id").isNotNull() & F.col("match_status").isin(*REPLY_STATUSES))
    matched = F.col("match_status") == "Match"
    lon, lat = split_coordinates("coordinates")
    return typed.select(
        "reply_id",
        "request_set",
        "request_id",
        "input_address",
        "match_status",
        F.when(matched, "matched").otherwise("no_match").alias("geocode_status"),
        "match_type",
        "matched_address",
        lon.alias("longitude"),
        lat.alias("latitude"),
        tract_geoid("state_code", "county_code", "tract_code", matched).alias("census_tract"),
        "received_at",
        "line_no",
    )


def latest_answers(parsed: DataFrame, request_set: str, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """One line per input address of ``request_set``: the one from the latest reply.

    Ties on the receive time go to the larger reply id, then the later line.
    ``statuses`` keeps only lines with those reply statuses before choosing.
    """
    lines = parsed.filter((F.col("request_set") == request_set) & F.col("input_address").isNotNull())
    if statuses:
        lines = lines.filter(F.col("match_status").isin(*statuses))
    payload = ["match_status", "geocode_status", "match_type", "matched_address", "longitude", "latitude",
               "census_tract", "reply_id", "request_id"]
    latest = lines.groupBy("input_address").agg(
        F.max_by(F.struct(*payload), F.struct("received_at", "reply_id", "line_no")).alias("a")
    )
    return latest.select("input_address", "a.*")


def answers_as_lookup(answers: DataFrame) -> DataFrame:
    """Lookup rows (key, status, payload) from latest answer lines; payload only when matched."""
    matched = F.col("geocode_status") == "matched"
    return answers.select(
        F.col("input_address").alias(KEY),
        "geocode_status",
        F.when(matched, F.col("match_type")).alias("geocode_match_type"),
        F.when(matched, F.col("matched_address")).alias("census_matched_address"),
        F.when(matched, F.col("latitude")).alias("address_latitude"),
        F.when(matched, F.col("longitude")).alias("address_longitude"),
        F.when(matched, F.col("census_tract")).alias("census_tract"),
    )


# Cache ---------------------------------------------------------------------


def lookup_cache(
    previous: DataFrame,
    keep_statuses: tuple[str, ...] = ("matched", "no_match"),
    refresh: bool = False,
    require_coordinates: bool = False,
) -> DataFrame:
    """The reusable answers of an earlier run, one row per key.

    Keeps rows whose status is in ``keep_statuses`` (drop ``no_match`` to
    retry those addresses) and, per key, the row with the latest
    ``cached_at``. When two differing rows share the latest time, a match
    beats a miss and then the greatest payload wins, so filled fields beat
    nulls and the choice never depends on partitioning. A table without the lookup
    columns, or ``refresh=True``, gives an empty cache. With
    ``require_coordinates`` only answers that carry both coordinates are
    reused, so every other address is looked up again.
    """
    if refresh or any(c not in previous.columns for c in LOOKUP_COLUMNS):
        return previous.sparkSession.createDataFrame([], _lookup_schema())
    kept = previous.filter(F.col("geocode_status").isin(*keep_statuses))
    if require_coordinates:
        kept = kept.filter(F.col("address_latitude").isNotNull() & F.col("address_longitude").isNotNull())
    order = F.col("cached_at") if "cached_at" in previous.columns else F.lit(None)
    latest = kept.groupBy(KEY).agg(
        F.max_by(F.struct(*LOOKUP_COLUMNS[1:]), F.struct(order, F.col("geocode_status") == "matched", *PAYLOAD_COLUMNS)).alias("r")
    )
    return latest.select(KEY, "r.*")


def _lookup_schema() -> str:
    return (
        f"{KEY} string, geocode_status string, geocode_match_type string, census_matched_address string, "
        "address_latitude double, address_longitude double, census_tract string"
    )


# Distinct addresses and batches ---------------------------------------------


def unique_addresses(ingested: DataFrame, order_col: str = "source_row", prefix: str = "ADDR_") -> DataFrame:
    """One row per distinct address key, numbered by first appearance.

    The key's first row (smallest ``order_col``) supplies the street as spelled
    and the upper-case city, state and ZIP5; ``n_rows`` counts all its rows.
    Partial aggregation runs before the shuffle, so a key that holds a large
    share of the rows costs one partial row per input partition.
    """
    ready = ingested.filter(F.col(KEY).isNotNull())
    firsts = ready.groupBy(KEY).agg(
        F.min(order_col).alias("_first_row"),
        F.min_by(F.struct(*REQUEST_COLUMNS[1:]), F.col(order_col)).alias("_first"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    firsts = firsts.checkpoint(eager=True)
    numbered = dense_ids(firsts, "_first_row", "address_ordinal")
    return numbered.select(
        F.concat(F.lit(prefix), F.col("address_ordinal").cast("string")).alias("address_id"),
        "address_ordinal",
        KEY,
        "_first.*",
        "n_rows",
    )


def pending_addresses(addresses: DataFrame, done: DataFrame) -> DataFrame:
    """Distinct addresses whose key has no answer in ``done`` (ids assigned before removal)."""
    return pending_keys(addresses, done, KEY)


def batch_assign(pending: DataFrame, size: int = 10_000) -> DataFrame:
    """Add ``batch_no`` = ceiling(position / size), positions 1-based in ordinal order."""
    positioned = dense_ids(pending, "address_ordinal", "_position")
    return positioned.withColumn("batch_no", F.ceil(F.col("_position") / F.lit(size)).cast("long")).drop(
        "_position"
    )


def batch_plan(assigned: DataFrame) -> DataFrame:
    """One row per batch: address count and first and last ordinal."""
    return assigned.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.min("address_ordinal").alias("first_ordinal"),
        F.max("address_ordinal").alias("last_ordinal"),
    )


def request_lines(assigned: DataFrame, columns: list[str] = REQUEST_COLUMNS) -> DataFrame:
    """Headerless CSV request record per address: every field quoted, inner quotes doubled."""
    quoted = [
        F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""')),
                 F.lit('"'))
        for c in columns
    ]
    return assigned.select("address_id", "batch_no", F.concat_ws(",", *quoted).alias("request_line"))


def preflight_sample(pending: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pending addresses with the smallest ordinals (a bounded top-k)."""
    return pending.orderBy("address_ordinal").limit(n)


def attach_outcomes(requests: DataFrame, answers_lookup: DataFrame) -> DataFrame:
    """Every request with an outcome: its answer, or ``no_match`` when none came back."""
    joined = requests.join(answers_lookup, KEY, "left")
    return joined.withColumn("geocode_status", F.coalesce(F.col("geocode_status"), F.lit("no_match")))


def preflight_report(pending: DataFrame, answers_lookup: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` pending addresses beside their lookup outcomes."""
    sample = preflight_sample(pending, n)
    relevant = answers_lookup.join(F.broadcast(sample.select(KEY)), KEY, "left_semi")
    out = attach_outcomes(sample, relevant)
    return out.select(
        *REQUEST_COLUMNS, "geocode_status", "census_matched_address", "address_latitude", "address_longitude",
        "census_tract", "address_ordinal",
    )


def batch_failures(replies: DataFrame) -> DataFrame:
    """Batches with no usable reply among all their attempts."""
    ok = successful_replies(replies)
    per_batch = replies.groupBy("request_set", "batch_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(ok).alias("_any_ok"),
        F.max_by("http_status", F.struct("received_at", "reply_id")).alias("last_http_status"),
    )
    return per_batch.filter(~F.col("_any_ok")).select(
        "request_set", "batch_no", "attempts", "last_http_status", F.lit("batch_request_failed").alias("reason")
    )


def failed_requests(requests: DataFrame, replies: DataFrame, request_set: str) -> DataFrame:
    """Addresses of ``request_set`` none of whose request batches succeeded: ``input_address``.

    A request names the last reply of its batch (``last_reply_id``); the batch
    succeeded if that reply is there and usable.
    """
    good = replies.filter(successful_replies(replies)).select(F.col("reply_id").alias("last_reply_id"), F.lit(True).alias("_ok"))
    sent = requests.filter(F.col("request_set") == request_set).join(good, "last_reply_id", "left")
    return (
        sent.groupBy("input_address")
        .agg(F.count("_ok").alias("_ok"))
        .filter(F.col("_ok") == 0)
        .select("input_address")
    )


# Lookup table and join back ---------------------------------------------------


def lookup_table(cache: DataFrame, pending: DataFrame, answers_lookup: DataFrame) -> DataFrame:
    """The next run's lookup table: cached rows, then one row per pending key.

    ``pending`` was computed against ``cache``, so the two key sets are
    disjoint and a union suffices; a cached key keeps its cached row even when
    a reply also answers it. A pending key with no answer is ``no_match``.
    """
    cached = cache.select(*LOOKUP_COLUMNS).withColumn("origin", F.lit("cached"))
    new = attach_outcomes(pending.select(KEY), answers_lookup).select(*LOOKUP_COLUMNS).withColumn(
        "origin", F.lit("new")
    )
    return cached.unionByName(new)


def resolve_lookup(cache: DataFrame, answers_lookup: DataFrame) -> DataFrame:
    """One answer per key: the cached row when there is one, else the reply answer.

    Equivalent to :func:`lookup_table` for joining back (a pending key without
    an answer is simply absent and resolves to ``no_match``), but it needs no
    pass over the payments to find the pending keys.
    """
    both = cache.select(*LOOKUP_COLUMNS, F.lit(0).alias("_priority")).unionByName(
        answers_lookup.select(*LOOKUP_COLUMNS, F.lit(1).alias("_priority"))
    )
    best = both.groupBy(KEY).agg(F.min_by(F.struct(*LOOKUP_COLUMNS[1:]), F.col("_priority")).alias("r"))
    # Stored, so that the join with the payments shuffles both sides and can split a hot address.
    return best.select(KEY, "r.*").checkpoint()


def row_status() -> Column:
    """The status of a row after its join with the lookup table, never null."""
    return (
        F.when(F.col(KEY).isNull(), "invalid_address")
        .when(F.col("geocode_status").isNull(), "no_match")
        .otherwise(F.col("geocode_status"))
    )


def attach_lookup(payments: DataFrame, lookup: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Left-join answers to payments and resolve the status of every row.

    A row without a key is ``invalid_address``; a key without an answer is
    ``no_match``; the payload is null unless ``matched``. ``is_po_box`` flags
    PO Box delivery lines. The row count is unchanged because ``lookup`` has
    one row per key. Spark's adaptive execution chooses between a broadcast
    and a sort-merge join at run time and splits a skewed key; set
    ``max_broadcast_rows`` to broadcast a lookup table after a size check.
    """
    right = lookup.select(*LOOKUP_COLUMNS)
    if max_broadcast_rows is not None:
        right = broadcast_if_small(right, max_broadcast_rows)
    existing = [c for c in LOOKUP_COLUMNS[1:] if c in payments.columns]
    joined = payments.drop(*existing).join(right, KEY, "left")
    status = row_status()
    matched = status == "matched"
    resolved = {"geocode_status": status}
    resolved.update({c: F.when(matched, F.col(c)) for c in PAYLOAD_COLUMNS})
    resolved["is_po_box"] = is_po_box("address_street")
    return joined.withColumns(resolved)


# Audit ---------------------------------------------------------------------------


def geocode_audit(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """One-row audit of the enrichment.

    Row counts by status, distinct ready keys, lookup-table keys by status
    (cached keys no longer in the payments included), the tract length check
    and PO Box counts with their share of no-match rows.
    """
    status = F.col("geocode_status")
    rows = enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(KEY).alias("geocode_ready_rows"),
        F.count_if(status == "invalid_address").alias("invalid_address_rows"),
        F.count_if(status == "matched").alias("matched_rows"),
        F.count_if(status == "no_match").alias("no_match_rows"),
        F.count_distinct(KEY).alias("unique_ready_addresses"),
        F.coalesce(F.bool_and(F.length("census_tract") == 11), F.lit(True)).alias("tract_length_11_check"),
        F.count_if("is_po_box").alias("po_box_rows"),
        F.count_if(F.col("is_po_box") & (status == "matched")).alias("po_box_matched_rows"),
        F.count_if(F.col("is_po_box") & (status == "no_match")).alias("po_box_no_match_rows"),
    )
    keys = lookup.agg(
        F.count_if(status == "matched").alias("matched_unique_addresses"),
        F.count_if(status == "no_match").alias("no_match_unique_addresses"),
    )
    audit = one_row(rows, keys).withColumn(
        "po_box_share_of_no_match_rows",
        F.try_divide(F.col("po_box_no_match_rows").cast("double"), F.col("no_match_rows").cast("double")),
    )
    order = [
        "total_rows", "geocode_ready_rows", "invalid_address_rows", "matched_rows", "no_match_rows",
        "unique_ready_addresses", "matched_unique_addresses", "no_match_unique_addresses", "tract_length_11_check",
        "po_box_rows", "po_box_matched_rows", "po_box_no_match_rows", "po_box_share_of_no_match_rows",
    ]
    return audit.select(*order)
