"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits are linked.

Fingerprints are found by an inverted index over the bytes at their eight
positions. With at most ``max_bits`` different bits, at least
``8 - max_bits`` positional bytes are equal (the guaranteed minimum). A
posting list per single byte would hold a 256th of all fingerprints, so a
posting is a group of positional bytes: the groups are chosen so that every
possible set of guaranteed bytes contains one. Within a posting list the
equal positional bytes of each pair are tallied, pairs that reach the minimum
are verified by their bit distance, and only the links that connect a list
are kept, so thousands of near copies don't make millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import read_table
from furrow.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
POSTING_BYTES = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half of the shingles' XXH64 hashes.

    Letters A-Z are lower-cased. Repeated shingles count each time. A text
    with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = text.encode().lower().split() if text else []  # bytes.lower changes A-Z alone
    if not words:
        return 0
    shingles = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*shingles, strict=False)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def posting_positions(max_bits: int, width: int = POSTING_BYTES) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``max_bits`` damaged bytes leave one group whole."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    width = min(width, 8 - max_bits)
    unserved = set(combinations(range(8), max_bits))
    groups = []
    while unserved:
        best = max(combinations(range(8), width), key=lambda g: sum(not set(g) & set(d) for d in unserved))
        groups.append(best)
        unserved = {d for d in unserved if set(best) & set(d)}
    return groups


def connecting_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all fingerprints within ``max_bits`` of each other, without closing circles.

    Each fingerprint is compared with those not reached yet, so time falls as a
    group of near copies is reached and memory stays linear.
    """
    waiting = np.arange(len(prints))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            difference = prints[waiting] ^ prints[at]
            same_bytes = (difference.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = same_bytes >= 8 - max_bits
            near[near] = np.bitwise_count(difference[near]) <= max_bits
            for other in waiting[near]:
                yield at, other
            reached.extend(waiting[near])
            waiting = waiting[~near]


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fp"])

    return run


def _posting_links(max_bits: int):
    """Links within each posting list; the rows arrive sorted by posting."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 4), np.int64)
        for batch in _then_none(batches):
            if batch is not None:
                new = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
                kept = np.concatenate([kept, new])
            if not len(kept):
                continue
            starts = np.flatnonzero((np.diff(kept[:, :2], axis=0) != 0).any(axis=1)) + 1
            edges = np.concatenate([[0], starts, [len(kept)]])
            whole = len(edges) - 1 if batch is None else len(edges) - 2  # the last list may go on in the next batch
            links = []
            for i in np.flatnonzero(np.diff(edges[: whole + 1]) > 1):
                rows = kept[edges[i] : edges[i + 1]]
                prints = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
                links += [(rows[a, 3], rows[b, 3]) for a, b in connecting_links(prints, max_bits)]
            kept = kept[edges[whole] :]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``key``, ``fingerprint`` (a long) and ``component_id`` (the smallest key reachable) for every row.

    Exact copies share a fingerprint and take part once. ``key`` is a whole
    number; rows with a null key keep their fingerprint and get the component
    of that fingerprint, null if no row with a key has it. Null and blank texts
    have fingerprint zero and are linked like any other. Repeated rows stay.
    """
    positions = posting_positions(max_bits)
    prints = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        _fingerprints(shingle_words), "key long, fp long"
    )
    prints = prints.checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("key").alias("node")).where("node IS NOT NULL").checkpoint()

    masks = [sum(0xFF << (8 * p) for p in group) for group in positions]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    postings = F.array(
        *[F.struct(F.lit(i).alias("list"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)]
    )
    links = (
        distinct.select("fp", "node", F.explode(postings).alias("p"))
        .select("p.list", "p.bytes", "fp", "node")
        .repartition("list", "bytes")
        .sortWithinPartitions("list", "bytes")
        .mapInArrow(_posting_links(max_bits), "a long, b long")
    )
    components = connected_components(links)
    classes = (
        distinct.join(components, "node", "left")
        .select("fp", F.coalesce("component", "node").alias("component_id"))
        .checkpoint()  # so that the join below can split a fingerprint that many copies share
    )
    return prints.join(classes, "fp", "left").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id"
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
