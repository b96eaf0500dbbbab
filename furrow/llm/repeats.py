"""Repeated passages: remove what an earlier document, or an earlier place in the same one, already says.

A window is ``length`` consecutive words. A word goes if a window that covers
it also starts earlier (smaller key, or same key and earlier start).

1. Seeds. Winnowing picks at least one short word sequence (anchor) from every
   window, by content alone, so equal windows hold equal anchors.
2. Extension. Anchors meet in a shuffle by their hash. Each carries a hash of
   its reach: all windows around it, both ways. Where the whole reach occurs
   earlier, all those windows are repeats. Where only the anchor does, the match
   ends inside the reach, and its windows are compared one by one.
3. Overlapping repeats merge into maximal passages, and their words are removed.

Groups of equal anchors or windows are reduced to their first member within
each batch of rows before the shuffle, so a passage that a third of all
documents share is a row per batch there. An anchor that stands in many
different surroundings, such as a common phrase, is two rows per batch: those
prove to all other batches that it recurs, and the rest are spread by their
surroundings. Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm.texts import read_table, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def _packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compressed texts: two joins shuffle every text, and this halves what they move."""
    packer = zstandard.ZstdCompressor(level=1)
    for texts in batches:
        yield pa.array([packer.compress((t.as_py() or "").encode()) for t in texts], pa.binary())


def _packed_words(text: pa.Scalar) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(text.as_py()).split()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class WordSequence:
    """The words of a text, ready to hash any stretch of them in constant time."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.n = len(words)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashes * _powers(BASE, self.n)[:-1], out=self.sums[1:])
        self.inverse = _powers(pow(BASE, -1, 1 << 64), self.n)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def anchors(text: WordSequence, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest ``size``-word hashes of every window, ties included."""
    starts = np.arange(text.n - size + 1)
    grams = text.hashes(starts, starts + size)
    span = length - size + 1
    smallest = np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1)
    edge = np.zeros(span - 1, np.uint64)
    chosen = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, smallest, edge]), span).max(axis=1) == grams
    return starts[chosen], grams[chosen]


def later_copies(group: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where a row's group has a row with smaller (key, start)."""
    order = np.lexsort((start, key, group))
    g, k, s = group[order], key[order], start[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], g[1:] != g[:-1]]), np.arange(len(g)), 0))
    later = np.empty(len(g), bool)
    later[order] = (k != k[first]) | (s != s[first])
    return later


def _spread(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A group of its own for rows that are decided and only travel on."""
    return _mixed(key.astype(np.uint64) * np.uint64(BASE) + start.astype(np.uint64))


def between(gram: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """True for all rows of a gram but those with its smallest and its largest reach."""
    order = np.lexsort((reach, gram))
    new = gram[order][1:] != gram[order][:-1]
    inner = np.empty(len(gram), bool)
    inner[order] = ~np.concatenate([[True], new]) & ~np.concatenate([new, [True]])
    return inner


def _seeds(length: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = split_words(text.as_py())
                if len(words) < length:
                    continue
                sequence = WordSequence(words)
                at, gram = anchors(sequence, length, size)
                low, high = np.maximum(at + size - length, 0), np.minimum(at + length, len(words))
                reach = _mixed(sequence.hashes(low, high) + ((at - low) * length + high - at).astype(np.uint64))
                parts.append((gram, reach, np.full(len(at), key, np.int64), at))
            if parts:
                gram, reach, key, at = (np.concatenate(x) for x in zip(*parts, strict=True))
                known = later_copies(reach, key, at)
                gram = np.where(known, _spread(key, at), gram)
                recurs = between(gram, reach)
                gram = np.where(recurs, _mixed(gram * np.uint64(BASE) + reach), gram)
                columns = [gram.view(np.int64), reach.view(np.int64), key, at.astype(np.int32), known, recurs]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "reach", "key", "at", "known", "recurs"])

    return run


def merged(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as maximal ones, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(start.tolist(), stop.tolist(), strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _windows(length: int, size: int):
    """Undecided windows with their hashes, and the decided stretches as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = np.arange(length - size + 1)
        for batch in batches:
            parts = []
            for key, text, found in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = _packed_words(text)
                last = len(words) - length
                if last < 0:
                    continue
                at = np.array([f["at"] for f in found.as_py()], np.int64)
                known = np.array([f["known"] for f in found.as_py()], bool)
                repeats, doubts = np.zeros(last + 1, bool), np.zeros(last + 1, bool)
                for flags, where in ((repeats, at[known]), (doubts, at[~known])):
                    starts = (where[:, None] - back).ravel()
                    flags[starts[(starts >= 0) & (starts <= last)]] = True
                starts = np.flatnonzero(repeats)
                if len(starts):
                    a, b = np.array(merged(starts, starts + length), np.int64).T
                    parts.append((_spread(np.full(len(a), key.as_py(), np.int64), a), np.full(len(a), key.as_py()), a, b, np.ones(len(a), bool)))
                starts = np.flatnonzero(doubts & ~repeats)
                if len(starts):
                    hashes = WordSequence(words).hashes(starts, starts + length)
                    parts.append((hashes, np.full(len(starts), key.as_py()), starts, starts + length, np.zeros(len(starts), bool)))
            if parts:
                group, key, start, stop, known = (np.concatenate(x) for x in zip(*parts, strict=True))
                later = ~known & later_copies(group, key, start)
                group = np.where(later, _spread(key, start), group)
                columns = [group.view(np.int64), key.astype(np.int64), start.astype(np.int32), stop.astype(np.int32), known | later]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["window", "key", "start", "stop", "known"])

    return run


def packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and compressed ``text`` of all rows with a key."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    return rows.select("key", F.arrow_udf(_packed, "binary")("text").alias("text"))


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
    packed: DataFrame | None = None,
) -> DataFrame:
    """``key`` and ``ranges`` (word positions, overlapping, end exclusive) of all repeats, for keys that have some.

    ``packed`` is ``packed_texts`` of the same documents, for a caller that joins them too.
    """
    if not 1 <= anchor <= length:
        raise ValueError("anchor must be between 1 and length words")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    seeds = texts.mapInArrow(_seeds(length, anchor), "gram long, reach long, key long, at int, known boolean, recurs boolean")
    same_reach = Window.partitionBy("gram", "reach").orderBy("key", "at")
    same_anchor = Window.partitionBy("gram")
    seeds = (
        seeds.withColumn("copy", F.rank().over(same_reach) > 1)
        .withColumn("elsewhere", F.min("reach").over(same_anchor) != F.max("reach").over(same_anchor))
        .where("known OR recurs OR copy OR elsewhere")
        .groupBy("key")
        .agg(F.collect_list(F.struct("at", (F.col("known") | F.col("copy")).alias("known"))).alias("found"))
    )
    windows = (
        (packed or packed_texts(docs, key, text))
        .join(seeds, "key")
        .select("key", "text", "found")
        .mapInArrow(_windows(length, anchor), "window long, key long, start int, stop int, known boolean")
    )
    earlier = Window.partitionBy("window").orderBy("key", "start")
    return (
        windows.withColumn("copy", F.rank().over(earlier) > 1)
        .where("known OR copy")
        .groupBy(F.col("key").alias(key))
        .agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    )


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, ranges in zip(*(batch.column(i) for i in range(3)), strict=True):
            words = _packed_words(text)
            kept, at = [], 0
            found = ranges.as_py() or []
            start, stop = (np.array([r[side] for r in found], np.int64) for side in ("start", "stop"))
            passages = merged(start, stop)
            for a, b in passages:
                kept += words[at:a]
                at = b
            kept += words[at:]
            rows.append((key.as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode(), passages))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32()))]
            names = ["key", "n_words", "n_removed", "kept_text", "passages"]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """Every document without its repeated passages.

    Returns ``key``, ``n_words``, ``n_removed``, ``kept_text`` (the other words,
    joined by one space) and ``passages`` (the maximal removed ranges, as
    [first word, end] pairs). ``key`` is a whole number and names a document:
    repeated rows are one document and all stay; rows with a null key are
    returned whole and compared with nothing. Null texts have no words. Other
    columns are ignored.
    """
    # One table for both joins, so that Spark packs and shuffles the texts once.
    packed = packed_texts(docs, key, text)
    found = repeated_passages(docs, key, text, length, anchor, packed).select(F.col(key).alias("key"), "ranges")
    unnamed = docs.where(F.col(key).cast("long").isNull()).select(
        F.lit(None).cast("long").alias("key"),
        F.arrow_udf(_packed, "binary")(F.col(text)).alias("text"),
        F.lit(None).cast("array<struct<start:int,stop:int>>").alias("ranges"),
    )
    joined = packed.join(found, "key", "left").select("key", "text", "ranges").unionByName(unnamed)
    return joined.mapInArrow(
        _without_ranges, "key long, n_words long, n_removed long, kept_text string, passages array<array<int>>"
    ).withColumnRenamed("key", key)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words before and after per document, with a digest of what is kept."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
