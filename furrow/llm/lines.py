"""Recurring lines: templates of boilerplate that many documents share are dropped.

A line's words with digits are variable fields. A tree of fixed depth sorts the
lines: first by their number of words, then by their leading words. In a leaf,
lines that agree in most words are one template, and the words that differ
become variable fields too. Lines of a few words have no variable fields: they
must agree in every word. A template that recurs across documents is
boilerplate. Ordinary short lines recur as well, the more the larger the corpus;
what tells ``All rights reserved.`` from ``And then?`` is its fixed place, equally
far from the beginning or the end of nearly every text.

A document that was copied repeats all its lines, and none of them is
boilerplate for that. So near duplicates among the documents that share a
template are found first, and each group of them counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.simhash import near_duplicates
from furrow.llm.texts import bound, read_table, word_array
from furrow.operators.joins import broadcast_if_small

MIN_DOCS = 10
MIN_WORDS = 4
LEADING_WORDS = 3
SIMILARITY = 0.75
FIXED_PLACE = 0.8  # share of its documents in which a short line must stand at its usual place
MAX_BROADCAST_LEAVES = 1_000_000
MAX_BROADCAST_KEYS = 1_000_000
FIELD = "<*>"
# A word with a digit, tried at the start of each word only.
WORD_WITH_DIGIT = "(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D0-9]*+[0-9][^\\x20\\x09-\\x0D]*+"

# The beginning of a line with at least MIN_WORDS words.
ENOUGH_WORDS = f"\\A[\\x20\\x09-\\x0D]*+(?:[^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]++){{{MIN_WORDS - 1}}}[^\\x20\\x09-\\x0D]"


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``line_no``, ``masked`` (words of the line as one string), ``leaf`` and ``place``.

    ``place`` is the distance of a short line from the nearer end of the text, null for others.
    """

    def numbered(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line, i: F.struct(
                i.alias("line_no"),
                F.least(i, F.size(lines) - 1 - i).alias("place"),
                word_array(masked(line)).alias("words"),
            ),
        )

    def masked(line: Column) -> Column:
        variable = line.rlike("[0-9]") & line.rlike(ENOUGH_WORDS)
        return F.when(variable, F.regexp_replace(line, WORD_WITH_DIGIT, FIELD)).otherwise(line)

    words = (
        docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
        .select(F.col(key).alias("key"), F.inline(bound(F.split(text, "\n"), numbered)))
        .where(F.size("words") > 0)
    )
    return words.select(
        "key",
        "line_no",
        F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
        F.array_join("words", " ").alias("masked"),
        F.when(F.size("words") < MIN_WORDS, F.col("place")).alias("place"),
    )


class Leaf:
    """The templates of one leaf; all lines have the same number of words."""

    def __init__(self, similarity: float) -> None:
        self.similarity = similarity
        self.templates = np.empty((0, 0), np.uint64)

    def place(self, line: str) -> int:
        """The number of the most similar template, or of a new one; where the two differ, the template gets a field."""
        words = np.array([xxhash.xxh64_intdigest(w) if w != FIELD else 0 for w in line.split(" ")], np.uint64)
        if len(self.templates):
            same = (self.templates == words).mean(axis=1)
            best = int(same.argmax())
            if same[best] >= self.similarity:
                self.templates[best][self.templates[best] != words] = 0
                return best
            self.templates = np.vstack([self.templates, words])
        else:
            self.templates = words[None]
        return len(self.templates) - 1


def _grow_tree(similarity: float):
    """Rows arrive sorted by leaf, the most frequent line of each first; one leaf is in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, at = Leaf(similarity), None
        for batch in batches:
            numbers = []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name != at:
                    leaf, at = Leaf(similarity), name
                numbers.append(leaf.place(line))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(numbers, pa.int32())], ["leaf", "masked", "template"])

    return run


def recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS, similarity: float = SIMILARITY
) -> DataFrame:
    """``key`` and ``line_no`` of every line whose template recurs in at least ``min_docs`` documents, near duplicates counted once."""
    lines = lines_of(docs, key, text)
    frequent = lines.groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf").checkpoint()
    candidates = lines.join(broadcast_if_small(frequent, MAX_BROADCAST_LEAVES), "leaf").checkpoint()
    members = (
        candidates.groupBy("leaf", "masked")
        .count()
        .repartition("leaf")
        .sortWithinPartitions("leaf", F.desc("count"), "masked")
        .select("leaf", "masked")
        .mapInArrow(_grow_tree(similarity), "leaf long, masked string, template int")
        .checkpoint()
    )
    placed = candidates.join(members, ["leaf", "masked"]).select("leaf", "template", "key", "line_no", "place")
    shared = placed.join(_held_by(placed, min_docs), ["leaf", "template"]).checkpoint()
    groups = _copy_groups(docs, shared.select("key").distinct(), key, text)
    recurring = _boilerplate(shared.join(groups, "key"), min_docs)
    return shared.join(recurring, ["leaf", "template"]).select(F.col("key").alias(key), "line_no")


def _held_by(placed: DataFrame, min_docs: int) -> DataFrame:
    """The templates that at least ``min_docs`` documents have, copies included."""
    pairs = placed.groupBy("leaf", "template", "key").count()
    return pairs.groupBy("leaf", "template").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).drop("n").checkpoint()


def _boilerplate(shared: DataFrame, min_docs: int) -> DataFrame:
    """The templates that at least ``min_docs`` groups of copies have, short ones at a fixed place."""
    once = shared.groupBy("leaf", "template", "copies").agg(F.min("place").alias("place"))
    places = once.groupBy("leaf", "template", "place").agg(F.count("*").alias("n"))  # one place, null, for longer lines
    held = places.groupBy("leaf", "template").agg(F.sum("n").alias("n"), F.max("n").alias("usual"))
    return held.where((F.col("n") >= min_docs) & (F.col("usual") >= FIXED_PLACE * F.col("n"))).select("leaf", "template").checkpoint()


def _copy_groups(docs: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``copies``, the group of near duplicates, of the documents in ``keys``."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = texts.join(broadcast_if_small(keys, MAX_BROADCAST_KEYS), "key", "left_semi")
    found = near_duplicates(texts.select(F.xxhash64("key").alias("hash"), "text"), "hash")  # keys may be of any type
    groups = found.groupBy("hash").agg(F.min("component_id").alias("copies"))
    return keys.withColumn("hash", F.xxhash64("key")).join(groups, "hash").select("key", "copies").checkpoint()


def drop_recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS, similarity: float = SIMILARITY
) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and their numbers in ``dropped_lines``.

    Lines with fewer than ``MIN_WORDS`` words must recur word for word, and at a
    fixed place of the text; blank lines always stay. A text of nothing but boilerplate becomes empty; null
    texts stay null. Repeated rows are one document and all stay; rows with a
    null key stay as they are and count for nothing. A column named ``dropped_lines`` is replaced; all others stay.
    """
    dropped = (
        recurring_lines(docs, key, text, min_docs, similarity)
        .groupBy(F.col(key).alias("_line_key"))
        .agg(F.array_sort(F.collect_set("line_no")).alias("_line_numbers"))
    )
    numbers = F.coalesce("_line_numbers", F.array().cast("array<int>"))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    cleaned = F.when(F.size(numbers) == 0, F.col(text)).otherwise(bound(F.split(text, "\n"), rest))
    joined = docs.drop("dropped_lines").join(dropped, F.col(key) == F.col("_line_key"), "left")
    return joined.withColumns({text: cleaned, "dropped_lines": numbers}).drop("_line_key", "_line_numbers")


def recurring_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its lines, the dropped ones, and a digest of the text that is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    return drop_recurring_lines(docs).select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        "dropped_lines",
        F.length("text").cast("long").alias("kept_chars"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
