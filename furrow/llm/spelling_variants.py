"""Spelling variants: words one letter apart, grouped under the common form.

Every prefix of a word is a node of a trie, every suffix a node of a trie of
the reversed words, and both are numbered. A word less one letter is then a
pair of numbers: the node before the gap and the node after it. A word that
lacks a letter there has the same pair between two neighbouring letters. So
joining the pairs finds exactly the words that differ by one inserted, deleted
or replaced letter. At most one word per letter of the alphabet, and one
without a letter, share a pair, so no pair is a hot key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10  # a form is at least this many times as frequent as its variant
LETTERS = "A-Za-zÀ-ÿ"
WORDS_IN_MEMORY = 500_000
ROWS_PER_BATCH = 65_536

PRIME = (1 << 61) - 1
FORWARD, REVERSED = 0x1F3D5B79A2C4E6, 0x2A4C6E8B1D3F57  # steps from a node to its child
GAP, SKIP, REPEATED_SKIP = 0, 1, 3  # so that every two kinds have a sum of their own


def _count_words(min_letters: int):
    words = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:  # lower() of bytes changes A-Z alone
                    counts.update(words.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) >= WORDS_IN_MEMORY:
                    yield _columns(word=list(counts), n=list(counts.values()))
                    counts.clear()
        if counts:
            yield _columns(word=list(counts), n=list(counts.values()))

    return run


def _columns(**values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(values)


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for every run of at least ``min_letters`` letters that occurs ``min_count`` times.

    Letters are A-Z, in either case, and U+00C0 to U+00FF; only A-Z is
    lower-cased. Repeated rows count each time; null texts have no words.
    """
    counts = docs.select(text).mapInArrow(_count_words(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(letters: str, step: int) -> list[int]:
    """Numbers of the nodes on the way along ``letters``, the root first.

    A node's number follows from its parent's and the letter, so tasks number
    them alike without a shared table. Two different nodes have the same number
    with a chance of about one in 2^61.
    """
    nodes = [1]
    for letter in letters:
        nodes.append((nodes[-1] * step + ord(letter)) % PRIME)
    return nodes


def node_pairs(word: str) -> Iterator[tuple[int, int, int]]:
    """(prefix node, suffix node, kind) for every gap between letters and every skipped letter.

    Skipping either of two equal neighbours leaves the same word. The second
    is marked, so that a word and its shorter neighbour meet once.
    """
    before, after = trie_nodes(word, FORWARD), trie_nodes(word[::-1], REVERSED)[::-1]
    yield before[0], after[0], GAP
    for i, letter in enumerate(word):
        yield before[i], after[i + 1], REPEATED_SKIP if i and word[i - 1] == letter else SKIP
        yield before[i + 1], after[i + 1], GAP


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    names = ("id", "n", "prefix", "suffix", "kind")
    for batch in batches:
        for key, n, word in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for pair in node_pairs(word):
                rows.append((key, n, *pair))
                if len(rows) == ROWS_PER_BATCH:
                    yield _columns(**dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
                    rows = []
    if rows:
        yield _columns(**dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``words`` (distinct ``word``, count ``n``) with the common form each word is a variant of.

    Near words differ by exactly one inserted, deleted or replaced letter;
    ``n_near`` counts them. ``form`` is the most frequent near word (ties: the
    first in code-point order) if it is at least ``ratio`` times as frequent,
    and ``form_n`` its count. ``root`` follows forms to the last one; a word
    without a form is its own root. Null words are left out.
    """
    # Sorted first, so that ids are in code-point order and settle ties.
    ids = (
        words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")).orderBy("word")
        .select(F.monotonically_increasing_id().alias("id"), "n", "word").checkpoint()
    )
    pairs = ids.mapInArrow(_pairs, "id long, n long, prefix long, suffix long, kind long")
    other = pairs.select("prefix", "suffix", *[F.col(c).alias(f"near_{c}") for c in ("id", "n", "kind")])
    meet = (F.col("id") != F.col("near_id")) & (F.col("kind") + F.col("near_kind") != GAP + REPEATED_SKIP)
    near = pairs.join(other, ["prefix", "suffix"]).where(meet)
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near_id")).alias("best"))
    found = ids.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.n") >= F.col("n") * ratio, F.col("best.near_id")).alias("form_id"),
    ).checkpoint()
    roots = last_forms(found.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id")))
    forms = ids.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = ids.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return (
        found.join(roots, "id", "left").join(forms, "form_id", "left").join(ends, "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``id`` to ``root_id`` to the end, doubling the steps in each round.

    Counts grow along the way by a constant factor, so chains are short and
    cannot close a circle.
    """
    forms = forms.checkpoint()
    while True:
        further = forms.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        moved = forms.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"), "next_id").checkpoint()
        forms = moved.select("id", "root_id")
        if moved.where("next_id IS NOT NULL").isEmpty():
            return forms
