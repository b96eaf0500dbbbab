"""Benchmark decontamination: find test items in documents, even with small edits.

An item of n characters may differ by ``error_share * n`` edits. It is split
into one more piece than that, so at least one piece occurs exactly wherever
the item does (pigeonhole). One automaton finds all pieces in a single pass over
a text; around each hit Myers' bit-parallel algorithm computes the smallest
edit distance between the whole item and the text. Short items must occur
exactly, and as whole words.

The items are a stated query set: they are read in blocks of bounded size, and
each block's automaton goes to all tasks. One block is searched while the
documents pass by. More are searched one after the other, so that never more
than one is in memory, and the texts with hits are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import read_table

ERROR_SHARE = 0.05
MIN_ITEM_CHARS = 30
BLOCK_CHARS = 20_000_000
HITS = "array<struct<item:long,distance:int,start:int,stop:int>>"


def normal_form(text: str | None) -> str:
    """Lower case, white space as single spaces."""
    return " ".join(text.lower().split()) if text else ""


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` consecutive pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str, errors: int) -> tuple[int, int] | None:
    """The smallest edit distance of ``item`` to a part of ``text`` and where that part ends; None above ``errors``.

    Myers' algorithm: the columns of the distance table as bit vectors of
    vertical differences, one step per character of ``text``.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best: tuple[int, int] | None = None
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = ((((match & plus) + plus) ^ plus) | match | minus) & full
        rise, fall = (minus | ~(diagonal | plus)) & full, plus & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        plus, minus = (fall | ~(diagonal | rise)) & full, rise & diagonal
        if distance <= errors and (best is None or distance < best[0]):
            best = distance, end
    return best


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether no word goes on across either end of this part of ``text``."""
    return not any(text[max(0, at - 1) : at].isalnum() and text[at : at + 1].isalnum() for at in (start, stop))


class ItemFinder:
    """Finds the items of one block in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = {key: (text, int(len(text) * error_share) if len(text) >= MIN_ITEM_CHARS else 0) for key, text in items}
        where: dict[str, list[tuple[int, int]]] = {}
        for key, (text, errors) in self.items.items():
            for offset, piece in pieces(text, errors):
                where.setdefault(piece, []).append((key, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()
        # a passage that many documents share is verified once per task
        self.verify = lru_cache(maxsize=10_000)(best_match)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, distance, start, end) of the closest occurrence of each item."""
        found: dict[int, tuple[int, int, int]] = {}
        looked: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text):
            for key, offset in places:
                item, errors = self.items[key]
                low = max(0, end + 1 - size - offset - errors)
                high = low + len(item) + 2 * errors
                if (key in found and found[key][0] == 0) or looked.get(key) == low:
                    continue
                looked[key] = low
                if len(item) < MIN_ITEM_CHARS:
                    if whole_words(text, low, high):
                        found[key] = 0, low, high
                    continue
                match = self.verify(item, text[low:high], errors)
                if match and (key not in found or match[0] < found[key][0]):
                    found[key] = match[0], max(low, low + match[1] - len(item)), low + match[1]
        return [(key, *rest) for key, rest in sorted(found.items())]


def item_blocks(items: DataFrame, key: str, text: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items with a key, normalised, in lists of at most ``block_chars`` characters (or one item)."""
    block: list[tuple[int, str]] = []
    size = 0
    for row in items.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).distinct().toLocalIterator():
        item = normal_form(row[1])
        if not item:
            continue
        if block and size + len(item) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], item))
        size += len(item)
    if block:
        yield block


def _search(spark: SparkSession, block: list[tuple[int, str]], error_share: float):
    sent = spark.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ItemFinder(sent.value, error_share)
        kind = pa.list_(
            pa.struct([("item", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
        )
        names = ("item", "distance", "start", "stop")
        for texts in batches:
            rows = [[dict(zip(names, hit, strict=True)) for hit in finder.find(normal_form(t.as_py()))] for t in texts]
            yield pa.array(rows, kind)

    return run


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_share: float = ERROR_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``leaks``: the items found in the text, with distance, start and stop.

    Positions count characters of the normalised text (lower case, single
    spaces). Items shorter than ``MIN_ITEM_CHARS`` count only where they occur
    exactly and as whole words. Blank items and those without a key are skipped. Repeated items count once. Null
    and empty texts have no leaks; without items nothing has. A column named
    ``leaks`` is replaced; all others stay.
    """
    if not 0 <= error_share < 0.5:
        raise ValueError("error_share must be at least 0 and below 0.5")
    spark = docs.sparkSession
    blocks = item_blocks(items, item_key, item_text, block_chars)
    first, second = next(blocks, None), next(blocks, None)
    if first is None:
        return docs.withColumn("leaks", F.array().cast(HITS))

    def search(block: list[tuple[int, str]]) -> Column:
        # not "deterministic", or Spark would search once for the filter and again for the result
        return F.arrow_udf(_search(spark, block, error_share), HITS).asNondeterministic()(F.col(text))

    if second is None:
        return docs.withColumn("leaks", search(first))
    digest = F.sha2(F.col(text), 256)
    found = [
        docs.select(digest.alias("digest"), search(block).alias("leaks")).where(F.size("leaks") > 0).checkpoint()
        for block in chain([first, second], blocks)
    ]
    once = reduce(DataFrame.unionByName, found).distinct().groupBy("digest").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    rows = docs.drop("leaks").select(F.struct("*").alias("row"), digest.alias("digest"))
    return rows.join(once, "digest", "left").select("row.*", F.coalesce("leaks", F.array().cast(HITS)).alias("leaks"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the edit distance and place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")
