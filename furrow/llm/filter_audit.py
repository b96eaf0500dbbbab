"""How filters overlap: what each would remove alone, first, last, and in every order.

The documents are read as a stream of files. Four filters look at one text, the
fifth drops texts that a document with a smaller id has too, which no batch can
decide alone. So a state per text keeps the smallest id seen. Documents are
counted by part and by the set of filters that they fail; when a smaller id
arrives later, the earlier document is taken back from its count and counted
again as a copy. These counts, at most 32 sets for each part, answer every
question about the order of the filters.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from furrow.llm.texts import read_table
from furrow.plans.tables import scratch_dir, table_path
from furrow.sources.commits import commit_batch, read_committed
from furrow.sources.storage import filesystem, run_folder

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
BYTES_PER_BATCH = 64 << 30
BYTES_PER_STATE = 1 << 30
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

NO_ID, LATER = (1 << 63) - 2, (1 << 63) - 1  # stand behind all ids
TEXTS_IN_MEMORY = 200_000
GROUP = ["part", "failed", "good", "toxic"]
COUNTS = "part string, failed long, good long, toxic long, n long"


def failed_filters(text: str | None) -> int:
    """The filters but the last that a text fails, as bits; null is an empty text."""
    data = (text or "").encode()
    words = data.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text or "")) << 2
        | (len(data.translate(None, SYMBOLS)) < len(data)) << 3
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        keys = [blake2b((t or "").encode(), digest_size=16).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(keys, pa.string()), pa.array([failed_filters(t) for t in texts], pa.int64())],
            ["id", "part", "text_key", "failed"],
        )


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and group for its smallest id, and one for its later copies, so that no text is hot."""
    first: dict[str, int] = {}
    counts: Counter[tuple] = Counter()

    def rows() -> pa.RecordBatch:
        merged: Counter[tuple] = Counter()
        for (key, at, *group), n in counts.items():
            merged[key, at if at == first[key] else LATER, *group] += n
        columns = [*zip(*merged, strict=True), tuple(merged.values())]
        return pa.RecordBatch.from_pydict(dict(zip(["text_key", "id", *GROUP, "n"], columns, strict=True)))

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("text_key", "id", *GROUP)), strict=True):
            first[row[0]] = min(first.get(row[0], LATER), row[1])
            counts[row] += 1
        if len(counts) >= TEXTS_IN_MEMORY:
            yield rows()
            first.clear()
            counts.clear()
    if counts:
        yield rows()


class FirstDocuments(StatefulProcessor):
    """Changes of the counts by the new documents of one text. The state is the text's smallest id and who has it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("first", "id long, holders string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        seen = self.seen.get()
        first, holders = (seen[0], Counter({tuple(g): n for g, n in json.loads(seen[1])})) if seen else (LATER, Counter())
        changes: Counter[tuple] = Counter()
        for row in rows:
            group = row.part, row.failed, row.good, row.toxic
            if row.id < first:
                for (part, failed, *flags), n in holders.items():  # their earlier count no longer holds
                    changes[part, failed, *flags] -= n
                    changes[part, failed | COPY, *flags] += n
                first, holders = row.id, Counter()
            if row.id == first:
                holders[group] += row.n
                changes[group] += row.n
            else:
                changes[row.part, row.failed | COPY, row.good, row.toxic] += row.n
        self.seen.update((first, json.dumps(list(holders.items()))))
        for (part, failed, good, toxic), n in changes.items():
            if n:
                yield Row(part=part, failed=failed, good=good, toxic=toxic, n=n)

    def close(self) -> None:
        pass


def state_session(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """A session whose streams keep their state on disk, in RocksDB: the state grows with the distinct texts.

    A stream can't change its number of state partitions later, so it follows
    the size of the input: one for each core at least, and for each
    ``BYTES_PER_STATE`` of input. They take no disk before they need it.
    """
    session = spark.newSession()
    partitions = max(spark.sparkContext.defaultParallelism, -(-input_bytes // BYTES_PER_STATE))
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS_DB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    return session


def count_failures(documents: DataFrame, labels: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Count documents by ``part`` and set of ``failed`` filters (bits) in ``out_dir``; read with :func:`read_counts`.

    ``documents`` is a stream with ``doc_id``, ``text`` and ``source`` and
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, both from a session
    of :func:`state_session`. The result does not
    depend on the order or the size of the batches. A stopped run goes on where
    it was when it is started again with the same ``out_dir``; a repeated batch
    counts once. A null source is the part without a name, a null text is
    empty, and documents without an id stand behind all others. Repeated rows
    of one id are no copies of each other.
    """
    flags = [F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    flagged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(*flags).where("id IS NOT NULL AND (good = 1 OR toxic = 1)")
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text", F.coalesce("source", F.lit("")))
    judged = rows.mapInArrow(_judge, "id long, part string, text_key string, failed long").join(flagged, "id", "left")
    changes = (
        judged.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("good", "toxic")})
        .mapInArrow(_combine, f"text_key string, id long, {COUNTS}")
        .groupBy("text_key")
        .transformWithState(FirstDocuments(), COUNTS, "update", "none")
    )

    def store(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(*GROUP).agg(F.sum("n").alias("n"))
        commit_batch(batch.sparkSession, f"{out_dir}/counts", str(number), lambda folder: counts.write.parquet(folder))

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(store)
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts so far: ``part``, ``failed``, ``good``, ``toxic``, ``n``."""
    changes = read_committed(spark, f"{out_dir}/counts")
    return (changes or spark.createDataFrame([], COUNTS)).groupBy(*GROUP).agg(F.sum("n").alias("n")).where("n != 0")


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every part, order of the five filters and step, from the counts of :func:`read_counts`.

    ``kept`` and ``removed`` are the documents after and at the step;
    ``redundant`` fail its filter but were removed before; ``unique_fails`` fail
    no other filter; ``good_lost`` and ``toxic_lost`` are removed documents with
    that label; ``shapley`` is what the filter removes, added up over all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [
        F.struct(F.lit(order).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bit[f]).alias("own"), F.lit(sum(bit[g] for g in order[:i])).alias("earlier"))
        for order in orders
        for i, f in enumerate(order)
    ]
    sets = counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    failed = F.col("failed")
    fails, before = failed.bitwiseAND(F.col("own")) != 0, failed.bitwiseAND(F.col("earlier")) != 0
    share = F.lit(factorial(len(FILTERS))) / F.bit_count("failed")  # each of a document's filters comes first equally often

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    return (
        sets.select("*", F.inline(F.array(*steps)))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~fails & ~before).alias("kept"),
            total(fails & ~before).alias("removed"),
            total(fails & before).alias("redundant"),
            total(failed == F.col("own")).alias("unique_fails"),
            total(fails & ~before, "good").alias("good_lost"),
            total(fails & ~before, "toxic").alias("toxic_lost"),
            F.sum(F.when(fails, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"),
        )
    )


def filter_audit_report(spark: SparkSession, tables_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The audit of all documents, by source, read as a stream of files."""
    schema, path = read_table(spark, tables_dir, "documents").schema, table_path(tables_dir, "documents")
    files, at = filesystem(spark, path)
    session = state_session(spark, files.getContentSummary(at).getLength())
    out_dir = run_folder(scratch_dir(spark), "filter-audit")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream reads a table that is one file by a pattern only
    documents = session.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
    count_failures(documents, read_table(session, tables_dir, "labels"), out_dir)
    return audit_orders(read_counts(spark, out_dir))
