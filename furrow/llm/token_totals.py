"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes inserts documents, deletes them or revises their counts. It
is added up to one signed row per source, language and tokenizer and committed
once under its name; sending a batch again changes nothing. Totals are the sum
of all committed rows, so their cost depends on the number of batches and
groups, never on the number of documents.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import read_table
from furrow.plans.tables import scratch_dir
from furrow.sources.commits import commit_batch, read_committed

GROUP = ("source", "lang", "tokenizer")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_count(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """The number of byte-pair tokens of a text; zero for null. ``ranks_file`` is a ``.tiktoken`` vocabulary."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sent = spark.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def commit_changes(spark: SparkSession, root: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals under ``root``; False if ``batch`` is committed already.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``old_tokens`` (null
    for an insert) and ``new_tokens`` (null for a delete). A revised count has
    both. A row with neither changes nothing. Null sources, languages and
    tokenizers are groups of their own; repeated rows count each; other
    columns are ignored.
    """
    docs = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    signed = changes.groupBy(*GROUP).agg(F.sum(docs).alias("documents"), F.sum(tokens).cast("long").alias("tokens"))
    return commit_batch(spark, root, batch, lambda folder: signed.write.parquet(folder))


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all committed batches.

    Groups whose documents are all deleted again are left out. Before the first
    commit there are no rows.
    """
    rows = read_committed(spark, root)
    if rows is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    return (
        rows.groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 OR tokens != 0")
    )


def token_totals_report(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Totals of all documents after those labelled toxic are taken down again.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    counts = docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(os.path.basename(ranks_file)).alias("tokenizer"),
        token_count(spark, F.col("text"), ranks_file).alias("n_tokens"),
    ).checkpoint()
    root = f"{scratch_dir(spark)}/token-totals-{uuid.uuid4().hex}"
    none = F.lit(None).cast("long")
    inserts = counts.withColumn("old_tokens", none).withColumnRenamed("n_tokens", "new_tokens")
    commit_changes(spark, root, "documents", inserts)
    toxic = read_table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    deletes = counts.join(toxic, "doc_id", "left_semi").withColumnRenamed("n_tokens", "old_tokens")
    commit_changes(spark, root, "toxic documents", deletes.withColumn("new_tokens", none))
    return current_totals(spark, root)
