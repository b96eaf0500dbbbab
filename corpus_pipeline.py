"""From raw documents to a training mix, one stage after the other.

Every stage takes (spark, docs, tables folder) and returns a DataFrame; its
result is stored and read back as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import contamination, lines, mixing, quality, simhash
from furrow.llm.texts import read_table, word_array
from furrow.plans.tables import scratch_dir


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with columns of these names renamed, so that an operator's result doesn't replace them."""
    return docs.withColumnsRenamed({c: f"_input_{c}" for c in names if c in docs.columns})


def put_back(found: DataFrame, columns: list[str]) -> DataFrame:
    """The input's ``columns`` of a result, under their own names again."""
    return found.select([F.col(f"_input_{c}").alias(c) if f"_input_{c}" in found.columns else F.col(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge_texts(set_aside(docs, "quality", "base_failed", "kept"))
    return put_back(judged.where("kept"), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; a document of nothing else is dropped."""
    cleaned = lines.drop_recurring_lines(set_aside(docs, "dropped_lines"))
    emptied = (F.size("dropped_lines") > 0) & (F.trim("text") == "")
    return put_back(cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all documents without an id.

    Of repeated rows with one id one stays.
    """
    found = simhash.near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    kept = docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    if not found.where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    marked = contamination.mark_contamination(set_aside(docs, "leaks"), read_table(spark, tables_dir, "benchmark"))
    return put_back(marked.where(F.size("leaks") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and order the documents so that every source has its weight throughout."""
    return mixing.mix_sources(docs, F.size(word_array(F.col("text"))))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
