"""Languages of a text as a mixture: a document may be written in several.

Every language is a distribution over letter trigrams, counted by Spark over
all labelled texts. A document's trigrams are taken as drawn from a mixture of
these distributions, whose proportions expectation-maximisation estimates.
Languages join the set one by one, largest proportion first, as long as the
likelihood gains more than the penalty for one more proportion.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import read_table

BUCKETS = 1 << 16  # trigrams are counted by hash; bounds the model, whatever the corpus
SMOOTHING = 0.5
# A further language must raise the log-likelihood by this times the log of the text's trigrams.
# Half is usual for independent draws; each letter takes part in three trigrams.
PENALTY = 1.5
STEPS, TOLERANCE = 30, 1e-3
UNKNOWN = "und"
SHARES = "array<struct<lang: string, share: double>>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Hashed letter trigrams of the lower-case text; whatever lies between two words counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint32)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of each gap its first character stays
    codes = np.concatenate([[32], codes[kept], [32]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageProfiles:
    """``likelihoods[bucket, i]``: the share of a trigram bucket in the texts of ``names[i]``."""

    names: list[str]
    likelihoods: np.ndarray


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[name] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
    for name, n in counts.items():
        (seen,) = n.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], ["lang", "bucket", "n"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Count the trigrams of every text with a label. Languages without a letter in any text are not learned.

    What reaches Spark's driver is at most ``BUCKETS`` counts for each language.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), text)
    counts = rows.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = counts.column("lang").to_numpy()
    names, at = np.unique(langs.astype(str), return_inverse=True)
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    np.add.at(table, (counts.column("bucket").to_numpy(), at), counts.column("n").to_numpy())
    return LanguageProfiles(names.tolist(), table / table.sum(axis=0))


def mixture(likelihoods: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns by expectation-maximisation, and the log-likelihood they reach."""
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    weight = n / n.sum()
    for _ in range(STEPS):
        new = share * ((weight / (likelihoods @ share)) @ likelihoods)
        moved, share = np.abs(new - share).max(), new
        if moved < TOLERANCE:
            break
    return share, float(n @ np.log(likelihoods @ share))


def language_shares(text: str | None, profiles: LanguageProfiles) -> list[tuple[str, float]]:
    """The languages of a text with their proportions, largest first; empty without letters."""
    found = trigrams(text)
    if not len(found) or not profiles.names:
        return []
    buckets, n = np.unique(found, return_counts=True)
    table = profiles.likelihoods[buckets]
    ranked = np.argsort(-mixture(table, n)[0], kind="stable")
    chosen, (share, reached) = 1, mixture(table[:, ranked[:1]], n)
    while chosen < len(ranked):
        wider, gained = mixture(table[:, ranked[: chosen + 1]], n)
        if gained - reached <= PENALTY * np.log(n.sum() + 1):
            break
        chosen, share, reached = chosen + 1, wider, gained
    order = np.argsort(-share, kind="stable")
    return [(profiles.names[ranked[i]], float(min(share[i], 1.0))) for i in order]


def mark_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """``docs`` with ``languages``: each language of the text and its proportion, largest first.

    Null texts and texts without a letter have none. Every row is judged by its
    whole text alone, so repeated rows agree. A column named ``languages`` is
    replaced; all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for texts in batches:
            rows = [language_shares(t.as_py(), sent.value) for t in texts]
            yield pa.array([[{"lang": name, "share": share} for name, share in row] for row in rows], kind)

    return docs.withColumn("languages", F.arrow_udf(run, SHARES).asNondeterministic()(F.col(text)))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones.

    The remaining fifth (``held_out``) shows how good the predictions are.
    ``languages`` lists all languages of the text with their proportions.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out))
    marked = mark_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
    first = F.get("languages", F.lit(0))
    return marked.select(
        "doc_id", "held_out", F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"), "languages",
    )
