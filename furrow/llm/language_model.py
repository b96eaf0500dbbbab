"""Language-model scores: a log-bilinear model over word classes, trained with noise-contrastive estimation.

A token is a lower-cased word, or the end of a text. Its probability is
P(class | the two classes before it) * P(token | its class, the class before
it): the most frequent tokens are classes of their own, the others share classes
by their last bytes.

* The first factor is a log-bilinear model of the classes. It is trained on the counts of all
  class triples in the training texts, a table whose size depends on the number
  of classes alone, and normalised by matrix products over all contexts.
* The second is a log-bilinear model of the tokens. Every token of a shared class
  has a vector of its own, trained on how often the token follows each class.
  Given the vectors of the classes the tokens don't depend on each other, so they
  are trained side by side in all tasks. Frequent tokens are looked up in a table
  of bounded size that every task gets; the others meet their vectors in a join.

Both add up to one over all tokens, unknown ones included.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import read_table

END = b" "  # no word can be a space
OWN_CLASSES = 96
SHARED_CLASSES = 32
CLASSES = OWN_CLASSES + SHARED_CLASSES
SUFFIX_BYTES = 3
VECTOR_SIZE = 24
NOISE = 20.0
FREQUENT_TOKENS = 200_000
FLUSH_TOKENS = 1_000_000
HELD_OUT = 1
FOLDS = 5


def tokens(text: str | None) -> list[bytes]:
    """The words with A-Z lower-cased, then one end."""
    return [*(text.encode().lower().split() if text else []), END]


def shared_class(token: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(token[-SUFFIX_BYTES:]) % SHARED_CLASSES


@dataclass(frozen=True)
class LogBilinearModel:
    """Class vectors as context and as target, a weight vector per context position, and a bias per class."""

    context: np.ndarray
    target: np.ndarray
    position: np.ndarray
    bias: np.ndarray

    def scores(self) -> np.ndarray:
        """Of every class after every pair of classes, not normalised: (CLASSES^2, CLASSES)."""
        pairs = (self.context * self.position[0])[:, None] + (self.context * self.position[1])[None]
        return pairs.reshape(-1, self.context.shape[1]) @ self.target.T + self.bias

    def log10_probabilities(self) -> np.ndarray:
        s = self.scores()
        top = s.max(axis=1, keepdims=True)
        return (s - top - np.log(np.exp(s - top).sum(axis=1, keepdims=True))) / np.log(10)


def train(triples: np.ndarray, size: int = VECTOR_SIZE, noise: float = NOISE, steps: int = 150, rate: float = 0.05) -> LogBilinearModel:
    """Fit the model to ``triples`` (counts by context pair and target) with noise-contrastive estimation.

    Each observed class is told apart from ``noise`` classes drawn from the
    overall distribution. With few classes the expected loss over all draws is
    computed exactly, for all contexts at once, so no random noise is left.
    """
    n = triples.shape[1]
    total = max(triples.sum(), 1.0)
    unigram = (triples.sum(axis=0) + 0.5) / (triples.sum() + 0.5 * n)
    random = np.random.default_rng(0)
    values = {
        "context": random.normal(0, 0.1, (n, size)),
        "target": random.normal(0, 0.1, (n, size)),
        "position": np.ones((2, size)),
        "bias": np.log(unigram),
    }
    values = {k: v.astype(np.float32) for k, v in values.items()}
    seen = (triples / total).astype(np.float32)
    drawn = (seen.sum(axis=1, keepdims=True) * noise * unigram).astype(np.float32)
    offset = np.log(noise * unigram).astype(np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    for step in range(1, steps + 1):
        model = LogBilinearModel(**values)
        real = 1 / (1 + np.exp(offset - model.scores()))  # probability that a class was observed, not drawn
        up = seen * (1 - real) - drawn * real
        pairs = (up @ values["target"]).reshape(n, n, size)
        first, second = pairs.sum(axis=1), pairs.sum(axis=0)
        context, position = values["context"], values["position"]
        predicted = ((context * position[0])[:, None] + (context * position[1])[None]).reshape(-1, size)
        gradient = {
            "context": first * position[0] + second * position[1],
            "target": up.T @ predicted,
            "position": np.stack([(first * context).sum(axis=0), (second * context).sum(axis=0)]),
            "bias": up.sum(axis=0),
        }
        for k, g in gradient.items():  # Adam
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            values[k] = values[k] + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return LogBilinearModel(**values)


def context_vectors(model: LogBilinearModel, pairs: np.ndarray) -> np.ndarray:
    """The model's vectors of the class before a token, scaled so that over ``pairs`` they are uncorrelated and of unit variance."""
    vectors = (model.context * model.position[1]).astype(np.float64)
    share = (pairs.sum(axis=1) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    vectors -= share @ vectors
    spread, axes = np.linalg.eigh((vectors * share[:, None]).T @ vectors)
    vectors = vectors @ axes / np.sqrt(spread + 0.01 * spread.max() + 1e-9)
    # a class that is hardly seen may lie far out
    return vectors * np.minimum(1, 2 * math.sqrt(VECTOR_SIZE) / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9))


def train_tokens(seen: np.ndarray, expected: np.ndarray, contexts: np.ndarray, steps: int = 12, decay: float = 5.0) -> np.ndarray:
    """A vector per token by noise-contrastive estimation.

    ``seen`` counts each token after each class; ``expected`` is the count if
    the token had its usual share of its class there. The noise follows the
    latter, and its expected loss is exact. ``decay`` keeps rare tokens near it.
    """
    vectors = np.zeros((len(seen), contexts.shape[1]))
    step = 0.4 / (seen.sum(axis=1, keepdims=True) + decay)
    for _ in range(steps):
        real = 1 / (1 + NOISE * np.exp(-(vectors @ contexts.T).clip(-10, 10)))
        vectors += step * ((seen * (1 - real) - NOISE * expected * real) @ contexts - decay * vectors)
    return vectors


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per task, sent on whenever many tokens have gathered."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > FLUSH_TOKENS:
                yield rows()
                counts.clear()
    yield rows()


def _count_followers(sent, end: int):
    """How often each token of a shared class follows each class.

    Frequent tokens are counted by number, once for the task; the counts of the
    others are sent on whenever many have gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(sent.value)
        names = pa.array([token for token, _ in sent.value], pa.binary())
        numbers = np.empty(0, np.int64)  # token times CLASSES plus the class before it
        times = np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        counts: Counter[tuple[bytes, int]] = Counter()

        def rows(words: pa.Array, before: list[int] | np.ndarray, n: list[int] | np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([words, pa.array(before, pa.int32()), pa.array(n, pa.int64())], ["token", "before", "times"])

        def rare_rows() -> pa.RecordBatch:
            words, before = zip(*counts, strict=True) if counts else ((), ())
            return rows(pa.array(words, pa.binary()), before, list(counts.values()))

        def add_up() -> tuple[np.ndarray, np.ndarray]:
            found, n = np.unique(np.concatenate([*waiting, numbers[:0]]), return_counts=True)
            merged, at = np.unique(np.concatenate([numbers, found]), return_inverse=True)
            return merged, np.bincount(at, np.concatenate([times, n]), len(merged)).astype(np.int64)

        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                at, classes = vocabulary.look_up(words)
                before = np.concatenate([[end], classes[:-1]])
                shared = classes >= OWN_CLASSES
                looked_up = shared & (at >= 0)
                waiting.append(at[looked_up] * CLASSES + before[looked_up])
                counts.update((words[i], int(before[i])) for i in np.flatnonzero(shared & (at < 0)))
                if len(counts) > FLUSH_TOKENS:
                    yield rare_rows()
                    counts.clear()
            if sum(map(len, waiting)) > FLUSH_TOKENS:
                numbers, times = add_up()
                waiting.clear()
        numbers, times = add_up()
        yield rows(names.take(pa.array(numbers // CLASSES)), numbers % CLASSES, times)
        yield rare_rows()

    return run


def _fit_tokens(contexts: np.ndarray, pairs: np.ndarray):
    """The vector of each token; its counts arrive as one row.

    Most tokens were seen once. Their vectors depend on their class and the
    class before them alone, so each task fits one for every such pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = pairs / np.maximum(pairs.sum(axis=0), 1)
        once = np.concatenate([
            train_tokens(np.eye(CLASSES), np.tile(usual[:, c], (CLASSES, 1)), contexts) for c in range(OWN_CLASSES, CLASSES)
        ])
        for batch in batches:
            words = batch.column(0).to_pylist()
            lists = batch.column(1)
            at = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
            entries = lists.flatten()
            before, times = entries.field("before").to_numpy(), entries.field("times").to_numpy()
            classes = np.array([shared_class(w) for w in words], int)
            often = np.bincount(at, times, len(words)) > 1
            vectors = np.empty((len(words), VECTOR_SIZE), np.float32)
            single = ~often[at]
            vectors[at[single]] = once[(classes[at[single]] - OWN_CLASSES) * CLASSES + before[single]]
            seen = np.zeros((int(often.sum()), CLASSES))
            seen[(np.cumsum(often) - 1)[at[~single]], before[~single]] = times[~single]
            expected = usual.T[classes[often]] * seen.sum(axis=1, keepdims=True)
            vectors[often] = train_tokens(seen, expected, contexts)
            column = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * VECTOR_SIZE, pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["token", "vector"])

    return run


def _sum_weights(contexts: np.ndarray):
    """Per task, the summed weights of its tokens by shared class and class before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SHARED_CLASSES, CLASSES))
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy().reshape(-1, VECTOR_SIZE)
            weights = (batch.column(1).to_numpy()[:, None] + 0.5) * np.exp(vectors @ contexts.T)
            np.add.at(total, [shared_class(w.as_py()) - OWN_CLASSES for w in batch.column(0)], weights)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], ["at", "weight"])

    return run


class _Index(dict):
    """-1 for a missing token; as fast as a plain lookup for the others."""

    def __missing__(self, token: bytes) -> int:
        return -1


class Vocabulary:
    """The frequent tokens with their counts and classes; other tokens' classes by rule."""

    def __init__(self, frequent: list[tuple[bytes, int]]) -> None:
        self.index = _Index((token, i) for i, (token, _) in enumerate(frequent))
        self.counts = np.array([n for _, n in frequent], np.int64)
        own = min(OWN_CLASSES, len(frequent))
        self.classes = np.array([*range(own), *(shared_class(t) for t, _ in frequent[own:])], np.int64)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index (-1 for tokens that aren't frequent) and class of each token."""
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        classes = self.classes[at] if len(self.classes) else np.zeros(len(words), np.int64)
        rare = np.flatnonzero(at < 0)
        classes[rare] = [shared_class(words[i]) for i in rare]
        return at, classes


def _contexts(classes: np.ndarray, end: int) -> np.ndarray:
    """Number of the pair of classes before each token; a text begins after two ends."""
    before = np.concatenate([[end, end], classes])
    return before[:-2] * CLASSES + before[1:-1]


def _count_triples(sent, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(sent.value)
        counts = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _, classes = vocabulary.look_up(tokens(text.as_py()))
                np.add.at(counts, _contexts(classes, end) * CLASSES + classes, 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["triple", "n"])

    return run


def _score(sent, sent_vectors, model: LogBilinearModel, contexts: np.ndarray, log_mass: np.ndarray, end: int):
    """Per text one row with all that needs no further count, and one row per rare token with its number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(sent.value)
        known = np.log10(vocabulary.counts + 0.5)
        table = model.log10_probabilities().astype(np.float32)
        vectors = sent_vectors.value
        for batch in batches:
            rows: list[tuple] = []
            keys = (batch.column(i).to_pylist() for i in range(3))
            for row, key, held_out, text in zip(*keys, batch.column(3), strict=True):
                words = tokens(text.as_py())
                at, classes = vocabulary.look_up(words)
                frequent = at[at >= 0]
                counted = float(known[frequent].sum())
                own = classes < OWN_CLASSES
                before = np.concatenate([[end], classes[:-1]])
                looked_up = ~own & (at >= 0)
                fit = np.einsum("ij,ij->", vectors[at[looked_up]], contexts[before[looked_up]]) / math.log(10)
                within = float(known[at[looked_up]].sum() + fit - log_mass[classes[~own] - OWN_CLASSES, before[~own]].sum())
                classed = float(table[_contexts(classes, end), classes].sum(dtype=np.float64))
                # a key that no token has, and another for each text, so that these rows spread evenly
                own_token = b"  %d" % row
                rows.append((row, key, held_out, own_token, None, len(words), len(frequent), counted, classed + within))
                rare = Counter((words[i], int(before[i])) for i in np.flatnonzero(at < 0))
                rows += [(row, None, None, token, last, n, None, None, None) for (token, last), n in rare.items()]
            if rows:
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int32(), *[pa.int64()] * 2, *[pa.float64()] * 2]
                names = ["row", "key", "held_out", "token", "before", "times", "n_known", "base", "score"]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def frequent_tokens(counts: DataFrame, most: int) -> DataFrame:
    """The tokens that occur most often, at most ``most`` of them, without sorting: those above a common count.

    Counts are looked at in steps of one per cent, so a few thousand numbers
    tell where the limit lies.
    """
    step = F.floor(F.log2("n") * 64)
    left, least = most, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts that aren't held out.

    A fifth of the documents is held out, by a checksum of the key. Returns
    ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (log10 probability by
    token counts alone) and ``score`` (by the model). Null texts are empty: one
    token, the end. Rows with a null key are held out of training, with
    ``held_out`` true. Repeated rows are scored and learned from each. Without
    training texts all classes are equally likely. Other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(True))
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = rows.where("NOT held_out").select("text")

    counts = training.mapInArrow(_count_tokens, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_tokens(counts, FREQUENT_TOKENS).toArrow()
    frequent = sorted(zip(top["token"].to_pylist(), top["n"].to_pylist(), strict=True), key=lambda t: (-t[1], t[0]))
    sent = spark.sparkContext.broadcast(frequent)
    own = [token for token, _ in frequent[:OWN_CLASSES]]
    end = own.index(END) if END in own else shared_class(END)

    found = training.mapInArrow(_count_triples(sent, end), "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    found = found.toArrow()  # at most CLASSES^3 rows, whatever the input
    triples = np.zeros(CLASSES**3)
    triples[found["triple"].to_numpy()] = found["n"].to_numpy()
    model = train(triples.reshape(-1, CLASSES))

    pairs = triples.reshape(CLASSES, CLASSES, CLASSES).sum(axis=0)
    contexts = context_vectors(model, pairs).astype(np.float32)
    vectors = (
        training.mapInArrow(_count_followers(sent, end), "token binary, before int, times long")
        .groupBy("token", "before")
        .agg(F.sum("times").alias("times"))
        .groupBy("token")
        .agg(F.collect_list(F.struct("before", "times")).alias("seen"))  # at most one entry per class
        .mapInArrow(_fit_tokens(contexts, pairs), "token binary, vector array<float>")
    )
    counts = counts.join(vectors, "token", "left").checkpoint()
    weights = counts.where("vector IS NOT NULL").mapInArrow(_sum_weights(contexts), "at int, weight double")
    mass = np.full(SHARED_CLASSES * CLASSES, 0.5)  # for unknown tokens
    for at, weight in weights.groupBy("at").agg(F.sum("weight")).collect():
        mass[at] += weight
    log_mass = np.log10(mass).reshape(SHARED_CLASSES, CLASSES)
    top = frequent_tokens(counts, FREQUENT_TOKENS).where("vector IS NOT NULL").select("token", "vector").toArrow()
    place = {token: i for i, (token, _) in enumerate(frequent)}
    looked_up = np.zeros((len(frequent), VECTOR_SIZE), np.float32)
    looked_up[[place[token] for token in top["token"].to_pylist()]] = top["vector"].combine_chunks().flatten().to_numpy().reshape(-1, VECTOR_SIZE)
    sent_vectors = spark.sparkContext.broadcast(looked_up)

    # The number of a row is the same whenever its partition is read again.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.col("key").cast("long"), "held_out", "text")
    parts = numbered.mapInArrow(
        _score(sent, sent_vectors, model, contexts, log_mass, end),
        "row long, key long, held_out boolean, token binary, before int, times long, n_known long, base double, score double",
    )
    count = F.coalesce("n", F.lit(0))
    rare = F.col("times") * F.log10(count + 0.5)
    after = F.lit(contexts.astype(float).tolist())[F.col("before")]
    products = F.zip_with("vector", after, lambda x, y: x * y)
    fit = F.when(F.col("vector").isNotNull(), F.aggregate(products, F.lit(0.0), lambda total, x: total + x)).otherwise(0.0)
    return (
        parts.join(counts, "token", "left")
        .groupBy("row")
        .agg(
            F.max("key").alias(key),
            F.max("held_out").alias("held_out"),
            F.sum(F.when(F.col("base").isNotNull(), F.col("times"))).alias("n_tokens"),
            F.sum(F.coalesce("n_known", F.when(count > 0, F.col("times")), F.lit(0))).alias("n_known"),
            F.sum(F.coalesce("base", rare)).alias("base"),
            F.sum(F.coalesce("score", rare + F.col("times") * fit / math.log(10))).alias("score"),
        )
        .select(
            key,
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * math.log10(n_tokens + 0.5 * (n_distinct + 1))).alias("base_score"),
            "score",
        )
    )


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(read_table(spark, tables_dir, "documents"))
