"""Personal data: fixed patterns, and a conditional random field for credentials and account numbers.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a form that a pattern and a check decide. Credentials and account numbers
don't; a linear-chain conditional random field over word-shape features finds
them. It is trained from a small labelled table and decoded by Viterbi in
numpy, many chains at once. Its spans are added where no pattern has matched.

The field looks at chains of words around every word with a digit or ``=``, and
around words such as ``password``, in the whole text: a secret of letters alone
can only be told by the word that announces it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.pii_examples import LABELLED_LINES
from furrow.llm.texts import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", "secret", "account")
CONTEXT_WORDS = 3
CONTEXT_CHARS = 100
FEATURES = 4096
SPANS = "array<struct<kind:string,start:int,stop:int>>"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CUE = re.compile(r"(?<![A-Za-z])(?i:password|passwd|passphrase|secret|token|api_?key|key)(?![A-Za-z])")
# Words with a digit, = or a cue; tried at the start of each word only.
MARKED = re.compile(rf"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9=]*+[0-9=]|[^\x20\x09-\x0D]*?{CUE.pattern})[^\x20\x09-\x0D]*")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so longer runs are never tried twice.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` outwards, so the time stays linear."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then by start."""
    spans = [("email", *span) for span in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip":
                valid = all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split("."))
            elif kind == "card":
                valid = 13 <= len(digits) <= 19 and luhn(digits)
            else:
                valid = 9 <= len(digits) <= 15
            if valid:
                spans.append((kind, *match.span()))
    return spans


def shape(word: str) -> str:
    """The word with each run of capitals, small letters and digits as ``A``, ``a`` and ``9``."""
    return re.sub("9+", "9", re.sub("[0-9]", "9", re.sub("a+", "a", re.sub("[^\\W\\d_A-Z]", "a", re.sub("[A-Z]+", "A", word)))))


@lru_cache(maxsize=100_000)
def word_features(word: str) -> tuple[int, ...]:
    """Indices of the word's features: shape, length, digits, changes between letters and digits, its beginning, and what follows a cue in it."""
    form, digits = shape(word), sum(c.isdigit() for c in word)
    cue = CUE.search(word)
    names = (
        f"shape {form[:8]}",
        f"size {min(len(word) // 4, 8)}",
        f"digits {min(digits, 12)}",
        f"changes {min(len(form) // 2, 8)}",
        f"long mixed {len(word) >= 12 and digits >= 2 and any(c.isalpha() for c in word)}",
        f"assigned {'=' in word[:-1]}",
        f"start {word[:2].lower() if not word[:1].isdigit() else ''}",
        f"ends {word[-1:] if not word[-1:].isalnum() else ''}",
        f"cue {(word[cue.end() :][:1], len(word) > cue.end() + 1) if cue else ''}",
    )
    return tuple(zlib.crc32(n.encode()) % FEATURES for n in names)


def chain_features(words: list[str]) -> np.ndarray:
    """Feature indices per word: its own, and those of the words before and after it."""
    own = np.array([word_features(w) for w in words])
    none = np.full((1, own.shape[1]), -1)
    sides = [np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])]
    return np.hstack([own, *[(s + 1) + FEATURES * (i + 1) for i, s in enumerate(sides)]])


@dataclass(frozen=True)
class ChainModel:
    """Weights of the features per label, and of each pair of neighbouring labels."""

    emit: np.ndarray
    step: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[features].sum(axis=-2)

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The best label sequence of each chain by Viterbi; chains of one length are decoded together."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(chains)
        by_length: dict[int, list[int]] = {}
        for i, chain in enumerate(chains):
            by_length.setdefault(len(chain), []).append(i)
        for length, members in by_length.items():
            scores = self.scores(np.array([chain_features(chains[i]) for i in members]))
            best, back = scores[:, 0], []
            for t in range(1, length):
                options = best[:, :, None] + self.step
                back.append(options.argmax(axis=1))
                best = options.max(axis=1) + scores[:, t]
            path = [best.argmax(axis=1)]
            for pointers in reversed(back):
                path.append(np.take_along_axis(pointers, path[-1][:, None], 1)[:, 0])
            for i, labels in zip(members, np.stack(path[::-1], axis=1), strict=True):
                out[i] = labels
        return out


def labelled_chain(line: str) -> tuple[list[str], np.ndarray]:
    """Words and labels of a line in which ``[kind text]`` marks the spans."""
    words: list[str] = []
    labels: list[int] = []
    for part in re.findall(r"\[\w+ [^\]]+\]|[^\[\]]+", line):
        kind = re.match(r"\[(\w+) (.+)\]", part)
        glued = bool(kind and words and not line[: line.index(part)].endswith(" "))
        new = (kind[2] if kind else part).split()
        label = LABELS.index(kind[1]) if kind else 0
        if glued:
            words[-1] += new.pop(0)
            labels[-1] = label
        words += new
        labels += [label] * len(new)
    return words, np.array(labels)


def train(lines: list[str] = LABELLED_LINES, steps: int = 150, rate: float = 0.3, decay: float = 0.002) -> ChainModel:
    """Fit the field to labelled lines by gradient ascent on the log-likelihood (forward-backward)."""
    data = [(chain_features(w), y) for w, y in map(labelled_chain, lines)]
    k = len(LABELS)
    emit, step = np.zeros((3 * FEATURES + 3, k)), np.zeros((k, k))
    for _ in range(steps):
        up_emit, up_step = -decay * emit, -decay * step
        for x, y in data:
            scores, n = emit[x].sum(axis=1), len(y)
            ahead, behind = np.empty((n, k)), np.zeros((n, k))
            ahead[0] = scores[0]
            for t in range(1, n):
                ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + step, axis=0)
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(step + scores[t + 1] + behind[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            wrong = np.eye(k)[y] - np.exp(ahead + behind - total)
            np.add.at(up_emit, x.ravel(), np.repeat(wrong, x.shape[1], axis=0) / len(data))
            pairs = np.exp(ahead[:-1, :, None] + step + (scores[1:] + behind[1:])[:, None] - total)
            up_step -= pairs.sum(axis=0) / len(data)
            np.add.at(up_step, (y[:-1], y[1:]), 1 / len(data))
        emit += rate * up_emit
        step += rate * up_step
    return ChainModel(emit, step)


def marked_chains(text: str) -> list[list[re.Match]]:
    """The words around every word with a digit, ``=`` or a cue; overlapping surroundings are one chain."""
    chains: list[list[re.Match]] = []
    done = 0
    for hit in MARKED.finditer(text):
        if hit.start() < done:
            continue
        start = hit.start()
        for _ in range(CONTEXT_WORDS):
            low = max(done, start - CONTEXT_CHARS)
            before = re.search(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]+\Z", text[low:start])
            if not before or (before.start() == 0 and low > done):  # a word longer than any that tells something
                break
            start -= len(before[0])
        chain, since = [], 0
        for word in WORD.finditer(text, start):
            chain.append(word)
            since = 0 if MARKED.match(word[0]) else since + (word.start() > hit.start())
            if since == CONTEXT_WORDS:
                break
        done = chain[-1].end()
        chains.append(chain)
    return chains


def find_personal_data(texts: list[str], model: ChainModel) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: those of the patterns, then the model's where no pattern has matched."""
    found = [pattern_spans(t) for t in texts]
    chains = [(i, chain) for i, text in enumerate(texts) for chain in marked_chains(text)]
    decoded = model.decode([[w[0] for w in chain] for _, chain in chains])
    for (i, chain), labels in zip(chains, decoded, strict=True):
        known = [span for span in found[i] if span[1] < chain[-1].end() and span[2] > chain[0].start()]
        for word, label in zip(chain, labels, strict=True):
            if label and not any(a < word.end() and b > word.start() for _, a, b in known):
                found[i].append((LABELS[label], *word.span()))
    order = [*PATTERN_KINDS, *LABELS]
    return [sorted(spans, key=lambda s: (order.index(s[0]), s[1])) for spans in found]


def mark_personal_data(docs: DataFrame, text: str = "text", model: ChainModel | None = None) -> DataFrame:
    """``docs`` with ``personal``: an array of (kind, start, stop) in code points, end exclusive.

    Kinds are ``email``, ``ip``, ``card`` and ``phone`` from the patterns and
    ``secret`` and ``account`` from the model (trained here unless given).
    Null and empty texts have none. A column named ``personal`` is replaced;
    all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model or train())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        names = ("kind", "start", "stop")
        for texts in batches:
            found = find_personal_data([t or "" for t in texts.to_pylist()], sent.value)
            yield pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], kind)

    return docs.withColumn("personal", F.arrow_udf(run, SPANS)(F.col(text)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind of pattern, a digest of the patterns' spans, and all spans of every document."""
    marked = mark_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind))
    spelled = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return marked.select("doc_id", "personal").select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(spelled(F.filter(spans, lambda s: s["kind"].isin(*PATTERN_KINDS))), 256).alias("base_sha256"),
        spelled(spans).alias("spans"),
    )
