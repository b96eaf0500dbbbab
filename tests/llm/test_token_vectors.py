"""Tokens seen once share their vectors; each equals the one fitted to its own counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from furrow.llm import language_model as lm


def test_tokens_seen_once_are_not_fitted_one_by_one(monkeypatch):
    random = np.random.default_rng(1)
    contexts = random.normal(0, 1, (lm.CLASSES, lm.VECTOR_SIZE)).astype(np.float32)
    pairs = random.integers(0, 50, (lm.CLASSES, lm.CLASSES)).astype(float)
    seen = [[{"before": int(random.integers(lm.CLASSES)), "times": 1}] for _ in range(300)] + [[{"before": 3, "times": 2}, {"before": 9, "times": 1}]] * 5
    words = [b"w%d" % i for i in range(len(seen))]
    kind = pa.list_(pa.struct([("before", pa.int32()), ("times", pa.int64())]))
    fitted = []
    fit = lm.train_tokens
    monkeypatch.setattr(lm, "train_tokens", lambda counts, *rest: fitted.append(len(counts)) or fit(counts, *rest))
    batch = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(seen, kind)], ["token", "seen"])
    (found,) = lm._fit_tokens(contexts, pairs)(iter([batch]))
    assert fitted[-1] == 5

    usual = pairs / pairs.sum(axis=0)
    counts = np.zeros((len(words), lm.CLASSES))
    for i, entries in enumerate(seen):
        for e in entries:
            counts[i, e["before"]] = e["times"]
    expected = usual.T[[lm.shared_class(w) for w in words]] * counts.sum(axis=1, keepdims=True)
    vectors = found.column(1).flatten().to_numpy().reshape(-1, lm.VECTOR_SIZE)
    assert np.allclose(vectors, fit(counts, expected, contexts), atol=1e-5)
