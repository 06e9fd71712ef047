"""Quality classifier: attention-based multiple-instance learning over passages.

Labels say whether a whole document is good; they do not say which part is
bad.  Each document is therefore a bag of passages of 512 bytes.  A passage is
described by how often each kind of character follows each other kind and by
how many of its words repeat the word before, so the model reads form, not
vocabulary, and works in every language.  An encoder turns each passage into a
vector, gated attention learned from the document labels weighs the passages,
and the weighted mean is scored.  Every passage of every text is encoded,
in training too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.common import fold, table, text_groups, utf8
from termloom.llm.labelled import TRAINING_DOCUMENTS, labelled_sample

PASSAGE = 512
ACCEPT = 0.3
GROUP_BYTES = 1 << 20

#: Kinds of characters; bytes not listed are symbols (kind 0).
_KINDS = [b"", b" \t", b"\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".", b",;:", b"!?", b"|",
          b"'\"()-", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100))]
_KIND = np.zeros(256, dtype=np.int32)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _i
KINDS = len(_KINDS)
FEATURES = KINDS * KINDS + 2
_MARK = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.int64)


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and how many each text has (one at least)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    within = np.arange(len(data)) - np.repeat(starts, sizes)
    passage = np.repeat(first, sizes) + within // PASSAGE
    kind = _KIND[data]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[starts[sizes > 0]] = 1
    pairs = np.bincount(passage * (KINDS * KINDS) + before * KINDS + kind, minlength=total * KINDS * KINDS)
    x = np.zeros((total, FEATURES), dtype=np.float32)
    length = np.bincount(passage, minlength=total).astype(np.float32)
    x[:, :-2] = np.sqrt(pairs.reshape(total, -1) / np.maximum(length, 1)[:, None])
    blank = (kind == 1) | (kind == 2)
    heads = np.flatnonzero(~blank & ((before == 1) | (before == 2)))
    if len(heads):
        mark = np.where(blank, 0, _MARK[data])
        word = np.add.reduceat(mark, heads)
        again = np.zeros(len(heads), dtype=bool)
        again[1:] = (word[1:] == word[:-1]) & (np.searchsorted(starts, heads[1:], "right") == np.searchsorted(starts, heads[:-1], "right"))
        n = np.bincount(passage[heads], minlength=total)
        x[:, -2] = np.bincount(passage[heads], weights=again, minlength=total) / np.maximum(n, 1)
    x[:, -1] = length / PASSAGE
    return x, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``enc``, gate ``tan``/``sig``/``att`` and output weights ``out``; ``prior`` is the score when nothing was learned."""

    weights: dict[str, np.ndarray] | None
    prior: float = 0.5

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple:
        w = self.weights
        first = np.cumsum(counts) - counts
        h = np.tanh(x @ w["enc"] + w["enc0"])
        t, g = np.tanh(h @ w["tan"]), _sigmoid(h @ w["sig"])
        e = (t * g) @ w["att"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
        a = e / np.repeat(np.add.reduceat(e, first), counts)
        z = np.add.reduceat(h * a[:, None], first)
        return _sigmoid(z @ w["out"] + w["out0"]), h, t, g, a, z

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.prior)
        return self.forward(*passages(texts))[0].astype(np.float64)


def fit(x: np.ndarray, counts: np.ndarray, y: np.ndarray, steps: int = 300, width: int = 16, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on the cross-entropy of the document labels."""
    if len(y) == 0 or y.min() == y.max():
        return AttentionModel(None, float(y.mean()) if len(y) else 0.5)
    rng = np.random.default_rng(11)
    shapes = {"enc": (x.shape[1], width), "enc0": (width,), "tan": (width, 8), "sig": (width, 8), "att": (8,), "out": (width,), "out0": (1,)}
    w = {k: (rng.normal(0, s[0] ** -0.5, s) if k[-1] != "0" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    model, m, v = AttentionModel(w), {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        p, h, t, g, a, z = model.forward(x, counts)
        err = ((p - y) / len(y)).astype(np.float32)
        dz = np.repeat(err[:, None] * w["out"], counts, axis=0)
        da = (dz * h).sum(axis=1)
        first = np.cumsum(counts) - counts
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), counts))
        dt, dg = de[:, None] * w["att"] * g * (1 - t * t), de[:, None] * w["att"] * t * g * (1 - g)
        dh = (dz * a[:, None] + dt @ w["tan"].T + dg @ w["sig"].T) * (1 - h * h)
        grads = {"enc": x.T @ dh, "enc0": dh.sum(axis=0), "tan": h.T @ dt, "sig": h.T @ dg, "att": (t * g).T @ de,
                 "out": z.T @ err, "out0": err.sum(keepdims=True)}
        for k, grad in grads.items():
            grad = grad + decay * w[k]
            m[k] = 0.9 * m[k] + 0.1 * grad
            v[k] = 0.99 * v[k] + 0.01 * grad * grad
            w[k] -= (0.03 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [passages([text])[0].astype(np.float16).tobytes() for text in utf8(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1)], ["bag", "label"])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """A model from ``labels`` (doc_id, quality), fitted on all passages of at most ``limit`` documents outside fold 0."""
    rows = labelled_sample(docs, labels, "quality", limit).mapInArrow(_bags, "bag binary, label int").limit(limit).collect()
    rows.sort(key=lambda r: (r.label, r.bag))  # arrival order must not change the fit
    bags = [np.frombuffer(r.bag, dtype=np.float16).reshape(-1, FEATURES) for r in rows]
    x = np.concatenate(bags).astype(np.float32) if bags else np.zeros((0, FEATURES), np.float32)
    return fit(x, np.array([len(b) for b in bags], dtype=np.int64), np.array([r.label for r in rows], dtype=np.float32))


def with_quality(docs: DataFrame, model: AttentionModel, column: str = "quality_score") -> DataFrame:
    """``(row, <column>)``: every row of ``docs`` as a struct, whatever its columns are called, with its score from 0 to 1.

    Null and empty texts are scored as one empty passage.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            scores = [model.score(texts[i:j]) for i, j in text_groups(texts, GROUP_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["row", column])

    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, {column} double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, ``predicted`` 1 from a score of 0.3; ``held_out`` rows were not trained on."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, table(spark, data_dir, "labels"))
    ids = docs.select(F.col("doc_id"), F.col("text"))
    scored = with_quality(ids, model, "score").select("row.doc_id", "score")
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
