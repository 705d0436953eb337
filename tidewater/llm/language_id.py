"""Name the language of a text by averaged embeddings of its subwords.

A text is the mean of the embeddings of its letter groups of two to four
bytes, hashed into BUCKETS, under a linear softmax. Since both are linear, a
text is scored by averaging one row of class scores per letter group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.samples import held_out
from tidewater.llm.tables import arrow_map

BUCKETS = 1 << 13
DIMENSIONS = 16
MAX_SAMPLE = 4000
UNKNOWN = "und"


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each group of 2, 3 and 4 bytes, with A-Z lower-cased and all but letters as a gap."""
    data, offsets = hashing.text_bytes(column)
    table = np.arange(256, dtype=np.uint32)
    table[65:91] = table[97:123]
    table[:128][[not chr(b).isalpha() for b in range(128)]] = 32
    codes, rows = table[data], np.repeat(np.arange(len(column)), np.diff(offsets))
    groups, owners = [], []
    for n in (2, 3, 4):
        if len(codes) < n:
            break
        h = codes[:len(codes) - n + 1].copy()
        for j in range(1, n):
            h = h * np.uint32(0x01000193) + codes[j:len(codes) - n + 1 + j]
        h = (h * np.uint32(0x9E3779B1)) >> np.uint32(19)
        inside = (rows[:len(h)] == rows[n - 1:]) & ((codes[:len(h)] != 32) | (codes[1:len(h) + 1] != 32))
        groups.append(h[inside])
        owners.append(rows[:len(h)][inside])
    if not groups:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(owners), np.concatenate(groups).astype(np.int64)


@dataclass
class LanguageModel:
    """Class scores per bucket, a bias, and the lowest probability at which an answer is trusted."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        rows, buckets = subwords(column)
        n = np.maximum(np.bincount(rows, minlength=len(column)), 1)
        z = np.stack([np.bincount(rows, self.scores[buckets, j], len(column)) for j in range(len(self.languages))], axis=1)
        return softmax(z / n[:, None] + self.bias)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(sample: DataFrame, epochs: int = 4, seed: int = 1) -> LanguageModel | None:
    """Learn from (text, label), a bounded sample, by stochastic gradient descent.

    A tenth of the sample sets the temperature of the probabilities and the
    level below which one answer in twenty of that tenth lies.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, buckets = subwords(batch.column(0))
        cells, n = np.unique(rows * BUCKETS + buckets, return_counts=True)
        per_row = np.bincount(cells // BUCKETS, minlength=batch.num_rows)
        return pa.RecordBatch.from_arrays([hashing.lists((cells % BUCKETS).astype(np.int32), per_row),
                                           hashing.lists(n.astype(np.int32), per_row), batch.column(1)],
                                          names=["buckets", "counts", "label"])

    seen = arrow_map(sample, count, "buckets array<int>, counts array<int>, label string").toArrow().to_pydict()
    languages = sorted(set(seen["label"]))
    if not languages:
        return None
    y = np.searchsorted(languages, seen["label"])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    check, train = order[:max(1, len(y) // 10)], order[len(y) // 10:]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    out, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))

    def means(ids: np.ndarray) -> np.ndarray:
        x = np.zeros((len(ids), BUCKETS))
        for i, doc in enumerate(ids):
            x[i, seen["buckets"][doc]] = seen["counts"][doc]
        return x / np.maximum(x.sum(axis=1, keepdims=True), 1)

    for epoch in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 64):
            ids = train[at:at + 64]
            x = means(ids)
            hidden = x @ embed
            error = softmax(hidden @ out + bias)
            error[np.arange(len(ids)), y[ids]] -= 1
            rate = 40.0 * (1 - epoch / epochs) / len(ids)
            embed -= rate * 10 * (x.T @ (error @ out.T))
            out -= rate * 0.1 * (hidden.T @ error)
            bias -= rate * 0.01 * error.sum(axis=0)
    z = np.concatenate([means(check[at:at + 256]) @ embed @ out + bias for at in range(0, len(check), 256)])
    loss = lambda t: -np.log(softmax(z * t)[np.arange(len(check)), y[check]] + 1e-12).mean()
    heat = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    return LanguageModel(languages, (embed @ out * heat).astype(np.float32), bias * heat,
                         float(np.quantile(softmax(z * heat).max(axis=1), 0.05)))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of (doc_id, text): doc_id, lang_pred, score and trusted.

    Null texts and those without a letter are ``und`` with score 0. ``trusted``
    is false for them and for answers below the model's lowest probability.
    Without a model, as no labelled text exists, every text is ``und``.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if model is None:
            names, scores = np.full(batch.num_rows, UNKNOWN), np.zeros(batch.num_rows)
        else:
            p = model.probabilities(batch.column(1))
            names, scores = np.array(model.languages)[p.argmax(axis=1)], p.max(axis=1)
        lettered = batch.column(2).to_numpy(zero_copy_only=False)
        scores = np.where(lettered, scores, 0.0)
        trusted = lettered & (scores >= (model.least if model else 2))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.where(lettered, names, UNKNOWN).astype(object), pa.string()), pa.array(scores), pa.array(trusted)],
            names=["doc_id", "lang_pred", "score", "trusted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return arrow_map(docs.select(F.col("doc_id").cast("bigint"), "text", lettered), run,
                     "doc_id bigint, lang_pred string, score double, trusted boolean")


def training_sample(docs: DataFrame, most: int = MAX_SAMPLE) -> DataFrame:
    """(text, label) of at most ``most`` documents with a language that are not held out."""
    ids = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(5, 0))
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return ids.join(F.broadcast(chosen), "doc_id").select("text", F.col("lang").alias("label"))
