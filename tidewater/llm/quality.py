"""Score the quality of documents by their passages.

Labels belong to documents, but a few bad passages may decide them. Every
passage is encoded, a gated attention learned from the document labels weighs
the passages, and the weighted mean is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map

PASSAGE_BYTES = 1000
MAX_SAMPLE = 6000
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",;:", "!?", "|", "#*$%&<>=@^~")
N_KINDS = len(KINDS) + 2  # and other ASCII characters, and the bytes of all others
FEATURES = N_KINDS * N_KINDS + 2
HIDDEN = 24


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the features of each passage; an empty text has one passage of zeros.

    Features are the shares of neighbouring character kinds, as square roots,
    and of words that repeat the last one or the last but one.
    """
    data, offsets = hashing.text_bytes(column)
    kinds = np.full(256, len(KINDS), dtype=np.int64)
    kinds[128:] = len(KINDS) + 1
    for i, letters in enumerate(KINDS):
        kinds[list(letters.encode())] = i
    lengths = np.diff(offsets)
    n = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    first = np.cumsum(n) - n
    owner = np.repeat(np.arange(len(column)), n)
    place = np.repeat(first, lengths) + (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)) // PASSAGE_BYTES
    out = np.zeros((len(owner), FEATURES))
    code = kinds[data]
    same = place[1:] == place[:-1]
    pairs = np.bincount((place[1:] * N_KINDS**2 + code[:-1] * N_KINDS + code[1:])[same], minlength=len(owner) * N_KINDS**2)
    pairs = pairs.reshape(len(owner), -1)
    out[:, :N_KINDS**2] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    words = hashing.tokens(column, "space")
    at = place[words.starts] if len(words.starts) else np.zeros(0, dtype=np.int64)
    total = np.maximum(np.bincount(at, minlength=len(owner)), 1)
    for lag in (1, 2):
        again = (words.hashes[lag:] == words.hashes[:-lag]) & (words.rows[lag:] == words.rows[:-lag])
        out[:, -lag] = np.bincount(at[lag:][again], minlength=len(owner)) / total
    return owner, out


def _sum_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((n, values.shape[1]))
    np.add.at(out, owner, values)
    return out


class QualityModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, HIDDEN), "shift": (1, HIDDEN), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                 "attend": (HIDDEN, 1), "score": (HIDDEN, 1), "bias": (1, 1)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if s[0] > 1 else np.zeros(s) for k, s in shape.items()}

    def forward(self, owner: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        weight = np.exp(np.clip((content * gate) @ w["attend"], -30, 30))
        weight /= _sum_by(owner, weight, n)[owner]
        pooled = _sum_by(owner, weight * h, n)
        p = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["bias"], -30, 30)))
        return p[:, 0], {"h": h, "content": content, "gate": gate, "weight": weight, "pooled": pooled}

    def gradients(self, owner: np.ndarray, x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> dict[str, np.ndarray]:
        """Of the cross entropy, with each document's ``cost``."""
        w = self.weights
        p, s = self.forward(owner, x, len(y))
        error = (cost * (p - y))[:, None] / len(y)
        to_pooled = (error @ w["score"].T)[owner]
        to_weight = (to_pooled * (s["h"] - s["pooled"][owner])).sum(axis=1, keepdims=True) * s["weight"]
        to_content = to_weight @ w["attend"].T * s["gate"] * (1 - s["content"] ** 2)
        to_gate = to_weight @ w["attend"].T * s["content"] * s["gate"] * (1 - s["gate"])
        to_h = (to_pooled * s["weight"] + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - s["h"] ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0, keepdims=True), "content": s["h"].T @ to_content,
                "gate": s["h"].T @ to_gate, "attend": (s["content"] * s["gate"]).T @ to_weight,
                "score": s["pooled"].T @ error, "bias": error.sum(keepdims=True)}


def fit(sample: DataFrame, steps: int = 600, seed: int = 1) -> QualityModel:
    """Learn from (text, label), a bounded sample with labels 0 and 1; both labels weigh alike.

    Without any labelled text the model is untrained and scores near a half.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, x = passages(batch.column(0))
        n = np.bincount(owner, minlength=batch.num_rows) * FEATURES
        return pa.RecordBatch.from_arrays([hashing.lists(x.astype(np.float32).ravel(), n), batch.column(1)], names=["x", "y"])

    seen = arrow_map(sample.select("text", F.col("label").cast("double")), encode, "x array<float>, y double").toArrow()
    model, rng = QualityModel(seed), np.random.default_rng(seed)
    if not len(seen):
        return model
    docs = [v.values.to_numpy().reshape(-1, FEATURES) for v in seen.column("x")]
    y = seen.column("y").to_numpy()
    cost = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        ids = rng.integers(0, len(docs), 64)
        owner = np.repeat(np.arange(64), [len(docs[i]) for i in ids])
        for k, g in model.gradients(owner, np.concatenate([docs[i] for i in ids]), y[ids], cost[ids]).items():
            a, b = moment[k]
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            model.weights[k] -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of (doc_id, text): doc_id and score, near 1 for good documents. A null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, x = passages(batch.column(1))
        p, _ = model.forward(owner, x, batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], names=["doc_id", "score"])

    return arrow_map(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, score double")
