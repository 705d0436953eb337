"""Score documents for toxic words, also where these are disguised.

A disguised word, such as one with digits for letters, drawn-out letters or
gaps between them, is read as a noisy copy of a plain one. Each character may
stand for several letters or none. The likeliest path through these choices
under a letter model of the corpus restores the word, or several where a gap is
likelier to part two words, and the restored text is scored by a linear model over words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map, stored, summed

# Letters that a digit or sign commonly stands for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
GAPS = " .-_*"
REMEMBERED = 40  # longer words are restored anew each time
MAX_SAMPLE = 20_000
MIN_LIFT = 3  # how far, in standard deviations, a word is more frequent in toxic texts than chance explains
PENALTY = 0.1  # of large weights


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each letter follows each two, over all texts; 0 is any other character."""
    table = np.zeros(256, dtype=np.int64)
    table[97:123] = table[65:91] = np.arange(1, 27)

    def count(batch: pa.RecordBatch) -> np.ndarray:
        codes = table[hashing.text_bytes(batch.column(0))[0]]
        return np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)

    return summed(texts, count, 27**3).reshape(27, 27, 27)


@dataclass
class Restorer:
    """Finds the likeliest plain word behind a disguised one."""

    counts: np.ndarray
    known: dict[tuple[str, bool], str] = field(default_factory=dict)

    def __post_init__(self):
        seen = self.counts + 0.5
        self.gain = (np.log(seen / seen.sum(axis=2, keepdims=True)) + np.log(27)).tolist()

    def word(self, token: str, doubled: bool = False) -> str:
        """Best path over (last two letters, text so far); dropping a repeat or a gap is free, a word break at a gap is not.

        With ``doubled``, repeats stay as double letters, for words that have such.
        """
        if (token, doubled) in self.known:
            return self.known[token, doubled]
        paths = {(0, 0): (0.0, None)}  # a text is its last character and the text before
        for c in re.sub(r"(.)\1{2,}", r"\1\1", token):
            options = LOOKALIKES.get(c, c if "a" <= c <= "z" else "")
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (value, text) in paths.items():
                steps = [((b, ord(o) - 96), value + self.gain[a][b][ord(o) - 96], (o, text)) for o in options]
                if c in GAPS or not doubled and any(b == ord(o) - 96 for o in options):
                    steps.append(((a, b), value, text))
                if c in GAPS and b:
                    steps.append(((b, 0), value + self.gain[a][b][0] - np.log(27), (" ", text)))
                if not options and c not in GAPS:
                    steps.append(((b, 0), value, (" ", text)))
                for state, score, restored in steps:
                    if state not in after or score > after[state][0]:
                        after[state] = (score, restored)
            paths = after
        text = max(((value + self.gain[a][b][0], text) for (a, b), (value, text) in paths.items()), key=lambda x: x[0])[1]
        letters = []
        while text:
            letters.append(text[0])
            text = text[1]
        best = "".join(reversed(letters))
        if len(self.known) < 200_000 and len(token) <= REMEMBERED:
            self.known[token, doubled] = best
        return best

    def disguised(self, column: pa.Array) -> tuple[list[int], list[str]]:
        """Rows and restored forms of the words in a batch that look disguised."""
        t = hashing.tokens(column, "space")
        data = t.data | np.where((t.data >= 65) & (t.data <= 90), 32, 0).astype(np.uint8)
        letter = (data >= 97) & (data <= 122)
        other = np.zeros(256, dtype=bool)
        other[list("".join(LOOKALIKES).encode())] = True
        other, gap = other[data], np.isin(data, list(b".-_*"))
        odd = np.zeros(len(data), dtype=bool)
        odd[:-1] = other[:-1] & letter[1:]
        odd[:-2] |= letter[:-2] & letter[2:] & gap[1:-1]
        later = np.zeros(len(data), dtype=bool)
        later[1:] = letter[:-1] & other[1:] & (data[1:] != ord("!"))  # which mostly ends a sentence
        later[1:] |= letter[1:] & (data[1:] == data[:-1])
        later[t.offsets[t.offsets < len(data)]] = False  # the byte before is another text's
        odd |= later
        total = np.concatenate([[0], np.cumsum(odd)])
        length = t.ends - t.starts
        found = np.flatnonzero(total[t.ends] > total[t.starts])
        _, first, same = np.unique(t.hashes[found], return_index=True, return_inverse=True)
        tokens = [data[t.starts[i]:t.ends[i]].tobytes().decode("utf-8", "replace").strip(".,;:!?-_*()\"'") for i in found[first]]
        restored = [self.word(token) for token in tokens]
        rows, words = t.rows[found].tolist(), [restored[i] for i in same.tolist()]
        others = [self.word(token, doubled=True) for token in tokens]
        differ = np.array([x != y for x, y in zip(restored, others, strict=True)], dtype=bool)[same]
        rows += t.rows[found[differ]].tolist()
        words += [others[i] for i in same[differ].tolist()]
        if len(length):
            length -= (length > 1) & np.isin(data[t.ends - 1], list(b".,;:!?"))
        single = (length == 1) & (letter | other)[t.starts] if len(t.starts) else np.zeros(0, dtype=bool)
        at = np.flatnonzero(single)
        cuts = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(t.rows[at], prepend=-1) > 0))
        for a, b in pairwise([*cuts, len(at)]):
            run = t.starts[at[a:b]]
            if b - a > 1 and letter[run].any():
                letters = data[run].tobytes().decode()
                wide = [0, *np.flatnonzero(np.diff(run) > 2) + 1, len(run)]
                readings = {letters, " ".join(letters), *(letters[i:j] for i, j in pairwise(wide))}
                restored = {self.word(reading, doubled) for reading in readings for doubled in (False, True)}
                rows += [int(t.rows[at[a]])] * len(restored)
                words += sorted(restored)
        return rows, words


def restored_words(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct words of each text, restored ones among them."""
    plain = hashing.tokens(column, "symbol", lower=True)
    rows, words = restorer.disguised(column)
    extra = hashing.tokens(pa.array(words, pa.string()), "symbol", lower=True)
    owner = np.concatenate([plain.rows, np.array(rows, dtype=np.int64)[extra.rows]])
    value = np.concatenate([plain.hashes, extra.hashes])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


@dataclass
class ToxicityModel:
    """Weights of words, by sorted hash, and a bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        total = np.full(n, self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = self.words[at] == words
            total += np.bincount(rows[hit], self.weights[at[hit]], n)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(sample: DataFrame, restorer: Restorer, steps: int = 400) -> ToxicityModel:
    """Learn from (text, label), a bounded sample with labels 0 and 1; equal texts count once.

    The words are all that at least three toxic texts hold and whose lift is
    MIN_LIFT or more. Without toxic texts every score is low.
    """

    def words(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, values = restored_words(batch.column(0), restorer)
        return pa.RecordBatch.from_arrays(
            [hashing.lists(values.view(np.int64), np.bincount(rows, minlength=batch.num_rows)), batch.column(1)], names=["words", "y"])

    seen = stored(arrow_map(sample.dropDuplicates(["text"]).select("text", F.col("label").cast("double")), words,
                            "words array<bigint>, y double"), "toxicity-sample")
    share = seen.agg(F.avg("y")).first()[0]
    if not share:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -3.0)
    n, toxic = F.count("*"), F.sum("y")
    chosen = (seen.select("y", F.explode("words").alias("word")).groupBy("word").agg(n.alias("n"), toxic.alias("toxic"))
              .where((F.col("toxic") >= 3) & (F.col("toxic") - F.col("n") * share >= MIN_LIFT * F.sqrt(F.col("n") * share))).select("word"))
    known = np.sort(chosen.toArrow().column("word").to_numpy().view(np.uint64))

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch.column(0).flatten().to_numpy().view(np.uint64)
        rows = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
        hit = np.isin(words, known)
        return pa.RecordBatch.from_arrays(
            [hashing.lists(np.searchsorted(known, words[hit]), np.bincount(rows[hit], minlength=batch.num_rows)), batch.column(1)],
            names=["places", "y"])

    docs = arrow_map(seen, places, "places array<bigint>, y double").toArrow()
    found, y = docs.column("places").combine_chunks(), docs.column("y").to_numpy()
    row, place = np.repeat(np.arange(len(docs)), found.value_lengths().to_numpy()), found.flatten().to_numpy()
    texts = np.bincount(place, minlength=len(known))
    weights, bias = np.zeros(len(known)), np.log(share / (1 - share + 1e-9) + 1e-9)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[place], len(y)) + bias, -30, 30))) - y
        slope = np.bincount(place, error[row], len(known)) + PENALTY * weights
        weights -= slope / (0.25 * texts + PENALTY) / 2
        bias -= error.mean()
    return ToxicityModel(known, weights, float(bias))


def score(docs: DataFrame, model: ToxicityModel, restorer: Restorer) -> DataFrame:
    """Per row of (doc_id, text): doc_id and score, near 1 for toxic documents. A null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, words = restored_words(batch.column(1), restorer)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows, words, batch.num_rows))],
                                          names=["doc_id", "score"])

    return arrow_map(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, score double")
