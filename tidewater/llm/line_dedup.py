"""Delete runs of lines that occur earlier in the corpus.

A run counts from ``min_lines`` lines or ``min_words`` words on, so a long
passage is found also where it is a single line. A window is a shortest such
run. It is represented by its smallest line hash, its fingerprint. Two equal windows have the same one, so a run that repeats is
bound to share fingerprints with its first occurrence. Only windows whose
fingerprint occurs at two places or more are joined. A matched window is
extended both ways by the matched windows that overlap it, up to the ends of
the repeated run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map, free_name, maybe_in, membership

MIN_LINES = 3
MIN_WORDS = 50


def _words(lines: hashing.Tokens) -> np.ndarray:
    """Number of words in each line."""
    space = hashing.separators("space")[lines.data]
    begins = ~space
    begins[1:] &= space[:-1]
    begins[lines.starts] = ~space[lines.starts]
    total = np.concatenate([[0], np.cumsum(begins)])
    return total[lines.ends] - total[lines.starts]


def _windows(column: pa.Array, min_lines: int, min_words: int) -> tuple[hashing.Tokens, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Lines of a batch and, per number of lines, where each window begins and the line that is its fingerprint.

    A run is left out if it is as long without its first line and also without
    its last one, as the windows within these two cover it.
    """
    lines = hashing.tokens(column, "line")
    total = np.concatenate([[0], np.cumsum(_words(lines))])
    left = hashing.words_left(lines)
    found = []
    for size in range(1, min_lines + 1):
        at = np.flatnonzero(left >= size)
        if size < min_lines:
            at = at[total[at + size] - total[at] >= min_words]
        at = at[np.minimum(total[at + size - 1] - total[at], total[at + size] - total[at + 1]) < min_words]
        found.append((size, at, at + lines.hashes[at[:, None] + np.arange(size)].argmin(axis=1)))
    return lines, found


def fingerprints(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The line hash at each place that is the minimum of some window."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, found = _windows(batch.column(0), min_lines, min_words)
        minima = np.unique(np.concatenate([m for _, _, m in found]))
        return pa.RecordBatch.from_arrays([pa.array(lines.hashes[minima].view(np.int64))], names=["print"])

    return arrow_map(texts, run, "print bigint")


def windows(docs: DataFrame, min_lines: int, min_words: int, repeated: np.ndarray) -> DataFrame:
    """(window, doc_id, text_key, at, lines) of windows whose fingerprint ``repeated`` lets through.

    ``lines`` holds the window's line numbers in the text; empty lines are not part of a window.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, found = _windows(batch.column(2), min_lines, min_words)
        newlines = np.flatnonzero(lines.data == 10)
        number = np.searchsorted(newlines, lines.starts) - np.searchsorted(newlines, lines.offsets)[lines.rows]
        found = [(size, at[maybe_in(repeated, lines.hashes[minima])]) for size, at, minima in found]
        at = np.concatenate([at for _, at in found])
        rows = pa.array(lines.rows[at])
        window = np.concatenate([hashing.shingles(lines, size)[at] for size, at in found])
        inside = np.concatenate([number[(at[:, None] + np.arange(size)).ravel()] for size, at in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(window.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
             pa.array(at - lines.first[lines.rows[at]]),
             hashing.lists(inside, np.concatenate([np.full(len(at), size) for size, at in found]))],
            names=["window", "doc_id", "text_key", "at", "lines"])

    return arrow_map(docs, run, "window bigint, doc_id bigint, text_key bigint, at bigint, lines array<bigint>")


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, cut): line numbers inside runs that occur earlier.

    Earlier means in a smaller doc_id, or further up in the same text. Every
    line named here has an equal line earlier that is not named. ``text_key``
    tells texts under one doc_id apart; rows equal in both share one fate.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    prints = (fingerprints(docs.select("text"), min_lines, min_words).groupBy("print").count()
              .where("count > 1").select("print"))
    found = windows(keyed, min_lines, min_words, membership(prints)).distinct()
    place = F.struct("doc_id", "text_key", "at")
    firsts = (found.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("last"))
              .where("origin <> last").select("window", "origin"))
    later = found.join(firsts, "window").where(place != F.col("origin"))
    return (later.select("doc_id", "text_key", F.explode("lines").alias("line")).groupBy("doc_id", "text_key")
            .agg(F.collect_set("line").alias("cut")))


def without_repeats(docs: DataFrame, min_lines: int = MIN_LINES, removed: str = "n_removed_lines",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated runs cut from ``text``, and the number of lines cut from each.

    Needs doc_id and text; other columns pass through, but for one named
    ``removed``, which is replaced. Null and empty texts,
    and texts shorter than a run, stay as they are.
    """
    docs = docs.drop(removed)
    found = free_name(docs, "cut")
    cuts = repeated_lines(docs, min_lines, min_words).select(F.struct("doc_id", "text_key", "cut").alias(found))
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(F.col(f"{found}.doc_id"))
                       & (F.xxhash64(docs["text"]) == F.col(f"{found}.text_key")), "left")
    rows = joined.select(*docs.columns, F.col(f"{found}.cut").alias(removed))
    at = docs.columns.index("text")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(batch.columns)
        gone = columns[-1]
        if gone.null_count < len(gone):
            texts = columns[at].to_pylist()
            for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
                lost = set(gone[i].as_py())
                texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in lost)
            columns[at] = pa.array(texts, columns[at].type)
        columns[-1] = gone.value_lengths().fill_null(0).cast(pa.int64())
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return arrow_map(rows, cut, docs.withColumn(removed, F.lit(0).cast("bigint")).schema)
