"""Find passages of benchmark items in documents.

An item's windows of ``window`` words are sets to be found whole. A document
that holds a window holds its rarest word too, so only that word is joined.
Its place in the window bounds where the window must lie, and the words there
are then compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map, maybe_in, membership, stored

WINDOW = 10


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct (item_id, words) for every run of ``window`` words; a shorter item is one window."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = hashing.tokens(batch.column(1), "symbol", lower=True)
        left = hashing.words_left(t)
        first = np.arange(len(left)) == t.first[t.rows]
        at = np.flatnonzero((left >= window) | first)
        counts = np.minimum(left[at], window)
        index = np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(t.rows[at])), hashing.lists(t.hashes[index].view(np.int64), counts)],
            names=["item_id", "words"])

    return arrow_map(items.select(F.col("item_id").cast("string"), "text"), cut,
                     "item_id string, words array<bigint>").distinct()


def word_counts(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """How often each word that ``known`` lets through occurs in all texts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hashing.tokens(batch.column(0), "symbol", lower=True).hashes
        words, n = np.unique(words[maybe_in(known, words)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return arrow_map(texts, count, "word bigint, n bigint", rows=2000).groupBy("word").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, known: np.ndarray, rare: np.ndarray, shortest: int, window: int) -> DataFrame:
    """Per document its word count and the places that may hold a window.

    A place is a word that ``rare`` lets through, inside a run of at least
    ``shortest`` words that ``known`` lets through, with the window - 1 words
    on either side of it.
    """
    place = pa.struct([("at", pa.int64()), ("word", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64()))])

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = hashing.tokens(batch.column(1), "symbol", lower=True)
        inside = maybe_in(known, t.hashes)
        breaks = np.ones(len(inside), dtype=bool)
        breaks[1:] = (inside[1:] != inside[:-1]) | (t.rows[1:] != t.rows[:-1])
        runs = np.flatnonzero(breaks)
        length = np.diff(runs, append=len(inside))
        at = np.flatnonzero(np.repeat(length >= shortest, length) & inside & maybe_in(rare, t.hashes))
        begin = t.first[t.rows[at]]
        low = np.maximum(begin, at - window + 1)
        counts = np.minimum(t.first[t.rows[at] + 1], at + window) - low
        index = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = pa.StructArray.from_arrays(
            [pa.array(at - begin), pa.array(t.hashes[at].view(np.int64)), pa.array(low - begin),
             hashing.lists(t.hashes[index].view(np.int64), counts)], fields=list(place))
        per_row = np.bincount(t.rows[at], minlength=batch.num_rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(t.counts.astype(np.int64)),
             pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32), found)],
            names=["doc_id", "n_words", "places"])

    return arrow_map(docs, find, "doc_id bigint, n_words bigint, places "
                                 "array<struct<at: bigint, word: bigint, start: bigint, words: array<bigint>>>")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit and items (sorted ids, as text).

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII
    characters. n_hit counts the words inside any occurrence of a window. A
    null or empty text has no words; a null or empty item has no window.
    Repeated rows are each answered; repeated items count once.
    """
    windows = stored(item_windows(items, window), "item-windows")
    shortest = windows.agg(F.min(F.size("words"))).first()[0] or window
    vocabulary = windows.select(F.explode("words").alias("word"))
    known = membership(vocabulary)
    counts = word_counts(docs.select("text"), known)
    placed = windows.select("item_id", "words", F.posexplode("words").alias("offset", "word"))
    prefixes = stored(
        placed.join(counts, "word").groupBy("item_id", "words")
        .agg(F.min(F.struct("n", "word", "offset")).alias("rarest"))
        .select("item_id", F.col("words").alias("window"), "rarest.word", "rarest.offset"), "item-prefixes")
    rare = membership(prefixes.select("word"))
    rows = stored(candidates(docs.select(F.col("doc_id").cast("bigint"), "text"), known, rare, shortest, window)
                  .withColumn("row", F.monotonically_increasing_id()), "document-places")
    start = F.col("at") - F.col("offset")
    first = start - F.col("start") + 1
    hits = (rows.select("row", F.explode("places").alias("p")).select("row", "p.*").join(prefixes, "word")
            .where((start >= F.col("start")) & (first + F.size("window") - 1 <= F.size("words")))
            .where(F.slice("words", first.cast("int"), F.size("window")) == F.col("window"))
            .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                                F.array_sort(F.collect_set(F.struct(start.alias("a"), (start + F.size("window")).alias("b"))))
                                .alias("spans")))
    covered = F.expr("aggregate(spans, struct(0L AS n, 0L AS b), (s, x) -> "
                     "struct(s.n + greatest(x.b - greatest(s.b, x.a), 0L) AS n, greatest(s.b, x.b) AS b), s -> s.n)")
    return rows.select("row", "doc_id", "n_words").join(hits.select("row", "items", covered.alias("n_hit")), "row", "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
