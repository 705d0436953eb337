"""Find passages that several documents share, also with small changes.

Texts are cut into paragraphs at every newline and end of a sentence, so a
passage is cut alike wherever it stands. Paragraphs that collide
in a band of their MinHash signature are compared by their exact five-word
shingles, all pairs in effect, and linked ones form one group. Shared paragraphs that
follow each other in several places make up a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm import hashing
from tidewater.llm.jaccard_join import linked_nodes
from tidewater.llm.tables import arrow_map, marked, maybe_in, maybe_shared, membership, shared_signatures, stored

SHINGLE = 5
PERCENT = 80
BANDS, BAND_ROWS = 5, 3  # two paragraphs at 80 % collide with odds of 97 %
LEAST_SHINGLES = -(-PERCENT // (100 - PERCENT))  # different sets of fewer shingles are less alike than PERCENT
MIN_WORDS = 30
GAP = 30  # so many changed words may part two shared paragraphs of one passage
_SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def paragraphs(column: pa.Array) -> tuple[hashing.Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """The batch cut into paragraphs: tokens whose rows are paragraphs, each one's row and first word, its shingles' hashes by row."""
    t = hashing.tokens(column, "symbol", lower=True)
    stop = np.isin(t.data, list(b".!?"))
    stop[:-1] &= hashing.separators("symbol")[t.data[1:]]  # not the point in 3.5
    stops = np.cumsum(stop | (t.data == 10))
    new = np.ones(len(t.rows), dtype=bool)
    new[1:] = (stops[t.starts[1:]] > stops[t.starts[:-1]]) | (t.rows[1:] != t.rows[:-1])
    first = np.flatnonzero(new)
    owner = t.rows[first]
    parts = hashing.Tokens(t.hashes, np.cumsum(new) - 1, t.starts, t.ends, np.append(first, len(new)), t.data, t.offsets)
    return parts, owner, first - t.first[owner], first


def _keys(t: hashing.Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their count per paragraph, and the key of each paragraph's set."""
    rows, values = hashing.shingle_sets(t, SHINGLE)
    sizes = np.bincount(rows, minlength=len(t.first) - 1)
    starts = np.cumsum(sizes) - sizes
    keys = np.add.reduceat(hashing.mixed(values + np.uint64(3)), starts) if len(values) else np.zeros(0, dtype=np.uint64)
    return values, sizes, hashing.mixed(keys)


def placed_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, at, n_words, key) of every paragraph."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        t, owner, at, _ = paragraphs(batch.column(1))
        _, _, keys = _keys(t)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owner)), pa.array(at), pa.array(t.counts), pa.array(keys.view(np.int64))],
            names=["doc_id", "at", "n_words", "key"])

    return arrow_map(docs, run, "doc_id bigint, at bigint, n_words bigint, key bigint NOT NULL")


def _bands(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bands of each paragraph and its key, once for equal paragraphs.

    Paragraphs of fewer than LEAST_SHINGLES have none, as they are like enough
    only to equal ones.
    """
    values, sizes, keys = _keys(paragraphs(column)[0])
    new = np.zeros(len(keys), dtype=bool)
    new[np.unique(keys, return_index=True)[1]] = True
    new &= sizes >= LEAST_SHINGLES
    values, sizes, keys = values[np.repeat(new, sizes)], sizes[new], keys[new]
    bands = np.zeros((len(sizes), BANDS), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS if len(sizes) else []):
        least = np.minimum.reduceat(hashing.mixed(values ^ seed), np.cumsum(sizes) - sizes)
        bands[:, i // BAND_ROWS] = hashing.mixed(bands[:, i // BAND_ROWS] + least + np.uint64(i))
    return bands.ravel(), np.repeat(keys, BANDS)


def marked_bands(texts: DataFrame) -> DataFrame:
    """The bands of each paragraph, marked with its key."""
    return arrow_map(texts, lambda batch: marked(*_bands(batch.column(0))), "marked bigint")


def paragraph_bands(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(sig, key): the bands of each paragraph that ``wanted``, a filter of shared signatures, lets through."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bands, keys = _bands(batch.column(0))
        kept = maybe_shared(wanted, bands)
        return pa.RecordBatch.from_arrays([pa.array(bands[kept].view(np.int64)), pa.array(keys[kept].view(np.int64))], names=["sig", "key"])

    return arrow_map(texts, run, "sig bigint, key bigint")


def paragraph_sets(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(key, shingles) of the paragraphs whose key ``wanted`` lets through, each once."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, sizes, keys = _keys(paragraphs(batch.column(0))[0])
        kept = maybe_in(wanted, keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[kept].view(np.int64)), hashing.lists(values[np.repeat(kept, sizes)].view(np.int64), sizes[kept])],
            names=["key", "shingles"])

    return arrow_map(texts, run, "key bigint, shingles array<bigint>").dropDuplicates(["key"])


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per shared passage and document that holds it.

    doc_id, start and n_words place the passage in the document's words;
    removed_words is how many of these occur earlier, by doc_id and place, and
    first_docs lists where they do. The first holder has its own id there and
    0 removed words. Shared paragraphs make one passage where the same two
    follow each other elsewhere too, with at most GAP changed words between
    them. It has ``min_words`` words at least, and half of them are in shared
    paragraphs. Null, empty and short texts hold none. Rows
    that repeat a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = docs.select("text")
    members = stored(paragraph_bands(texts, shared_signatures(marked_bands(texts))), "bands")
    roots = linked_nodes(members, lambda wanted: paragraph_sets(texts, membership(wanted)), PERCENT).withColumnRenamed("node", "key")
    roots = roots.unionByName(roots.select(F.col("root").alias("key"), "root").distinct())
    place = F.struct("doc_id", "at")
    bounds = lambda window: (F.min(place).over(window), F.max(place).over(window))
    parts = placed_paragraphs(docs).repartition("key").distinct()  # linked and equal paragraphs are found in the same shuffle
    groups = parts.join(roots, "key").groupBy("root").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    low, high = bounds(Window.partitionBy("key"))
    found = (parts.withColumn("low", low).withColumn("high", high).join(roots.join(groups, "root"), "key", "left")
             .withColumn("first", F.coalesce("first", "low")).where(F.col("first") != F.coalesce("last", "high"))
             .select("doc_id", "at", "n_words", F.coalesce("root", "key").alias("root"), F.col("first.doc_id").alias("first_doc"),
                     (place != F.col("first")).alias("later")))
    order = Window.partitionBy("doc_id").orderBy("at")
    before = F.lag(F.struct("root", (F.col("at") + F.col("n_words")).alias("end"))).over(order)
    # What a paragraph follows is known by one hash; one that follows nothing has a hash of its own.
    step = F.when(F.col("at") - F.col("before.end") <= GAP, F.xxhash64("before.root", "root")).otherwise(F.xxhash64(F.lit("at"), "doc_id", "at"))
    found = found.withColumn("before", before).withColumn("step", step).drop("before", "root")
    low, high = bounds(Window.partitionBy("step"))
    end = F.max(F.col("at") + F.col("n_words"))
    return (found.withColumn("begins", F.when(low != high, 0).otherwise(1)).drop("step")
            .withColumn("passage", F.sum("begins").over(order))
            .groupBy("doc_id", "passage").agg(F.min("at").alias("start"), (end - F.min("at")).alias("n_words"),
                                              F.sum(F.when(F.col("later"), F.col("n_words")).otherwise(0)).alias("removed_words"),
                                              F.array_sort(F.collect_set("first_doc")).alias("first_docs"),
                                              F.sum("n_words").alias("same"))
            .where((F.col("n_words") >= min_words) & (2 * F.col("same") >= F.col("n_words"))).drop("passage", "same"))
