"""Quality rules for documents, with a verdict on whole hosts.

Each document is measured on its words, symbols and repeats. A host's share of
failing documents is shrunk towards all hosts by a beta prior fitted to them,
and a host that still fails too often takes its other documents with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map, free_name, stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_HOST_FAILURES = 0.5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _earlier_equal(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, value): whether an earlier equal one exists, and whether any other does."""
    order = np.lexsort((values, rows))
    r, v = rows[order], values[order]
    same = np.zeros(len(r), dtype=bool)
    same[1:] = (r[1:] == r[:-1]) & (v[1:] == v[:-1])
    other = same.copy()
    other[:-1] |= same[1:]
    earlier, any_other = np.empty_like(same), np.empty_like(other)
    earlier[order], any_other[order] = same, other
    return earlier, any_other


def text_metrics(column: pa.Array) -> dict[str, np.ndarray]:
    """The METRICS of each text; null and empty texts have zeros."""
    words = hashing.tokens(column, "space")
    n = len(column)
    per_row = lambda mask_at: np.diff(np.searchsorted(mask_at, words.offsets))
    out = {"n_words": words.counts}
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
    out["word_chars"] = np.bincount(words.rows, points[words.ends] - points[words.starts], n).astype(np.int64)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    out["n_symbols"] = per_row(np.flatnonzero(symbol[words.data]))
    lines = hashing.tokens(column, "line")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    repeated, _ = _earlier_equal(lines.rows[has_word], lines.hashes[has_word])
    out["n_dup_lines"] = np.bincount(lines.rows[has_word][repeated], minlength=n)
    full = np.flatnonzero(hashing.words_left(words) >= REPEAT_WINDOW)
    _, twice = _earlier_equal(words.rows[full], hashing.shingles(words, REPEAT_WINDOW)[full])
    edge = np.zeros(len(words.rows) + 1, dtype=np.int64)
    np.add.at(edge, full[twice], 1)
    np.add.at(edge, full[twice] + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(words.rows[np.cumsum(edge)[:-1] > 0], minlength=n)
    return out


def measured(docs: DataFrame, text: str, name: str) -> DataFrame:
    """The documents with one more column, the struct of their METRICS."""
    at = docs.columns.index(text)

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        metrics = text_metrics(batch.column(at))
        struct = pa.StructArray.from_arrays([pa.array(metrics[m].astype(np.int64)) for m in METRICS], list(METRICS))
        return pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*batch.schema.names, name])

    fields = StructType([StructField(m, LongType()) for m in METRICS])
    return arrow_map(docs, add, StructType([*docs.schema.fields, StructField(name, fields)]))


def base_failed(metrics: str) -> Column:
    """Too short, or made mostly of repeated passages."""
    words, repeated = F.col(f"{metrics}.n_words"), F.col(f"{metrics}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Per host of (host, failed): its share of failing documents, shrunk by the prior.

    The prior's mean and spread are those of the hosts' own shares, less the
    spread that chance alone gives hosts of their size.
    """
    hosts = stored(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "host-failures")
    share = F.col("failures") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(share), F.var_pop(share), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return hosts.select("host", F.lit(0.0).alias("rate"))
    between = max(spread - mean * (1 - mean) * chance, 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.select("host", ((F.col("failures") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", name: str = "verdict",
          max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The documents with a struct column ``name``: METRICS, base_failed, host_rate and kept.

    Every row is kept and judged on its own, repeated ones too. A null or empty
    text has no words and fails. A null host has no rate and rejects nothing.
    The other columns pass through; ``name`` must not be one of them.
    """
    seen = measured(docs.select(F.col(host).alias("host"), F.col(text).alias("text")), "text", "m")
    rates = host_failure_rates(seen.select("host", base_failed("m").alias("failed")))
    rows = measured(docs, text, name)
    found = free_name(rows, "host_rate")
    rates = rates.select(F.struct("host", "rate").alias(found))
    joined = rows.join(rates, rows[host] == F.col(f"{found}.host"), "left")
    rate = F.col(f"{found}.rate")
    failed = base_failed(name)
    verdict = F.struct(*[F.col(f"{name}.{m}") for m in METRICS], failed.alias("base_failed"), rate.alias("host_rate"),
                       (~failed & (F.coalesce(rate, F.lit(0.0)) <= max_host_failures)).alias("kept"))
    return joined.withColumn(name, verdict).drop(found)
