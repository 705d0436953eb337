"""Work on Arrow batches, places in sorted tables and fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm import hashing
from tidewater.session import stored

FILTER_BITS = 26  # a filter has 2**26 bits (8 MB), however much is put in it
MARK_BITS = 26  # of the 64 that tell a signature and a key under it
BATCH_ROWS = 1000
_CHUNK = 32768  # bits in one bitmap of bitmap_construct_agg


def in_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches of few rows, as each can hold a long text and both sides keep a whole batch in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        df.sparkSession.conf.set(setting, BATCH_ROWS)
    return df.mapInArrow(function, schema)


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``at``, each row's place in its group from 0, and ``of``, the group's size.

    Rows are sorted over all tasks by range, so a group of any size is spread.
    Only each task's counts are added up. Rows that ``order`` cannot tell apart
    come in any order.
    """
    placed = stored(rows.repartitionByRange(F.col(group).asc(), *order).sortWithinPartitions(F.col(group).asc(), *order)
                    .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33).alias("_part")
    parts = placed.groupBy(F.col(group).alias("_group"), part).agg(F.min("_place").alias("_low"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_part", F.sum("_rows").over(whole).alias("of"),
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_low")).alias("_shift"))
    return (placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_place", 33) == F.col("_part")))
            .select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("at"), "of"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that is no column of the table."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, rows: int = 500, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a part has at most ``rows`` rows and, but for one long text, ``size`` bytes of text."""
    texts = [pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns if pa.types.is_string(c.type)]
    total = np.cumsum(np.sum(texts, axis=0)) if texts else np.zeros(batch.num_rows)
    part = np.arange(batch.num_rows) // rows * (1 << 32) + total // size
    for a, b in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows]):
        yield batch.slice(a, b - a)


def arrow_map(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
              rows: int = 500) -> DataFrame:
    """Apply a function to small slices of a table's Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows):
                out = function(part)
                if out.num_rows:
                    yield out

    return in_arrow(df, run, schema)


def summed(df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], length: int) -> np.ndarray:
    """Add up ``count``, an array of ``length`` numbers per slice, over a whole table.

    Each task adds up its own slices. What the driver gets has a fixed size.
    """
    width = 256

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-length // width) * width, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total[:length] += count(part)
        parts = len(total) // width
        values = pa.ListArray.from_arrays(np.arange(parts + 1, dtype=np.int32) * width, pa.array(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), values], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total])})

    out = np.zeros(-(-length // width) * width, dtype=np.int64)
    schema = "part bigint, counts array<bigint>"
    for part, counts in in_arrow(df, own, schema).groupBy("part").applyInArrow(add, schema).collect():
        out[part * width:(part + 1) * width] = counts
    return out[:length]


def membership(values: DataFrame) -> np.ndarray:
    """A bit per possible value of the low FILTER_BITS bits of a long column.

    The filter lets through every value in the table and a few others, so it
    only saves work; exact joins follow it. Its size is fixed.
    """
    slot = F.expr(f"{values.columns[0]} & {(1 << FILTER_BITS) - 1}")
    parts = (values.select(slot.alias("slot"))
             .groupBy(F.floor(F.col("slot") / _CHUNK).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % _CHUNK).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, chunk in parts:
        bits[part * _CHUNK // 8:(part + 1) * _CHUNK // 8] = np.frombuffer(chunk, dtype=np.uint8)
    return bits


def maybe_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = (values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def marked(signatures: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One number per signature and key: the signature, with a mark of the key in place of its last MARK_BITS bits."""
    low = np.uint64((1 << MARK_BITS) - 1)
    return pa.RecordBatch.from_arrays([pa.array((signatures & ~low | hashing.mixed(keys ^ signatures) & low).view(np.int64))], names=["marked"])


def shared_signatures(numbers: DataFrame) -> np.ndarray:
    """A membership filter of the signatures that different keys have, from :func:`marked` numbers.

    Each number is shuffled once, and nothing else is. Ask the filter with :func:`maybe_shared`.
    """
    signature = F.shiftrightunsigned("marked", MARK_BITS)
    return membership(numbers.repartition(signature).groupBy(signature.alias("signature"))
                      .agg(F.min("marked").alias("low"), F.max("marked").alias("high")).where("low <> high").select("signature"))


def maybe_shared(bits: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return maybe_in(bits, signatures >> np.uint64(MARK_BITS))
