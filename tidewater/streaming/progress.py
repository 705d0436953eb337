"""A running query's progress as a table."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("watermark", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("updated_rows", T.LongType()),
        T.StructField("state_memory_bytes", T.LongType()),
    ]
)


def progress_rows(progress: list[dict]) -> list[tuple]:
    """One tuple per micro-batch from its progress as Spark reports it."""
    rows = []
    for p in progress:
        ops = p.get("stateOperators") or []
        rows.append((
            p.get("batchId"),
            p.get("timestamp"),
            (p.get("eventTime") or {}).get("watermark"),
            p.get("numInputRows"),
            sum(o.get("numRowsTotal", 0) for o in ops),
            sum(o.get("numRowsUpdated", 0) for o in ops),
            sum(o.get("memoryUsedBytes", 0) for o in ops),
        ))
    return rows


class ProgressLog(StreamingQueryListener):
    """Keeps the progress of every micro-batch of the queries started while it listens.

    A query itself remembers only its newest batches.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.batches, self.ended = spark, [], threading.Event()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.ended.clear()

    def onQueryProgress(self, event) -> None:
        self.batches.append(json.loads(event.progress.json))

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def stream_progress(log: ProgressLog, query: StreamingQuery, wait_s: int = 60) -> DataFrame:
    """Per micro-batch of an ended query: time, watermark, input, state and updated rows, state memory."""
    log.ended.wait(wait_s)
    own = [b for b in log.batches if b["runId"] == str(query.runId)]
    return log.spark.createDataFrame(progress_rows(own), PROGRESS_SCHEMA)
