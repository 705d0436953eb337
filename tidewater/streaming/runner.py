"""Starting, resuming and draining streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(df: DataFrame, sink: str = "parquet", mode: str = "append", checkpoint: str | None = None,
                 path: str | None = None, every: str | None = None, available_now: bool = False,
                 query_name: str | None = None, foreach_batch=None, options: dict | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` in ``mode`` (append, complete or update).

    ``every`` sets a processing-time trigger (for example ``"5 seconds"``);
    ``available_now`` drains what is there and stops. The checkpoint folder
    holds offsets and state, so starting again with the same folder resumes
    where the last run stopped (one folder per query).
    """
    writer = df.writeStream.outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if options:
        writer = writer.options(**options)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(sink)
    return writer.start(path) if path else writer.start()


def drain(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait until a query started with ``available_now`` has stopped."""
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
    return query


def run_stream(df: DataFrame, every: str | None = None, **kwargs) -> StreamingQuery:
    """Run until stopped, with a batch ``every`` so often; without it, process what is there and stop."""
    return start_stream(df, every=every, **kwargs) if every else run_available(df, **kwargs)


def run_available(df: DataFrame, **kwargs) -> StreamingQuery:
    """Process everything available now, then stop; re-runs pick up only new input."""
    return drain(start_stream(df, available_now=True, **kwargs))
