"""Trace assembly, retention and compaction over span tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import interval_seconds
from tidewater.operators.intervals import uncovered

IDLE = "10 seconds"
TARGET_FILE_BYTES = 100 * 1024 * 1024


def assemble_traces(spans: DataFrame, idle: str = IDLE, watermark: str | None = None,
                    bucket: str = "minute") -> DataFrame:
    """Sessions of each trace that close after ``idle`` without a new span.

    A span joins the session when it starts at most ``idle`` after the
    session's latest span; ``trace_end`` is that latest start plus ``idle``.
    Copies (same trace_id and span_id) count once.

    Batch plans run in two levels so a trace holding a large share of all
    spans is never sessionized in one task: copies are dropped on
    (trace_id, span_id), partial sessions are built per (trace_id, ``bucket``)
    in parallel, and partial sessions that touch across a bucket edge are
    stitched per trace. Only each bucket's first and last partial session
    take part in the stitch, so it sees at most two rows per trace and
    bucket, however many spans or sessions the trace has. On a stream pass ``watermark``: sessions then close as the
    watermark passes them and are emitted once.
    """
    if spans.isStreaming:
        wm = spans.withWatermark("ts", watermark or idle)
        unique = wm.dropDuplicatesWithinWatermark(["trace_id", "span_id"])
        sessions = unique.groupBy("trace_id", F.session_window("ts", idle).alias("s")).agg(
            F.count(F.lit(1)).alias("spans"),
            F.size(F.collect_set("service")).cast("bigint").alias("services"),
            F.count(F.when(F.col("parent_span_id").isNull(), True)).alias("root_spans"),
            F.min("ts").alias("trace_start"),
        )
        return sessions.select(
            "trace_id", "trace_start", F.col("s.end").alias("trace_end"), "spans", "services", "root_spans"
        )
    unique = spans.dropDuplicates(["trace_id", "span_id"])
    partial = unique.groupBy(
        "trace_id", F.date_trunc(bucket, "ts").alias("_bucket"), F.session_window("ts", idle).alias("s")
    ).agg(
        F.min("ts").alias("p_start"), F.max("ts").alias("p_last"),
        F.count(F.lit(1)).alias("p_spans"),
        F.count(F.when(F.col("parent_span_id").isNull(), True)).alias("p_roots"),
        F.collect_set("service").alias("p_services"),
    )
    gap_us = interval_seconds(idle) * 1_000_000
    # Only a bucket's first and last partial session can touch a neighbouring
    # bucket; the partials between them are already whole sessions.
    in_bucket = Window.partitionBy("trace_id", "_bucket")
    edges = (
        partial.withColumn("_first", F.min("p_start").over(in_bucket))
        .withColumn("_last", F.max("p_start").over(in_bucket))
        .withColumn("_edge", (F.col("p_start") == F.col("_first")) | (F.col("p_start") == F.col("_last")))
    )
    w = Window.partitionBy("trace_id").orderBy("p_start", "p_last")
    prior_last = F.max("p_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = prior_last.isNull() | (F.unix_micros("p_start") - F.unix_micros(prior_last) > gap_us)
    boundary = edges.where("_edge").withColumn("_new", F.when(starts_new, 1).otherwise(0))
    boundary = boundary.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = boundary.groupBy("trace_id", "_sid").agg(
        F.min("p_start").alias("trace_start"), F.max("p_last").alias("_end_ts"),
        F.sum("p_spans").alias("spans"), F.sum("p_roots").alias("root_spans"),
        F.size(F.array_distinct(F.flatten(F.collect_list("p_services")))).cast("bigint").alias("services"),
    )
    interior = edges.where(~F.col("_edge")).select(
        "trace_id", F.col("p_start").alias("trace_start"), F.col("p_last").alias("_end_ts"),
        F.col("p_spans").alias("spans"), F.col("p_roots").alias("root_spans"),
        F.size("p_services").cast("bigint").alias("services"),
    )
    sessions = stitched.drop("_sid").unionByName(interior)
    return sessions.select(
        "trace_id", "trace_start", (F.col("_end_ts") + F.expr(f"INTERVAL {idle}")).alias("trace_end"),
        "spans", "services", "root_spans",
    )


def trace_ages(spans: DataFrame, now=None, max_age: str = "1 hour") -> DataFrame:
    """Per trace: newest span time, span rows and whether it is expired.

    ``now`` defaults to the greatest ``ts``. Applying it is :func:`store_kept_traces`.
    """
    per = spans.groupBy("trace_id").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("span_rows"))
    now_col = per.agg(F.max("last_ts")).scalar() if now is None else F.lit(now).cast("timestamp")
    return per.withColumn("expired", F.col("last_ts") < now_col - F.expr(f"INTERVAL {max_age}"))


def expired_traces(spans: DataFrame, now=None, max_age: str = "1 hour") -> DataFrame:
    """Spans of expired traces: the rows a retention run would delete."""
    gone = trace_ages(spans, now, max_age).where("expired").select("trace_id")
    return spans.join(gone, "trace_id", "left_semi")


def kept_traces(spans: DataFrame, now=None, max_age: str = "1 hour") -> DataFrame:
    """Spans of traces that are kept."""
    gone = trace_ages(spans, now, max_age).where("expired").select("trace_id")
    return spans.join(gone, "trace_id", "left_anti")


def store_kept_traces(spans: DataFrame, path: str, now=None, max_age: str = "1 hour") -> None:
    """Write the spans of kept traces to a new folder; the old one is left for its owner to remove."""
    kept_traces(spans, now, max_age).write.parquet(path)


def with_hour(spans: DataFrame, time: str = "ts") -> DataFrame:
    """Spans with ``hour``: their time truncated to the UTC hour."""
    return spans.withColumn("hour", F.date_trunc("hour", time))


def compact_partitions(df: DataFrame, path: str, partition: str = "hour",
                       target_bytes: int = TARGET_FILE_BYTES, bytes_per_row: int = 1,
                       mode: str = "errorifexists") -> None:
    """Rewrite rows into one folder per ``partition`` value, zstd, files of at most ``target_bytes``.

    A file can only be cut at a number of rows, so rows of like size share
    files: those within a factor of eight are written together, with as many
    rows per file as fit if all were as wide as the widest. Most tables have one
    or two such classes. Each is range partitioned on (partition, ts) into tasks
    of at most about ``target_bytes`` (and at least one task per core), so a
    heavy hour is split over several tasks, and each task writes a contiguous
    run of folders. A single row above the target has a file of its own. A row
    counts as ``bytes_per_row`` at least.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = F.lit(8 * (len(df.columns) - len(texts)))
    for name in texts:
        size = size + F.coalesce(F.octet_length(name), F.lit(0)) + 4
    size = F.greatest(size, F.lit(bytes_per_row)).cast("bigint")
    size_class = F.floor(F.log2(size) / 3)
    classes = df.groupBy(size_class.alias("class")).agg(F.sum(size).alias("bytes"), F.max(size).alias("widest")).collect()
    if not classes:
        df.write.mode(mode).partitionBy(partition).parquet(path)
    for i, found in enumerate(classes):
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-found.bytes // target_bytes))
        (
            df.where(size_class == found["class"]).repartitionByRange(tasks, partition, "ts")
            .write.mode("append" if i else mode)
            .option("compression", "zstd")
            .option("maxRecordsPerFile", max(1, target_bytes // found.widest))
            .partitionBy(partition)
            .parquet(path)
        )


def service_summary_sql() -> str:
    """SQL over a span view and a container-log view: per-service activity."""
    return """
WITH span_stats AS (
  SELECT service,
         count(DISTINCT trace_id, span_id) AS spans,
         count(DISTINCT trace_id) AS traces,
         count(DISTINCT CASE WHEN status_code = 'ERROR' THEN struct(trace_id, span_id) END) AS error_spans
  FROM {spans}
  WHERE service IS NOT NULL
  GROUP BY service
),
log_stats AS (
  SELECT substring_index(substring_index(image_name, '/', -1), ':', 1) AS service,
         count(*) AS log_lines,
         count_if(stream = 'stderr') AS stderr_lines
  FROM {logs}
  WHERE image_name IS NOT NULL
  GROUP BY 1
)
SELECT coalesce(s.service, l.service) AS service,
       coalesce(s.spans, 0) AS spans,
       coalesce(s.traces, 0) AS traces,
       coalesce(s.error_spans, 0) AS error_spans,
       coalesce(l.log_lines, 0) AS log_lines,
       coalesce(l.stderr_lines, 0) AS stderr_lines
FROM span_stats s FULL OUTER JOIN log_stats l ON s.service = l.service
"""


def service_log_span_summary(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Spans, traces, error spans, log lines and stderr lines per service.

    ``logs`` are parsed container logs; a line's service is its image name
    after the last '/' and before the next ':'.
    """
    return spans.sparkSession.sql(service_summary_sql(), spans=spans, logs=logs)


def service_call_graph(spans: DataFrame) -> DataFrame:
    """How often each service calls another one: caller, callee, calls, error_calls and traces.

    A call is a span whose parent in the same trace belongs to another service.
    Copies of a span count once. A parent's children are counted per service
    before they meet the parent, and both sides are spread by span, so neither a
    huge trace nor a span with most children lands in one task.
    """
    unique = spans.groupBy("trace_id", "span_id").agg(
        *[F.max(c).alias(c) for c in ("parent_span_id", "service", "status_code")]).where("service IS NOT NULL")
    children = (unique.where("parent_span_id IS NOT NULL")
                .groupBy("trace_id", F.col("parent_span_id").alias("span_id"), F.col("service").alias("callee"))
                .agg(F.count("*").alias("calls"), F.count_if(F.col("status_code") == "ERROR").alias("error_calls")))
    parents = unique.select("trace_id", "span_id", F.col("service").alias("caller"))
    met = children.join(parents, ["trace_id", "span_id"]).where("caller <> callee")
    sums = [F.sum("calls").alias("calls"), F.sum("error_calls").alias("error_calls")]
    return met.groupBy("caller", "callee", "trace_id").agg(*sums).groupBy("caller", "callee").agg(*sums, F.count("*").alias("traces"))


def service_self_time(spans: DataFrame) -> DataFrame:
    """Per service and operation: spans, their total time and the part of it in which they wait for no direct child.

    Copies of a span count once; a null or negative duration is 0. Time that
    several children share is taken off once, and what a child runs outside its
    parent's time takes off nothing. The children of one span are cut into parts
    that do not overlap minute by minute, so a span with most children is spread.
    """
    start = F.unix_micros("ts")
    timed = spans.withColumn("us", F.greatest(F.coalesce("duration_us", F.lit(0)), F.lit(0)))
    children = timed.where("parent_span_id <> span_id AND us > 0").select(
        "trace_id", F.col("parent_span_id").alias("span_id"), F.col("ts").alias("starts_at"),
        F.timestamp_micros(start + F.col("us")).alias("ends_at"))
    unique = timed.dropDuplicates(["trace_id", "span_id"])
    shared = F.least(F.unix_micros("ends_at"), start + F.col("us")) - F.greatest(F.unix_micros("starts_at"), start)
    waits = unique.join(uncovered(children, ["trace_id", "span_id"], "minute"), ["trace_id", "span_id"]).where(shared > 0)
    none = F.lit(0).cast("bigint")
    own = unique.select("service", "operation", F.lit(1).alias("spans"), F.col("us").alias("total_us"), F.col("us").alias("self_us"))
    taken = waits.select("service", "operation", none.alias("spans"), none.alias("total_us"), (-shared).alias("self_us"))
    return own.unionByName(taken).groupBy("service", "operation").agg(*[F.sum(c).alias(c) for c in ("spans", "total_us", "self_us")])


def span_duration_quantiles(spans: DataFrame) -> DataFrame:
    """Span count and approximate p50, p90, p99 of ``duration_us`` per service and operation."""
    from tidewater.operators.sketches import approx_quantiles

    unique = spans.dropDuplicates(["trace_id", "span_id"]).where(F.col("duration_us").isNotNull())
    return approx_quantiles(unique, ["service", "operation"], "duration_us", count_as="spans")
