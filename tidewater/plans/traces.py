"""Jobs over trace spans (``spans``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater import session
from tidewater.operators import traces as ops
from tidewater.sources.tables import read_table


def spans(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "spans")


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace sessions closed by ten idle seconds."""
    return ops.assemble_traces(spans(spark, data_dir))


ASSEMBLE_TRACES_SQL = """
WITH u AS (
  SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, parent_span_id, service, timezone('UTC', ts) AS ts
  FROM spans
),
marked AS (
  SELECT *, CASE WHEN ts > max(ts) OVER (PARTITION BY trace_id ORDER BY ts, span_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 SECOND
                 THEN 1 ELSE 0 END AS brk
  FROM u
),
sess AS (
  SELECT *, sum(brk) OVER (PARTITION BY trace_id ORDER BY ts, span_id ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT trace_id, min(ts) AS trace_start, max(ts) + INTERVAL 10 SECOND AS trace_end, count(*) AS spans,
       count(DISTINCT service) AS services, count(*) FILTER (WHERE parent_span_id IS NULL) AS root_spans
FROM sess GROUP BY trace_id, sid
"""


def trace_retention(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Per trace: newest span, span rows, expired after one hour."""
    return ops.trace_ages(spans(spark, data_dir), now)


TRACE_RETENTION_SQL = """
SELECT trace_id, timezone('UTC', max(ts)) AS last_ts, count(*) AS span_rows,
       max(ts) < (SELECT max(ts) FROM spans) - INTERVAL 1 HOUR AS expired
FROM spans GROUP BY trace_id
"""

COMPACTED_SPAN_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("duration_us", T.LongType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("hour", T.TimestampType()),
    ]
)


def compact_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans rewritten into hourly zstd partitions of bounded files, read back."""
    src = spans(spark, data_dir)
    path = session.run_dir(spark, "compacted_spans")
    ops.compact_partitions(ops.with_hour(src), path, "hour")
    names = [f.name for f in COMPACTED_SPAN_SCHEMA.fields]
    return spark.read.schema(COMPACTED_SPAN_SCHEMA).parquet(path).select(*names)


COMPACT_SPANS_SQL = """
SELECT trace_id, span_id, parent_span_id, service, operation, timezone('UTC', ts) AS ts, duration_us,
       status_code, date_trunc('hour', timezone('UTC', ts)) AS hour
FROM spans
"""


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls between services, with errors and traces."""
    return ops.service_call_graph(spans(spark, data_dir))


SERVICE_CALL_GRAPH_SQL = """
WITH u AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans)
SELECT p.service AS caller, c.service AS callee, count(*) AS calls,
       count(*) FILTER (WHERE c.status_code = 'ERROR') AS error_calls, count(DISTINCT c.trace_id) AS traces
FROM u c JOIN u p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE p.service <> c.service GROUP BY 1, 2
"""


def service_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that each service and operation works itself instead of waiting for its calls."""
    return ops.service_self_time(spans(spark, data_dir))


SERVICE_SELF_TIME_SQL = """
WITH u AS (
  SELECT DISTINCT ON (trace_id, span_id) *, epoch_us(ts) AS s, epoch_us(ts) + greatest(coalesce(duration_us, 0), 0) AS e FROM spans
),
calls AS (
  SELECT p.trace_id, p.span_id, greatest(c.s, p.s) AS s, least(c.e, p.e) AS e
  FROM u p JOIN u c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
),
parts AS (
  SELECT trace_id, span_id, e, greatest(s, max(e) OVER (
           PARTITION BY trace_id, span_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS s
  FROM calls WHERE e > s
),
waits AS (SELECT trace_id, span_id, sum(greatest(e - s, 0)) AS us FROM parts GROUP BY 1, 2)
SELECT service, operation, count(*) AS spans, CAST(sum(e - s) AS BIGINT) AS total_us,
       CAST(sum(e - s - coalesce(us, 0)) AS BIGINT) AS self_us
FROM u LEFT JOIN waits USING (trace_id, span_id) GROUP BY 1, 2
"""


def span_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span count and approximate duration quantiles per service and operation."""
    return ops.span_duration_quantiles(spans(spark, data_dir))
