"""Jobs that keep telemetry stores from growing without end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import logs, metrics, traces
from tidewater.plans.logs import PARSED_CONTAINER_LOGS_SQL, parsed_logs
from tidewater.plans.metrics import samples
from tidewater.plans.traces import spans
from tidewater.sources.stores import Store


def telemetry_stores(spark: SparkSession, data_dir: str) -> dict[str, Store]:
    """Stores of log events by daily partition name, metric samples by day and spans by their trace's last hour."""
    ended = traces.trace_ages(spans(spark, data_dir)).select("trace_id", F.date_format("last_ts", "yyyy-MM-dd-HH").alias("ended"))
    return {
        "logs": Store.fill(logs.index_events(parsed_logs(spark, data_dir)), "index", "log-store"),
        "metrics": Store.fill(samples(spark, data_dir).withColumn("day", F.date_format("ts", "yyyy-MM-dd")), "day", "metric-store"),
        "traces": Store.fill(spans(spark, data_dir).join(ended, "trace_id", "left"), "ended", "trace-store"),
    }


def purge(stores: dict[str, Store], now: datetime | None = None) -> dict[str, tuple[int, int]]:
    """Delete what has expired from each store; returns the rows before and deleted.

    Log partitions expire two days after their date, metric samples after 200
    hours and traces an hour after their newest span. ``now`` defaults to the
    newest time of each store.
    """
    events, kept_samples, kept_spans = (stores[name].read() for name in ("logs", "metrics", "traces"))
    old = logs.partition_ages(events, now).select("index", "expired")
    ages = traces.trace_ages(kept_spans, now).select("trace_id", "expired")
    return {
        "logs": stores["logs"].delete(events.join(old, "index", "left")),
        "metrics": stores["metrics"].delete(metrics.with_expiry(kept_samples, "ts", now)),
        "traces": stores["traces"].delete(kept_spans.join(ages, "trace_id", "left")),
    }


def purge_expired_telemetry(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Fill the three stores, delete what has expired, and report the rows before, deleted and kept."""
    stores = telemetry_stores(spark, data_dir)
    deleted = purge(stores, now)
    rows = [(name, before, gone, stores[name].read().count()) for name, (before, gone) in deleted.items()]
    return spark.createDataFrame(rows, "store string, rows_before bigint, rows_deleted bigint, rows_kept bigint")


PURGE_EXPIRED_TELEMETRY_SQL = PARSED_CONTAINER_LOGS_SQL + """
, events AS (SELECT date_trunc('day', time) AS day, max(time) OVER () AS newest FROM logs WHERE time IS NOT NULL),
samples AS (SELECT ts, max(ts) OVER () AS newest FROM metric_samples),
ended AS (SELECT max(ts) OVER (PARTITION BY trace_id) AS last_ts, max(ts) OVER () AS newest FROM spans),
marked AS (
  SELECT 'logs' AS store, day < newest - INTERVAL 2 DAY AS gone FROM events
  UNION ALL SELECT 'metrics', ts < newest - INTERVAL 200 HOUR FROM samples
  UNION ALL SELECT 'traces', last_ts < newest - INTERVAL 1 HOUR FROM ended
)
SELECT s.store, count(m.store) AS rows_before, count(*) FILTER (WHERE gone) AS rows_deleted,
       count(m.store) - count(*) FILTER (WHERE gone) AS rows_kept
FROM (VALUES ('logs'), ('metrics'), ('traces')) AS s(store) LEFT JOIN marked m ON m.store = s.store GROUP BY s.store
"""
