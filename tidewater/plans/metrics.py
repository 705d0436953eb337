"""Jobs over metric samples (``metric_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import metrics as ops
from tidewater.sources.tables import read_table


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "metric_samples")


def sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per series per 15 s, last sample winning."""
    return ops.sample_metrics(samples(spark, data_dir))


SAMPLE_METRICS_SQL = """
SELECT series, make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS interval_start,
       arg_max_null(value, ts) AS value, count(*) AS samples
FROM metric_samples GROUP BY 1, 2
"""


def metric_retention(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Kept and expired sample rows per series (200 hours)."""
    return ops.metric_ages(samples(spark, data_dir), now)


METRIC_RETENTION_SQL = """
SELECT series,
       count(*) FILTER (WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 200 HOUR) AS kept,
       count(*) FILTER (WHERE ts < (SELECT max(ts) FROM metric_samples) - INTERVAL 200 HOUR) AS expired
FROM metric_samples GROUP BY series
"""


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and approximate p50, p90, p99 per series."""
    return ops.metric_quantiles(samples(spark, data_dir))


def metric_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset-aware counter increase per series per five minutes."""
    return ops.counter_increase(samples(spark, data_dir), 300)


METRIC_COUNTER_INCREASE_SQL = """
WITH v AS (
  SELECT DISTINCT series, ts, value FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)
),
p AS (
  SELECT series, value,
         make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS interval_start,
         lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev
  FROM v
)
SELECT series, interval_start,
       sum(CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       count(*) AS samples
FROM p GROUP BY series, interval_start
"""


def metric_alerts(spark: SparkSession, data_dir: str, rules: tuple[ops.Threshold, ...] = ops.THRESHOLDS) -> DataFrame:
    """An alert for each time a watched series stays above its threshold."""
    return ops.metric_alerts(samples(spark, data_dir), rules)


METRIC_ALERTS_SQL = """
WITH s AS (
  SELECT DISTINCT alertname, series, timezone('UTC', ts) AS ts, value, value > 60 AS high
  FROM metric_samples JOIN (VALUES ('LatencyHigh', 'request_latency_seconds'), ('QueueBacklog', 'queue_depth'),
                                   ('MemoryPressure', 'node_memory_used_bytes')) AS r(alertname, metric)
    ON split_part(series, '{', 1) = metric
  WHERE value IS NOT NULL AND NOT isnan(value)
),
n AS (
  SELECT *, count(*) FILTER (WHERE NOT high) OVER (PARTITION BY alertname, series ORDER BY ts) AS run,
         min(ts) FILTER (WHERE NOT high) OVER (PARTITION BY alertname, series ORDER BY ts
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS calm
  FROM s
),
h AS (SELECT *, min(ts) OVER (PARTITION BY alertname, series, run) AS start, max(value) OVER (PARTITION BY alertname, series, run) AS top
      FROM n WHERE high)
SELECT alertname, series, min(ts) AS starts_at, calm AS ends_at, top AS peak
FROM h WHERE ts >= start + INTERVAL 30 SECOND GROUP BY alertname, series, run, calm, top
"""
