"""Jobs over container log lines (``container_logs``) and merged log feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import logs as ops
from tidewater.sources.tables import read_table

# DuckDB: container log lines that are JSON objects, with parsed fields.
PARSED_CONTAINER_LOGS_SQL = """
WITH parsed AS (
  SELECT source_path,
         json_extract_string(line, '$.log') AS message,
         json_extract_string(line, '$.stream') AS stream,
         json_extract_string(line, '$.time') AS time_text,
         json_extract_string(line, '$.attrs.tag') AS tag
  FROM container_logs WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
logs AS (
  SELECT source_path, message, stream, tag,
         CASE WHEN regexp_full_match(time_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', TRY_CAST(regexp_replace(time_text, '(\\.[0-9]{6})[0-9]+', '\\1') AS TIMESTAMPTZ)) END AS time,
         CASE WHEN regexp_full_match(tag, '([^|]+)\\|([^|]+)\\|([^|]+)\\|([^|]+)') THEN string_split(tag, '|')[1] END AS image_name,
         CASE WHEN regexp_full_match(tag, '([^|]+)\\|([^|]+)\\|([^|]+)\\|([^|]+)') THEN string_split(tag, '|')[2] END AS container_name,
         CASE WHEN regexp_full_match(tag, '([^|]+)\\|([^|]+)\\|([^|]+)\\|([^|]+)') THEN string_split(tag, '|')[3] END AS image_id,
         CASE WHEN regexp_full_match(tag, '([^|]+)\\|([^|]+)\\|([^|]+)\\|([^|]+)') THEN string_split(tag, '|')[4] END AS container_id
  FROM parsed
)
"""


def container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "container_logs")


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_container_logs(container_logs(spark, data_dir))


def parse_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed container log lines; non-JSON lines written to a rejects table first."""
    lines = container_logs(spark, data_dir)
    ops.container_log_rejects(lines).write.mode("overwrite").parquet(
        session.run_dir(spark, "container_log_rejects")
    )
    return ops.parse_container_logs(lines)


PARSE_CONTAINER_LOGS_SQL = PARSED_CONTAINER_LOGS_SQL + """
SELECT source_path, time, stream, message, tag, image_name, container_name, image_id, container_id,
       map_from_entries(list_filter(
         [{'k': 'tag', 'v': tag}, {'k': 'stream', 'v': stream}, {'k': 'image_name', 'v': image_name},
          {'k': 'container_name', 'v': container_name}, {'k': 'image_id', 'v': image_id},
          {'k': 'container_id', 'v': container_id}],
         lambda e: e.v IS NOT NULL)) AS labels
FROM logs
"""


def index_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored in daily ``logstash-yyyy.MM.dd`` partitions, read back."""
    return ops.read_events(spark, _store(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> str:
    logs = parsed_logs(spark, data_dir)
    path = session.run_dir(spark, "container_log_index")
    ops.unindexable_events(logs).write.mode("overwrite").parquet(path + "_rejects")
    ops.store_events(ops.index_events(logs), path)
    return path


INDEX_CONTAINER_LOGS_SQL = PARSED_CONTAINER_LOGS_SQL + """
SELECT 'logstash-' || strftime(time, '%Y.%m.%d') AS index, time, container_name, stream, message
FROM logs WHERE time IS NOT NULL
"""


def search_container_logs(spark: SparkSession, data_dir: str, pattern: str = "logstash-*",
                          start=None, end=None) -> DataFrame:
    """Stored events selected by partition-name pattern and time range."""
    events = ops.read_events(spark, _store(spark, data_dir))
    return ops.search_events(events, pattern, start, end)


SEARCH_CONTAINER_LOGS_SQL = INDEX_CONTAINER_LOGS_SQL


def log_retention(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Stored log partitions with creation time, events and whether they expired."""
    events = ops.read_events(spark, _store(spark, data_dir))
    return ops.partition_ages(events, now)


LOG_RETENTION_SQL = PARSED_CONTAINER_LOGS_SQL + """
, idx AS (
  SELECT 'logstash-' || strftime(time, '%Y.%m.%d') AS index, time FROM logs WHERE time IS NOT NULL
)
SELECT index, CAST(strptime(substr(index, 10), '%Y.%m.%d') AS TIMESTAMP) AS created, count(*) AS events,
       CAST(strptime(substr(index, 10), '%Y.%m.%d') AS TIMESTAMP) < (SELECT max(time) FROM idx) - INTERVAL 2 DAY AS expired
FROM idx GROUP BY index
"""


def merge_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container and access log lines in one feed, labelled by job."""
    session.prepare(spark)
    return ops.merge_log_feeds({
        "containerlogs": (read_table(spark, data_dir, "container_logs"), "source_path", "line"),
        "weblogs": (read_table(spark, data_dir, "access_lines"), "log_file", "line"),
    })


MERGE_LOG_FEEDS_SQL = """
SELECT 'containerlogs' AS job, source_path AS source, line FROM container_logs
UNION ALL
SELECT 'weblogs' AS job, log_file AS source, line FROM access_lines
"""


def container_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per container, stream and UTC hour."""
    return ops.hourly_line_counts(parsed_logs(spark, data_dir))


CONTAINER_STREAM_HOURLY_COUNTS_SQL = PARSED_CONTAINER_LOGS_SQL + """
SELECT container_name, stream, date_trunc('hour', time) AS hour, count(*) AS lines
FROM logs WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""


def service_log_span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service spans, traces, error spans, log lines and stderr lines, in one SQL."""
    from tidewater.operators.traces import service_log_span_summary as summary

    spans = read_table(spark, data_dir, "spans")
    return summary(spans, parsed_logs(spark, data_dir))


SERVICE_LOG_SPAN_SUMMARY_SQL = PARSED_CONTAINER_LOGS_SQL + """
, span_stats AS (
  SELECT service, count(DISTINCT (trace_id, span_id)) AS spans, count(DISTINCT trace_id) AS traces,
         count(DISTINCT CASE WHEN status_code = 'ERROR' THEN (trace_id, span_id) END) AS error_spans
  FROM spans WHERE service IS NOT NULL GROUP BY service
),
log_stats AS (
  SELECT split_part(string_split(image_name, '/')[-1], ':', 1) AS service,
         count(*) AS log_lines, count(*) FILTER (WHERE stream = 'stderr') AS stderr_lines
  FROM logs WHERE image_name IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.service, l.service) AS service, coalesce(s.spans, 0) AS spans,
       coalesce(s.traces, 0) AS traces, coalesce(s.error_spans, 0) AS error_spans,
       coalesce(l.log_lines, 0) AS log_lines, coalesce(l.stderr_lines, 0) AS stderr_lines
FROM span_stats s FULL OUTER JOIN log_stats l ON s.service = l.service
"""


def error_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring error messages per service, with counts and first and last appearance."""
    return ops.error_log_patterns(parsed_logs(spark, data_dir))


ERROR_LOG_PATTERNS_SQL = PARSED_CONTAINER_LOGS_SQL + """
SELECT split_part(string_split(image_name, '/')[-1], ':', 1) AS service,
       regexp_replace(regexp_extract(message, '^[^\\r\\n]*'), '[0-9]+', '#', 'g') AS pattern, count(*) AS lines,
       count(DISTINCT container_name) AS containers, min(time) AS first_seen, max(time) AS last_seen
FROM logs WHERE stream = 'stderr' GROUP BY 1, 2
"""
