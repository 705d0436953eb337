"""Jobs over web access-log lines (``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import weblog as ops
from tidewater.sources.tables import read_table

# DuckDB: access lines split on single spaces with each field stripped.
PARSED_ACCESS_LOG_SQL = """
WITH split AS (
  SELECT log_file, line,
         list_transform(string_split(line, ' '),
                        lambda f: regexp_replace(f, '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g')) AS f
  FROM access_lines
),
log AS (
  SELECT log_file, f[1] AS date, f[2] AS time, f[3] AS url, f[4] AS ip,
         coalesce(CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END, 1) AS visit_len,
         substr(f[1], 1, 4) AS year, substr(f[1], 6, 2) AS month
  FROM split WHERE len(f) >= 4
)
"""


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "access_lines")


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_log(access_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access records; short lines are written to a rejects table first."""
    lines = access_lines(spark, data_dir)
    ops.access_log_rejects(lines).write.mode("overwrite").parquet(
        session.run_dir(spark, "access_log_rejects")
    )
    return ops.parse_access_log(lines)


PARSE_ACCESS_LOG_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT log_file, date, time, url, ip, visit_len FROM log
"""


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per URL in 2014."""
    return ops.page_visits(parsed_log(spark, data_dir))


PAGE_VISITS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT url, count(*) AS "count" FROM log WHERE year = '2014' GROUP BY url
"""


def monthly_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per month and URL in 2014."""
    return ops.monthly_page_visits(parsed_log(spark, data_dir))


MONTHLY_PAGE_VISITS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT month, url, count(*) AS "count" FROM log WHERE year = '2014' GROUP BY month, url
"""


def avg_visit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean visit length per URL over all years, two decimals."""
    return ops.avg_visit_length(parsed_log(spark, data_dir))


AVG_VISIT_LENGTH_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT url, printf('%.2f', avg(visit_len)) AS avg_visit_len FROM log GROUP BY url
"""


def top_page_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visited URL of each month of 2014."""
    return ops.top_page_per_month(parsed_log(spark, data_dir))


TOP_PAGE_PER_MONTH_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT month, url, "count" FROM (
  SELECT month, url, count(*) AS "count",
         row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, url DESC) AS rn
  FROM log WHERE year = '2014' GROUP BY month, url
) WHERE rn = 1
"""


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited URLs of 2014."""
    return ops.top_pages(parsed_log(spark, data_dir), "2014", 3)


TOP_PAGES_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, url DESC) AS INTEGER) AS rank, url, "count"
FROM (SELECT url, count(*) AS "count" FROM log WHERE year = '2014' GROUP BY url)
ORDER BY "count" DESC, url DESC LIMIT 3
"""


def bin_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """2014 records tagged with their quarter, stored partitioned by quarter."""
    binned = ops.bin_by_quarter(parsed_log(spark, data_dir))
    path = session.run_dir(spark, "access_by_quarter")
    ops.write_by_quarter(binned, path)
    return spark.read.schema(binned.schema).parquet(path).select("quarter", "date", "time", "url", "ip", "visit_len")


BIN_BY_QUARTER_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT CASE WHEN TRY_CAST(month AS INTEGER) <= 3 THEN 'Q1' WHEN TRY_CAST(month AS INTEGER) <= 6 THEN 'Q2'
            WHEN TRY_CAST(month AS INTEGER) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
       date, time, url, ip, visit_len
FROM log WHERE year = '2014' AND TRY_CAST(month AS INTEGER) IS NOT NULL
"""


def approx_visit_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and approximate visit-length quantiles per URL."""
    return ops.visit_length_quantiles(parsed_log(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's requests split into visits at half an hour without one."""
    return ops.visitor_sessions(parsed_log(spark, data_dir))


VISITOR_SESSIONS_SQL = PARSED_ACCESS_LOG_SQL + """
, timed AS (
  SELECT ip, url, CASE WHEN regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS sent
  FROM log
),
marked AS (
  SELECT *, CASE WHEN sent <= lag(sent) OVER (PARTITION BY ip ORDER BY sent) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM timed WHERE sent IS NOT NULL AND ip IS NOT NULL
),
visits AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY sent) AS visit FROM marked)
SELECT ip, min(sent) AS session_start, max(sent) AS session_end, count(*) AS requests, count(DISTINCT url) AS pages,
       arg_min(url, (sent, url)) AS entry_url, arg_max(url, (sent, url)) AS exit_url
FROM visits GROUP BY ip, visit
"""
