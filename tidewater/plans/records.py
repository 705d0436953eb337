"""Jobs over crime-count drops, vehicle reports and the shop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import records as ops
from tidewater.sources.tables import read_table

def crime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "crime_records")


def crime_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record trimmed to borough, year, month and convictions."""
    return ops.crime_stream_rows(crime_records(spark, data_dir))


CRIME_STREAM_APPEND_SQL = """
SELECT borough, year, month, value AS convictions FROM crime_records
"""

# DuckDB: the valid count of a record, or null.
_VALID_COUNT = "CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END"


def crime_counts_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per borough, largest first."""
    return ops.count_by_key(crime_records(spark, data_dir), "borough")


CRIME_COUNTS_BY_BOROUGH_SQL = """
SELECT borough, count(*) AS "count" FROM crime_records GROUP BY borough ORDER BY "count" DESC
"""


def crime_sum_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid convictions per major category in 2016."""
    return ops.sum_for_year(crime_records(spark, data_dir), "2016", "major_category")


CRIME_SUM_FOR_YEAR_SQL = f"""
SELECT major_category, CAST(sum({_VALID_COUNT}) AS BIGINT) AS convictions
FROM crime_records WHERE year = '2016'
GROUP BY major_category ORDER BY convictions DESC
"""


def crime_min_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric min, max and total of valid convictions per major category."""
    return ops.min_max_sum(crime_records(spark, data_dir), "major_category")


CRIME_MIN_MAX_SUM_SQL = f"""
SELECT major_category, min({_VALID_COUNT}) AS "min-convictions", max({_VALID_COUNT}) AS "max-convictions",
       CAST(sum({_VALID_COUNT}) AS BIGINT) AS convictions
FROM crime_records GROUP BY major_category ORDER BY convictions DESC
"""


def crime_arrival_hour_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid convictions per UTC hour of day of file arrival."""
    return ops.sum_by_hour(crime_records(spark, data_dir), "landed_at")


CRIME_ARRIVAL_HOUR_SUMS_SQL = f"""
SELECT CAST(hour(timezone('UTC', landed_at)) AS INTEGER) AS hour,
       CAST(sum({_VALID_COUNT}) AS BIGINT) AS convictions
FROM crime_records GROUP BY 1 ORDER BY convictions DESC
"""


def crime_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid convictions per ten-minute arrival window sliding by five."""
    return ops.sliding_sum(crime_records(spark, data_dir), "landed_at")


CRIME_SLIDING_SUMS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(sum(c) AS BIGINT) AS convictions
FROM (
  SELECT unnest([time_bucket(INTERVAL 5 MINUTE, timezone('UTC', landed_at)),
                 time_bucket(INTERVAL 5 MINUTE, timezone('UTC', landed_at)) - INTERVAL 5 MINUTE]) AS window_start,
         {_VALID_COUNT} AS c
  FROM crime_records
) GROUP BY window_start ORDER BY convictions DESC
"""


def vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "vehicle_reports")


def vehicle_report_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle reports with report hour and date; invalid coordinates dropped."""
    return ops.vehicle_report_etl(vehicle_reports(spark, data_dir))


_KEPT_VEHICLES = """
SELECT *, strftime(timezone('UTC', time_received), '%Y-%m-%d %H:00:00') AS report_hour,
       strftime(timezone('UTC', time_received), '%Y-%m-%d') AS report_date
FROM vehicle_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)
"""

VEHICLE_REPORT_ETL_SQL = f"""
SELECT timezone('UTC', time_received) AS time_received, vehicle_id, latitude, longitude, route_id,
       direction_id, trip_id, phase, dist_along_trip, next_stop_id, next_stop_dist, report_hour, report_date
FROM ({_KEPT_VEHICLES})
"""


def vehicle_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct vehicles per route and report hour."""
    return ops.vehicle_hourly_reports(vehicle_report_etl(spark, data_dir))


VEHICLE_HOURLY_REPORTS_SQL = f"""
SELECT route_id, report_hour, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM ({_KEPT_VEHICLES}) GROUP BY route_id, report_hour
"""


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each stop is served."""
    return ops.stop_headways(vehicle_report_etl(spark, data_dir))


STOP_HEADWAYS_SQL = f"""
WITH passes AS (
  SELECT route_id, direction_id, next_stop_id AS stop_id, report_date, trip_id, max(time_received) AS t
  FROM ({_KEPT_VEHICLES})
  WHERE time_received IS NOT NULL AND route_id IS NOT NULL AND direction_id IS NOT NULL AND trip_id IS NOT NULL AND next_stop_id IS NOT NULL
  GROUP BY ALL
),
gaps AS (
  SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY route_id, direction_id, stop_id, report_date ORDER BY t)) AS gap FROM passes
)
SELECT route_id, direction_id, stop_id, count(*) AS trips, avg(gap) / 1e6 AS mean_headway_s, max(gap) / 1e6 AS max_headway_s
FROM gaps GROUP BY 1, 2, 3
"""


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with customer gender and age."""
    session.prepare(spark)
    tx = read_table(spark, data_dir, "shop_transactions")
    customers = read_table(spark, data_dir, "shop_customers")
    return ops.enrich_transactions(tx, customers)


ENRICH_TRANSACTIONS_SQL = """
SELECT t.src_file, t.CustomerID, t.Transaction_Amount, t.Transaction_Rating, c.Gender, c.Age
FROM shop_transactions t JOIN shop_customers c ON t.CustomerID = c.CustomerID
"""


def transaction_summary_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, amount and mean rating per gender."""
    return ops.transaction_summary_by_gender(enrich_transactions(spark, data_dir))


TRANSACTION_SUMMARY_BY_GENDER_SQL = """
SELECT regexp_replace(c.Gender, '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g') AS gender, count(*) AS transactions,
       CAST(sum(t.Transaction_Amount) AS BIGINT) AS total_amount,
       avg(t.Transaction_Rating) AS avg_rating
FROM shop_transactions t JOIN shop_customers c ON t.CustomerID = c.CustomerID
GROUP BY 1
"""


def load_vehicle_reports(spark: SparkSession, tsv_path: str, url: str, table: str,
                         declared: bool = True, properties: dict | None = None,
                         string_type: str | None = None) -> DataFrame:
    """Whole batch job: scan a tab-separated day file, add buckets, drop bad fixes, append to a database.

    With ``declared`` the file is read with the vehicle-report schema (no
    inference pass); otherwise types are inferred. Appends are not
    idempotent. ``string_type`` overrides the database's column type for
    text when the table is created. Returns the rows that were appended.
    """
    from tidewater.sources.delimited import VEHICLE_SCHEMA, scan_delimited
    from tidewater.sources.jdbc import sink_jdbc

    session.prepare(spark)
    raw = scan_delimited(spark, tsv_path, "\t", True, "null", VEHICLE_SCHEMA if declared else None)
    kept = ops.vehicle_report_etl(raw)
    sink_jdbc(kept, url, table, "append", properties, string_type=string_type)
    return kept
