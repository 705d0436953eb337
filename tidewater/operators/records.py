"""Record cleansing and aggregates: crime-count drops, vehicle reports, shop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import integer_or_null, strip
from tidewater.operators.intervals import with_latest


def project_rename(df: DataFrame, columns: list[str], renames: dict[str, str]) -> DataFrame:
    """Keep ``columns`` in order, renaming some of them."""
    return df.select(*columns).withColumnsRenamed(renames)


def project_nested(df: DataFrame, paths: list[str]) -> DataFrame:
    """Flatten structs (``"data.*"``) or pick nested leaves (``"location.state"``).

    A picked leaf is named after its last path part.
    """
    return df.select(*[F.col(p) if p.endswith(".*") else F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def crime_stream_rows(records: DataFrame) -> DataFrame:
    """Records trimmed to borough, year, month and convictions (text as given)."""
    return project_rename(records, ["borough", "year", "month", "value"], {"value": "convictions"})


def with_valid_count(records: DataFrame, column: str = "value", into: str = "count") -> DataFrame:
    """Add the count when ``column`` (spaces trimmed) is an integer, else null."""
    return records.withColumn(into, integer_or_null(F.col(column)))


def count_by_key(df: DataFrame, key: str = "borough") -> DataFrame:
    """Records per key, largest first."""
    return df.groupBy(key).count().orderBy(F.col("count").desc())


def sum_for_year(records: DataFrame, year: str = "2016", key: str = "major_category") -> DataFrame:
    """Total valid convictions per key in one year, selected in SQL."""
    spark = records.sparkSession
    selected = spark.sql(
        "SELECT * FROM {records} WHERE year = :year", args={"year": year},
        records=with_valid_count(records),
    )
    return (
        selected.groupBy(key).agg(F.sum("count").alias("convictions"))
        .orderBy(F.col("convictions").desc())
    )


def min_max_sum(records: DataFrame, key: str = "major_category") -> DataFrame:
    """Numeric min, max and sum of valid convictions per key, by sum descending."""
    counted = with_valid_count(records)
    return (
        counted.groupBy(key).agg(
            F.min("count").alias("min-convictions"),
            F.max("count").alias("max-convictions"),
            F.sum("count").alias("convictions"),
        ).orderBy(F.col("convictions").desc())
    )


def sum_by_hour(records: DataFrame, time: str = "landed_at") -> DataFrame:
    """Valid convictions per hour of day (0-23), days pooled, largest first."""
    counted = with_valid_count(records)
    return (
        counted.groupBy(F.hour(time).alias("hour"))
        .agg(F.sum("count").alias("convictions"))
        .orderBy(F.col("convictions").desc())
    )


def sliding_sum(records: DataFrame, time: str = "landed_at", size: str = "10 minutes",
                slide: str = "5 minutes") -> DataFrame:
    """Valid convictions per sliding arrival-time window, no watermark."""
    counted = with_valid_count(records)
    return (
        counted.groupBy(F.window(time, size, slide).alias("w"))
        .agg(F.sum("count").alias("convictions"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "convictions")
        .orderBy(F.col("convictions").desc())
    )


def stamp_arrival(df: DataFrame, into: str = "arrival") -> DataFrame:
    """Add processing time at second precision.

    ``current_timestamp`` is fixed once per query (once per micro-batch on a
    stream), so every row of a batch shares one clock reading.
    """
    return df.withColumn(into, F.date_trunc("second", F.current_timestamp()))


def filter_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep valid coordinates; drop nulls and the (0, 0) fix, keep a single zero."""
    la, lo = F.col(lat), F.col(lon)
    return df.where(
        la.between(-90, 90) & lo.between(-180, 180) & ~((la == 0) & (lo == 0))
    )


def add_report_buckets(df: DataFrame, column: str = "time_received") -> DataFrame:
    """Add ``report_hour`` (yyyy-MM-dd HH:00:00) and ``report_date`` text."""
    return df.withColumn("report_hour", F.date_format(column, "yyyy-MM-dd HH:00:00")).withColumn(
        "report_date", F.date_format(column, "yyyy-MM-dd")
    )


def vehicle_report_etl(reports: DataFrame) -> DataFrame:
    """Vehicle reports with report buckets and valid coordinates only."""
    return filter_coordinates(add_report_buckets(reports))


def vehicle_hourly_reports(kept: DataFrame) -> DataFrame:
    """Reports and distinct vehicles per route and report hour.

    Distinct vehicles come from a first aggregate on (route, hour, vehicle)
    whose rows a second aggregate counts, so no distinct aggregate and a
    hot vehicle is partially aggregated map-side.
    """
    per_vehicle = kept.groupBy("route_id", "report_hour", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy("route_id", "report_hour").agg(
        F.sum("n").alias("reports"), F.count("vehicle_id").alias("vehicles")
    )


def stop_headways(kept: DataFrame) -> DataFrame:
    """Per route, direction and stop: trips, and the mean and longest time between successive ones in seconds.

    ``kept`` comes from :func:`vehicle_report_etl`. A trip, one trip_id on one
    date, passes a stop when it last reports it as its next one. Times are taken
    between passes of the same date only; without any, both are null. Reports
    that lack a time, route, direction, trip or stop are left out.
    """
    stop = ["route_id", "direction_id", "stop_id"]
    known = kept.withColumnRenamed("next_stop_id", "stop_id").dropna(subset=[*stop, "trip_id", "time_received"])
    passes = known.groupBy(*stop, "report_date", "trip_id").agg(F.max("time_received").alias("passed_at"))
    seen = with_latest(passes, "previous", F.col("passed_at"), [*stop, "report_date"], ["passed_at"])
    headway = F.unix_micros("passed_at") - F.unix_micros("previous")
    return seen.groupBy(*stop).agg(
        F.count("*").alias("trips"), (F.sum(headway) / F.count(headway) / 1e6).alias("mean_headway_s"), (F.max(headway) / 1e6).alias("max_headway_s"))


def enrich_transactions(transactions: DataFrame, customers: DataFrame, on: str = "CustomerID",
                        how: str = "inner") -> DataFrame:
    """Transactions joined to customer gender and age.

    Spark broadcasts the customers when their size in bytes allows.
    """
    return transactions.join(customers.select(on, "Gender", "Age"), on, how).select(
        "src_file", on, "Transaction_Amount", "Transaction_Rating", "Gender", "Age"
    )


def transaction_summary_by_gender(enriched: DataFrame) -> DataFrame:
    """Transactions, total amount and mean rating per trimmed gender."""
    return enriched.groupBy(strip(F.col("Gender")).alias("gender")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Transaction_Amount").alias("total_amount"),
        F.avg("Transaction_Rating").alias("avg_rating"),
    )


def borough_areas(records: DataFrame, lookup: DataFrame, default: str = "unknown") -> DataFrame:
    """Each record's borough mapped through a (borough, area) lookup; misses get ``default``.

    Matching is exact: case and spaces matter, and a null borough misses.
    """
    from tidewater.operators.joins import apply_lookup

    mapped = apply_lookup(records, lookup, "borough", "area", "area", default)
    return mapped.select("src_file", "line_no", "borough", "area")
