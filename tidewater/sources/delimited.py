"""Delimited files: typed scans and drop-folder streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Crime-count drop files: every field is text, no header line.
CRIME_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["lsoa_code", "borough", "major_category", "minor_category", "value", "year", "month"]]
)

# Vehicle position reports from the tab-separated daily file.
VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("time_received", T.TimestampType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("dist_along_trip", T.DoubleType()),
        T.StructField("next_stop_id", T.StringType()),
        T.StructField("next_stop_dist", T.DoubleType()),
    ]
)


def scan_delimited(spark: SparkSession, path: str, sep: str = "\t", header: bool = True,
                   null_value: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Delimited scan; types are inferred (one extra pass) unless a schema is given."""
    reader = spark.read.option("sep", sep).option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def stream_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
               max_files: int | None = None, sep: str = ",") -> DataFrame:
    """Stream new CSV files from a drop folder, ``max_files`` files per micro-batch.

    Field text is kept exactly as written, surrounding spaces included.
    """
    reader = (
        spark.readStream.schema(schema).option("header", header).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(path)
