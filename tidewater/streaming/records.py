"""Streaming jobs over crime-record drop folders, text lines and shop transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import records as ops
from tidewater.operators import wordcount
from tidewater.sources.delimited import CRIME_SCHEMA, stream_csv
from tidewater.streaming.jobs import run_append, run_complete
from tidewater.streaming.runner import run_available


def crime_drop_stream(spark: SparkSession, drop_folder: str, header: bool = False) -> DataFrame:
    """Crime records from a drop folder: all-text schema, one file per micro-batch."""
    return stream_csv(spark, drop_folder, CRIME_SCHEMA, header=header, max_files=1)


def crime_append(spark: SparkSession, drop_folder: str, out: str, checkpoint: str, console: bool = False):
    """Each record trimmed to borough, year, month, convictions, appended to ``out``.

    With ``console`` every micro-batch is also previewed on the console.
    """
    rows = ops.crime_stream_rows(crime_drop_stream(spark, drop_folder))
    if console:
        run_available(rows, sink="console", mode="append", checkpoint=checkpoint + "_console",
                      options={"truncate": "false"})
    return run_append(rows, out, checkpoint)


def crime_counts(spark: SparkSession, drop_folder: str, out: str, checkpoint: str):
    """Records per borough, complete result every micro-batch."""
    return run_complete(ops.count_by_key(crime_drop_stream(spark, drop_folder), "borough"), out, checkpoint)


def crime_sum_for_year(spark: SparkSession, drop_folder: str, out: str, checkpoint: str, year: str = "2016"):
    """Valid convictions per major category of one year, SQL over the stream view."""
    return run_complete(ops.sum_for_year(crime_drop_stream(spark, drop_folder), year), out, checkpoint)


def crime_arrival_hour_sums(spark: SparkSession, drop_folder: str, out: str, checkpoint: str):
    """Records stamped once per micro-batch on arrival; convictions per hour of day."""
    stamped = ops.stamp_arrival(crime_drop_stream(spark, drop_folder), "arrival")
    return run_complete(ops.sum_by_hour(stamped, "arrival"), out, checkpoint)


def crime_sliding_sums(spark: SparkSession, drop_folder: str, out: str, checkpoint: str):
    """Convictions per sliding ten-minute arrival window, no watermark."""
    stamped = ops.stamp_arrival(crime_drop_stream(spark, drop_folder), "arrival")
    return run_complete(ops.sliding_sum(stamped, "arrival"), out, checkpoint)


def running_word_count(spark: SparkSession, text_folder: str, out: str, checkpoint: str):
    """Running count per space-separated token over new text files."""
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(text_folder)
    return run_complete(wordcount.running_word_count(lines), out, checkpoint)


def enrich_transactions(spark: SparkSession, tx_folder: str, tx_schema, customers: DataFrame,
                        out: str, checkpoint: str, summary_out: str | None = None):
    """Transactions streamed from CSV files joined to the static customer table.

    Appends enriched rows to ``out``; with ``summary_out`` also keeps the
    per-gender summary in complete mode.
    """
    tx = spark.readStream.schema(tx_schema).option("header", True).option("maxFilesPerTrigger", 1).csv(tx_folder)
    tx = tx.withColumn("src_file", F.input_file_name())
    enriched = ops.enrich_transactions(tx, customers)
    q = run_append(enriched, out, checkpoint)
    if summary_out:
        run_complete(ops.transaction_summary_by_gender(enriched), summary_out, checkpoint + "_summary")
    return q
