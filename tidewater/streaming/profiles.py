"""Profile streams: province counts per sliding arrival-time window."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewater.operators import profiles as ops
from tidewater.sources.topics import read_topic
from tidewater.streaming.jobs import run_complete


def province_counts_stream(spark: SparkSession, topic_path: str | dict, sample_json: str, out: str, checkpoint: str,
                           every: str | None = None, max_files: int | None = None):
    """Profiles per state per window, complete result each batch.

    The message schema is inferred once from ``sample_json`` and stays fixed
    for the life of the query (a restart keeps the same schema).
    """
    schema = ops.infer_schema(spark, sample_json)
    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    return run_complete(ops.province_counts(ops.decode_profiles(stream, schema)), out, checkpoint, every)
