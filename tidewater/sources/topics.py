"""Keyed message topics: Kafka when available, a Parquet folder otherwise.

A topic record is ``key, value, topic, partition, offset, timestamp,
timestampType``. Offline, a topic is a folder of Parquet files holding
those columns; a stream over it picks up new files as they land, which
is how tests and file-based transports replay a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic(spark: SparkSession, path: str | dict | None = None, streaming: bool = True,
               kafka: dict | None = None, max_files_per_trigger: int | None = None,
               schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """Subscribe to a topic.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets`` ...) the Kafka source is used; otherwise ``path`` is a
    folder of topic files read from the earliest file on. The options can also
    be given in place of ``path``.
    """
    if isinstance(path, dict):
        kafka = path
    if kafka:
        reader = spark.readStream if streaming else spark.read
        opts = {"startingOffsets": "earliest", **kafka}
        return reader.format("kafka").options(**opts).load()
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_topic(messages: DataFrame, path: str, files: int | None = None, mode: str = "append") -> None:
    """Write topic records as ``files`` files in (partition, offset) order.

    Range partitioning on (partition, offset) gives balanced files even when
    one topic partition holds most records, and keeps each file's records in
    offset order.
    """
    files = files or messages.sparkSession.sparkContext.defaultParallelism
    messages.repartitionByRange(files, "partition", "offset").sortWithinPartitions(
        "partition", "offset").write.mode(mode).parquet(path)


def publish(df: DataFrame, path: str | None = None, checkpoint: str | None = None,
            kafka: dict | None = None, topic: str | None = None, trigger: dict | None = None):
    """Publish keyed messages (``key``, ``value`` columns) from a stream, append mode.

    Returns the started query. Offline the messages land as Parquet in
    ``path``; the file sink and the checkpoint make a restart exactly-once.
    """
    out = df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", *[
        c for c in df.columns if c not in ("key", "value")
    ])
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if kafka:
        return writer.format("kafka").options(**kafka).option("topic", topic).start()
    return writer.format("parquet").option("path", path).start()


def publish_batch(messages: DataFrame, path: str | None = None, kafka: dict | None = None,
                  topic: str | None = None, mode: str = "append") -> None:
    """Publish keyed messages (``key``, ``value`` and any extra columns) from a batch job.

    To Kafka when ``kafka`` options are given (partitioned by key there);
    otherwise as Parquet files in the topic folder ``path``. No shuffle: each
    task writes its own messages sorted by key, so a key holding most
    messages never funnels into one writer.
    """
    if kafka:
        messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format(
            "kafka").options(**kafka).option("topic", topic).save()
        return
    messages.sortWithinPartitions("key").write.mode(mode).parquet(path)
