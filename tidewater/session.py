"""Session settings shared by every job.

Jobs read instants stored in UTC and present local wall-clock times as
shifted timestamps, so the session zone is pinned to UTC. Jobs that store
intermediate tables (sketches, changelogs, partitioned logs) write under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and make sure a shared folder is known."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one. Only when
    it is unset (local sessions, tests) is a folder under the warehouse
    directory chosen and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse}/_tidewater_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidewater/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost
    executor costs no recomputation and both readers see the same rows."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for stateful streams, applied only where the session has none.

    State lives in RocksDB (off-heap, spills to local disk, scales to large
    keyed state) with changelog checkpointing, so each micro-batch uploads
    only the changes. A checkpoint keeps the provider it was started with,
    so an explicit setting always wins.
    """
    prepare(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(key, None) in (None, "false") and \
            spark.conf.get("spark.sql.streaming.stateStore.providerClass") == STATE_STORE_PROVIDER:
        spark.conf.set(key, "true")
    return spark
