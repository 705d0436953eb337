"""Micro-batch sinks: idempotent changelogs and complete-result tables.

Both write per micro-batch through ``foreachBatch`` into a folder keyed by
batch id, so a batch replayed after a failure overwrites its own rows
instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str):
    """foreachBatch function appending each batch's rows with its ``batch_id``.

    Each batch overwrites only its own ``batch_id=<n>`` folder (dynamic
    partition overwrite), so replays are harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All versions written to a changelog folder."""
    return spark.read.parquet(path)


def latest_result_writer(path: str):
    """foreachBatch function for complete mode: each batch writes the whole result.

    Results land under ``batch_id=<n>``; :func:`read_latest_result` returns the
    newest one, so readers never see a half-written table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by :func:`latest_result_writer`."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    if not ids:
        raise FileNotFoundError(f"no result under {path}")
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


def sink_console(df: DataFrame, mode: str = "append", rows: int = 20, truncate: bool = False, **kwargs):
    """Preview each micro-batch on the console; only printing is limited."""
    from tidewater.streaming.runner import start_stream

    return start_stream(df, sink="console", mode=mode,
                        options={"numRows": str(rows), "truncate": str(truncate).lower()}, **kwargs)


def sink_memory(df: DataFrame, name: str, mode: str = "complete", checkpoint: str | None = None):
    """Expose a running query's output as the in-memory table ``name`` for batch SQL.

    The table lives on the driver, so this suits small results (dashboards,
    tests). At scale use :func:`changelog_writer` or
    :func:`latest_result_writer`, which keep results in shared storage.
    """
    from tidewater.streaming.runner import start_stream

    return start_stream(df, sink="memory", mode=mode, query_name=name, checkpoint=checkpoint)
