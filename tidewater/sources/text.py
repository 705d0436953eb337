"""Text scans: one row per line, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str | None = None, fmt: str = "text", **options) -> DataFrame:
    """Unbounded text lines: new files under ``path``, or a ``socket`` source.

    ``fmt="socket"`` with ``host`` and ``port`` options reads a line server,
    for demos only (not fault tolerant); files are the production path.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()
