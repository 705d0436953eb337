"""Lake tables: in-place scans, ORC catalog tables, stored query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lake(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read files of ``fmt`` in place under ``path`` (any Hadoop filesystem URI)."""
    return spark.read.format(fmt).options(**options).load(path)


def write_orc_table(df: DataFrame, name: str, path: str | None = None, mode: str = "append") -> None:
    """Create, append to or replace an ORC catalog table.

    ``mode`` is ``append`` or ``replace``. With ``path`` the table is external
    at that location; without it the catalog manages the files. Replace drops
    the old table first, so a schema change is allowed.
    """
    spark = df.sparkSession
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    if mode == "replace":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.format("orc").mode("append" if mode == "append" else "overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists (managed files go with it)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize_query(spark: SparkSession, sql: str, name: str, in_memory: bool = False) -> DataFrame:
    """Store a query's full result as a table (or a cached view) under the unused name ``name``."""
    if in_memory:
        spark.sql(f"CACHE TABLE {name} AS {sql}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet AS {sql}")
    return spark.table(name)


def sink_discard(df: DataFrame) -> int:
    """Run ``df`` to completion into the no-op sink; returns the row count observed."""
    from pyspark.sql import Observation

    obs = Observation("discard")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def sql_across_sources(spark: SparkSession, sql: str, **sources: DataFrame) -> DataFrame:
    """One SQL query over DataFrames read from different formats, named by keyword."""
    return spark.sql(sql, **sources)
