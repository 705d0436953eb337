"""Named Parquet tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types hashed to spread rows: cheap to hash, unlike long text or bytes.
_FIXED_WIDTH = (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType, T.TimestampType, T.DateType)

# Inputs at least this large (bytes on disk) but with fewer splits than
# cores are spread across the cores before per-row work.
SPREAD_MIN_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    With ``spread``, a table stored in fewer splits than the cluster has
    cores (one row group, a gzip file) is hash-partitioned over the cores, so
    CPU-heavy work after the scan (regexes over long text) is not stuck in
    one task. Inputs that already split into enough tasks are returned as
    scanned, without a shuffle; filters and column pruning still reach the
    scan either way. Jobs whose per-row work is light leave it off.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_small_splits(df) if spread else df


def spread_small_splits(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """``df`` hash-partitioned over the cores when its scan has too few splits."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores or input_bytes(df) < min_bytes:
        return df
    fixed = [f.name for f in df.schema.fields if isinstance(f.dataType, _FIXED_WIDTH)]
    keys = fixed or df.columns
    return df.repartition(cores, F.xxhash64(*[F.col(c) for c in keys]))


def input_bytes(df: DataFrame) -> int:
    """Total size of the files behind ``df``, from filesystem metadata."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(hconf).getFileStatus(p).getLen()
    return total
