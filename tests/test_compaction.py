"""Compacted files keep their limit when rows differ much in size."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidewater.operators import traces


def test_one_hour_of_wide_rows_among_narrow_ones(spark, scratch):
    """Made-up rows that do not compress: 40,000 short ones, and 300 of 12 KB in one hour."""
    random_text = lambda n: F.concat(*[F.sha2(F.concat("id", F.lit(i)).cast("string"), 512) for i in range(n)])
    hour = lambda h: F.lit(datetime(2022, 3, 1, h)).alias("ts")
    narrow = spark.range(40_000).select(hour(1), F.substring(random_text(1), 1, 20).alias("v"))
    wide = spark.range(300).select(hour(2), random_text(96).alias("v"))
    df = traces.with_hour(narrow.union(wide))
    traces.compact_partitions(df, f"{scratch}/out", target_bytes=200_000)
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{scratch}/out") for f in fs if f.endswith(".parquet")]
    assert max(sizes) <= 200_000
    assert rows_of(spark.read.parquet(f"{scratch}/out").select(*df.columns)) == rows_of(df)


def test_an_empty_table_leaves_a_readable_store(spark, scratch):
    df = traces.with_hour(spark.createDataFrame([], "ts timestamp, v string"))
    traces.compact_partitions(df, f"{scratch}/out")
    assert spark.read.schema(df.schema).parquet(f"{scratch}/out").count() == 0
