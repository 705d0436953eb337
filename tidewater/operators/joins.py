"""Joins: lookups and case/region enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str, into: str,
                 default: str | None = None) -> DataFrame:
    """Map ``key`` through a (key, value) lookup; misses and null keys get ``default``.

    Spark broadcasts the lookup when its size in bytes allows; a larger one is
    joined by a shuffle.
    """
    right = lookup.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(right, df[key] == right["_lk"], "left")
    return joined.withColumn(into, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


def join_cases_regions(cases: DataFrame, regions: DataFrame, how: str = "left") -> DataFrame:
    """Cases with regional statistics on (province, city).

    Region rows are unique on (province, city), so each case gets at most one
    match; regions whose province equals the city are province totals.
    """
    stats = regions.withColumnsRenamed({"latitude": "region_latitude", "longitude": "region_longitude"})
    return cases.join(stats, ["province", "city"], how)
