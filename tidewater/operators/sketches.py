"""Mergeable approximate aggregates: HLL distinct counts and quantiles.

Sketches are stored as binary columns so hourly results can be merged into
daily or whole-span answers later without rereading the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets; 2^12 buckets give about 1.6% standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error is at most samples / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_sketches(df: DataFrame, keys: list[str], column: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of ``column``'s non-null values per key."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(column, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union stored sketches to coarser keys (hours to days, days to all)."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def estimate(sketches: DataFrame, into: str = "approx_distinct") -> DataFrame:
    """Replace the sketch column by its distinct-count estimate."""
    others = [c for c in sketches.columns if c != "sketch"]
    return sketches.select(*others, F.hll_sketch_estimate("sketch").alias(into))


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     names: tuple[str, ...] = ("p50", "p90", "p99"),
                     count_as: str = "samples",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per key.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per partition and
    merges summaries in the final aggregate, so a hot key costs one summary
    per task rather than all its rows in one place.
    """
    agg = df.groupBy(*keys).agg(
        F.count(value).alias(count_as),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        *keys, count_as, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def sketch_distribution(df: DataFrame, keys: list[str], value: str, bins: int = 10) -> DataFrame:
    """Approximate histogram of ``value`` per key as (x, y) bin centres and heights."""
    return df.groupBy(*keys).agg(F.histogram_numeric(value, F.lit(bins)).alias("histogram"))
