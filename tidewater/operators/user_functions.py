"""User logic where built-in expressions cannot say it, on Arrow batches.

These are the slow path: each moves data between the JVM and Python, in
Arrow batches rather than row by row. Prefer native expressions; use these
for logic that has no built-in form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str], return_type: T.DataType | str,
                 into: str) -> DataFrame:
    """Add column ``into`` computed by a vectorized function of zero or more columns.

    ``fn`` takes one pandas Series per input (batches of rows) and returns a
    Series of the same length. With no inputs it receives the batch length.
    """
    if inputs:
        udf = F.pandas_udf(fn, return_type)
        return df.withColumn(into, udf(*[F.col(c) for c in inputs]))
    udf = F.pandas_udf(lambda s: fn(len(s)), return_type)
    return df.withColumn(into, udf(F.lit(0)))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """A user mapper emitting zero or more rows per input row, per Arrow batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str, combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A user reducer over each key's rows; steps chain with ``DataFrame.transform``.

    A group is handed to ``fn`` whole, so it must fit in one task's memory.
    Pass ``combine`` (a native pre-aggregation such as
    ``lambda d: d.groupBy(keys, ...).agg(...)``) to shrink every group first,
    which keeps hot keys small before the Python step.
    """
    if combine is not None:
        df = combine(df)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def column_of(df: DataFrame, name: str) -> Column:
    """A column reference checked against ``df``'s schema."""
    if name not in df.columns:
        raise KeyError(name)
    return F.col(name)
