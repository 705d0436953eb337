"""Sums and overlaps of intervals, without pairing intervals with events or with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def totals_during(intervals: DataFrame, events: DataFrame, by: str, totals: list[str], slice_: str = "hour") -> DataFrame:
    """Add the sums of the events' ``totals`` columns over each interval.

    ``intervals`` has ``by``, ``starts_at`` (inclusive) and ``ends_at``
    (exclusive, null for an open end); ``events`` has ``by``, ``time`` and the
    columns to add up. An interval's sum is the running sum of its key at its
    end less that at its start. A running sum is the sum of all earlier time
    slices plus the one within the slice, so a busy key is spread over its
    slices. Intervals with a null key, or without events, get 0. Repeated
    intervals are each answered if another column tells them apart.
    """
    columns = intervals.columns
    edge = lambda time, sign: F.struct(time.alias("time"), F.lit(sign).alias("sign"))
    end = F.greatest(F.coalesce("ends_at", F.lit(FOREVER).cast("timestamp")), "starts_at")
    edges = (intervals.select(F.struct(*columns).alias("interval"), F.col(by).alias("key"),
                              F.explode(F.array(edge(F.col("starts_at"), -1), edge(end, 1))).alias("e"))
             .select("interval", "key", "e.time", "e.sign", *[F.lit(0).cast("bigint").alias(t) for t in totals]))
    happened = (events.where(F.col(by).isNotNull() & F.col("time").isNotNull()).groupBy(F.col(by).alias("key"), "time")
                .agg(*[F.sum(t).cast("bigint").alias(t) for t in totals]))
    both = edges.unionByName(happened, allowMissingColumns=True).withColumn("slice", F.date_trunc(slice_, "time"))

    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy("key", "slice").agg(*[F.sum(t).alias(t) for t in totals])
    slices = slices.select("key", "slice", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"before_{t}") for t in totals])
    # At equal times an edge comes before the events, as sums run up to its time exclusively.
    within = Window.partitionBy("key", "slice").orderBy("time", F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = both.select("interval", "key", "slice", "sign", *[F.sum(t).over(within).alias(t) for t in totals]).where("sign IS NOT NULL")

    def difference(total: str) -> Column:
        return F.coalesce(F.sum(F.col("sign") * (F.col(total) + F.col(f"before_{total}"))), F.lit(0)).alias(total)

    return (running.join(slices, ["key", "slice"], "left").groupBy("interval").agg(*map(difference, totals))
            .select(*[F.col("interval")[c].alias(c) for c in columns], *totals))


def with_latest(rows: DataFrame, name: str, value: Column, by: list[str], order: list[str | Column], slice_: str = "hour") -> DataFrame:
    """Add ``name``, the greatest ``value`` of the rows that come earlier under the same keys; null without one.

    ``order`` begins with a time column. The latest value is taken within each
    time slice and then over the slices before it, so a busy key is spread over
    its slices. Rows with a null key or time are left out.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_slice", F.date_trunc(slice_, order[0]))
    slices = rows.groupBy(*by, "_slice").agg(F.max(value).alias("_latest"))
    before = F.max("_latest").over(Window.partitionBy(*by).orderBy("_slice").rowsBetween(*earlier))
    within = F.max(value).over(Window.partitionBy(*by, "_slice").orderBy(*order).rowsBetween(*earlier))
    joined = rows.withColumn(name, within).join(slices.select(*by, "_slice", before.alias("_before")), [*by, "_slice"])
    return joined.withColumn(name, F.greatest(name, "_before")).select(*[c for c in rows.columns if c not in (name, "_slice")], name)


def uncovered(intervals: DataFrame, by: list[str], slice_: str = "hour") -> DataFrame:
    """Cut from each interval what those that start before it cover, and drop it if nothing is left.

    The parts do not overlap and cover all that the intervals (``starts_at`` to
    ``ends_at``, exclusive) cover. ``opens`` tells whether a part begins a new
    stretch or goes on where another one ends.
    """
    seen = with_latest(intervals, "_until", F.col("ends_at"), by, ["starts_at"], slice_)
    return seen.where("_until IS NULL OR ends_at > _until").withColumns({
        "opens": F.expr("_until IS NULL OR starts_at > _until"), "starts_at": F.greatest("starts_at", "_until")}).drop("_until")
