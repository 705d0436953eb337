"""Metric series: downsampling, retention, quantile summaries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import floor_to_seconds
from tidewater.operators.intervals import with_latest


class Threshold(NamedTuple):
    """Raise ``alertname`` once a series of ``metric`` has been above ``threshold`` for ``hold`` seconds."""

    alertname: str
    metric: str
    threshold: float
    hold: int


THRESHOLDS = (
    Threshold("LatencyHigh", "request_latency_seconds", 60, 30),
    Threshold("QueueBacklog", "queue_depth", 60, 30),
    Threshold("MemoryPressure", "node_memory_used_bytes", 60, 30),
)


def sample_metrics(samples: DataFrame, every_s: int = 15) -> DataFrame:
    """One value per series per ``every_s`` interval: the sample with the greatest ts."""
    return samples.groupBy("series", floor_to_seconds(F.col("ts"), every_s).alias("interval_start")).agg(
        F.max_by("value", "ts").alias("value"), F.count(F.lit(1)).alias("samples")
    )


def metric_ages(samples: DataFrame, now=None, max_age: str = "200 hours") -> DataFrame:
    """Per series: sample rows kept and expired (ts before ``now - max_age``)."""
    now_col = samples.agg(F.max("ts")).scalar() if now is None else F.lit(now).cast("timestamp")
    old = F.col("ts") < now_col - F.expr(f"INTERVAL {max_age}")
    return samples.groupBy("series").agg(
        F.count(F.when(~old, True)).alias("kept"), F.count(F.when(old, True)).alias("expired")
    )


def metric_quantiles(samples: DataFrame) -> DataFrame:
    """Exact sample count and approximate p50, p90, p99 per series; NaN and null left out."""
    from tidewater.operators.sketches import approx_quantiles

    valid = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return approx_quantiles(valid, ["series"], "value")


def with_expiry(df: DataFrame, time: str, now=None, max_age: str = "200 hours") -> DataFrame:
    """``df`` with ``expired``: whether ``time`` is before ``now - max_age``; ``now`` defaults to the greatest ``time``."""
    now_col = df.agg(F.max(time)).scalar() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn("expired", F.col(time) < now_col - F.expr(f"INTERVAL {max_age}"))


def split_by_age(df: DataFrame, time: str, now=None, max_age: str = "200 hours") -> tuple[DataFrame, DataFrame]:
    """(kept, expired) rows: expired when ``time`` is before ``now - max_age``.

    ``now`` defaults to the greatest ``time``. Nothing expired is an empty
    frame, not an error. Applying it is :func:`store_kept_samples`.
    """
    now_col = df.agg(F.max(time)).scalar() if now is None else F.lit(now).cast("timestamp")
    old = F.col(time) < now_col - F.expr(f"INTERVAL {max_age}")
    return df.where(~old), df.where(old)


def store_kept_samples(samples: DataFrame, path: str, now=None, max_age: str = "200 hours") -> None:
    """Write the samples that have not expired to a new folder; the old one is left for its owner to remove."""
    split_by_age(samples, "ts", now, max_age)[0].write.parquet(path)


def counter_increase(samples: DataFrame, every_s: int = 300) -> DataFrame:
    """Reset-aware increase of counter series per ``every_s`` interval.

    Samples are ordered by time per series; each consecutive pair adds
    ``cur - prev``, or ``cur`` when the counter went down (a reset). A pair
    counts in the interval of its later sample. NaN and null values are
    skipped and copies (same series and ts) count once.

    Pairs inside an interval are taken per (series, interval) in parallel;
    pairs across an interval edge are then added from one summary row per
    (series, interval), so a busy series is never ordered in one task.
    """
    valid = (
        samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .dropDuplicates(["series", "ts"])
        .withColumn("interval_start", floor_to_seconds(F.col("ts"), every_s))
    )
    w = Window.partitionBy("series", "interval_start").orderBy("ts")
    prev = F.lag("value").over(w)
    step = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    inside = valid.withColumn("_step", step).groupBy("series", "interval_start").agg(
        F.sum("_step").alias("_inside"),
        F.min_by("value", "ts").alias("_first"),
        F.max_by("value", "ts").alias("_last"),
        F.count(F.lit(1)).alias("samples"),
    )
    w2 = Window.partitionBy("series").orderBy("interval_start")
    before = F.lag("_last").over(w2)
    edge = (
        F.when(before.isNull(), F.lit(0.0))
        .when(F.col("_first") >= before, F.col("_first") - before)
        .otherwise(F.col("_first"))
    )
    return inside.select("series", "interval_start", (F.col("_inside") + edge).alias("increase"), "samples")


def metric_alerts(samples: DataFrame, rules: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Alerts for series that stay above a threshold: alertname, series, starts_at, ends_at and peak.

    A run of high samples lasts from one calm sample to the next. It raises an
    alert at its first sample that is at least ``hold`` later than the run's
    first, and the next calm sample ends it; ``ends_at`` is null while there is
    none. Null and NaN values are left out, and copies of a sample change
    nothing. Runs are summed up per hour first, so neither a busy series nor a
    run that never ends is gathered in one task.
    """
    known = F.array(*[F.struct(F.lit(r.alertname).alias("alertname"), F.lit(r.metric).alias("metric"),
                               F.lit(float(r.threshold)).alias("threshold"), F.lit(r.hold).alias("hold")) for r in rules])
    metric = F.substring_index("series", "{", 1)
    watched = (samples.where("value IS NOT NULL AND NOT isnan(value)")
               .select("series", "ts", "value", F.explode(F.filter(known, lambda r: r.metric == metric)).alias("rule"))
               .withColumns({"high": F.expr("value > rule.threshold"), "hour": F.date_trunc("hour", "ts")}))
    high = F.col("high")
    run = ["rule", "series", "calm"]
    # A run is named by the calm sample before it; the calm one after it has the same.
    runs = (with_latest(watched, "calm", F.when(~high, F.col("ts")), ["rule", "series"], ["ts"])
            .withColumn("calm", F.coalesce("calm", F.lit("0001-01-01").cast("timestamp"))))
    hours = runs.groupBy(*run, "hour").agg(
        F.min(F.when(high, F.col("ts"))).alias("first"), F.max(F.when(high, F.col("ts"))).alias("last"),
        F.max(F.when(high, F.col("value"))).alias("peak"), F.min(F.when(~high & (F.col("ts") > F.col("calm")), F.col("ts"))).alias("ends_at"))
    whole = Window.partitionBy(*run)
    held = lambda time: F.unix_micros(time) - F.unix_micros("first") >= F.col("rule.hold") * 1_000_000
    raised = (hours.withColumns({"first": F.min("first").over(whole), "peak": F.max("peak").over(whole), "ends_at": F.min("ends_at").over(whole)})
              .where(held("last")).groupBy(*run).agg(*[F.min(c).alias(c) for c in ("hour", "first", "peak", "ends_at")]))
    return (runs.where(high).select(*run, "hour", "ts").join(raised, [*run, "hour"]).where(held("ts"))
            .groupBy("rule", "series", "first", "ends_at", "peak").agg(F.min("ts").alias("starts_at"))
            .select("rule.alertname", "series", "starts_at", "ends_at", "peak"))
