"""Second-stage reports re-run on a schedule over a running stream's output."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def repeat_report(spark: SparkSession, report: Callable[[SparkSession], DataFrame], out: str,
                  every_s: float = 20.0, runs: int | None = None,
                  keep_going: Callable[[], bool] | None = None) -> int:
    """Re-run ``report`` every ``every_s`` seconds, storing each result under ``out/run=<n>``.

    Stops after ``runs`` reports, or when ``keep_going()`` turns false (for
    example ``lambda: query.isActive``). Each result is a full table written
    by Spark; only the run counter lives on the driver. Returns the number
    of reports written.
    """
    n = 0
    while (runs is None or n < runs) and (keep_going is None or keep_going()):
        started = time.monotonic()
        report(spark).write.mode("overwrite").parquet(f"{out}/run={n:06d}")
        n += 1
        if runs is not None and n >= runs:
            break
        time.sleep(max(0.0, every_s - (time.monotonic() - started)))
    return n


def top_senders_report(changelog: str, n: int = 10) -> Callable[[SparkSession], DataFrame]:
    """The latest-hour top senders over an hourly-activity changelog folder."""
    from tidewater.operators.posts import latest_versions, top_senders_latest_window
    from tidewater.streaming.sinks import read_changelog

    def report(spark: SparkSession) -> DataFrame:
        latest = latest_versions(read_changelog(spark, changelog), ["window_start", "window_end", "senderUsername"])
        return top_senders_latest_window(latest, n)

    return report
