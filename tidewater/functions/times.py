"""Event-time parsing, local wall clocks and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEHRAN = "Asia/Tehran"

# An instant written exactly as yyyy-MM-ddTHH:mm:ssZ (no fraction, no offset).
ISO_UTC_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def utc_instant(text: Column) -> Column:
    """Text of the exact form yyyy-MM-ddTHH:mm:ssZ as a timestamp, else null."""
    return F.when(
        text.rlike(ISO_UTC_SECONDS),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def wall_clock(instant: Column, zone: str = TEHRAN) -> Column:
    """The instant as the wall-clock time of ``zone`` (a shifted timestamp)."""
    return F.from_utc_timestamp(instant, zone)


RFC3339 = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def rfc3339_instant(text: Column) -> Column:
    """RFC 3339 text with any offset as an instant; fractions cut to microseconds."""
    cut = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    return F.when(text.rlike(RFC3339), cut.try_cast("timestamp"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, aligned to the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(interval: str) -> int:
    """Seconds in a duration written like ``"30 seconds"`` or ``"3 hours"``."""
    n, unit = interval.split()
    return int(n) * _UNIT_SECONDS[unit.rstrip("s")]
