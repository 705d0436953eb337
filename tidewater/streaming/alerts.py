"""Alert notifications on a live alert stream: per-group state with timers.

The batch job (:func:`tidewater.operators.alerts.notification_times`) walks
every tick up to a horizon. On a stream the same ticks are walked as the
event-time watermark passes them: each group keeps its first tick, the
next tick to decide, the last notification and the alerts that can still
fire, and sets an event-time timer for its next tick.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.times import interval_seconds

from tidewater.operators.alerts import (
    DEFAULT_ROUTES, GROUP_KEY, INTERVAL, NOTIFY_SCHEMA, REPEAT, WAIT, Route, route_alerts, with_groups,
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("t0_us", T.LongType()),
        T.StructField("next_k", T.LongType()),
        T.StructField("last_k", T.LongType()),
        T.StructField("starts_us", T.ArrayType(T.LongType())),
        T.StructField("ends_us", T.ArrayType(T.LongType())),
    ]
)
_NO_END = np.iinfo(np.int64).max


def _group_state_fn(wait_s: int, interval_s: int, repeat_s: int):
    """The per-group state function; self-contained so executors need not import this package."""
    no_end = _NO_END

    def decide_ticks(starts: np.ndarray, ends: np.ndarray, t0: int, k_lo: int, k_hi: int, last_k: int | None,
                     interval_us: int, step: int) -> tuple[list[tuple[int, str, int]], int | None]:
        """Notifications for ticks ``k_lo..k_hi`` given the group's alerts (microseconds).

        Returns ``[(k, kind, firing)]`` and the new last notified tick. ``ends``
        uses the int64 maximum for alerts still firing.
        """
        if k_hi < k_lo:
            return [], last_k
        ks = np.arange(k_lo, k_hi + 1, dtype=np.int64)
        t = t0 + ks * interval_us
        s_sorted = np.sort(starts)
        fires = ends > starts
        fs, fe = np.sort(starts[fires]), np.sort(ends[fires])
        firing = np.searchsorted(fs, t, "right") - np.searchsorted(fe, t, "right")
        new = (np.searchsorted(s_sorted, t, "right") - np.searchsorted(s_sorted, t - interval_us, "right")) > 0
        out = []
        updates = ks[new & (ks >= 1)]
        live = ks[firing > 0]
        if k_lo == 0:
            out.append((0, "first", int(firing[0])))
            last_k = 0
        while True:
            u_pos = np.searchsorted(updates, (last_k if last_k is not None else k_lo - 1) + 1)
            u = int(updates[u_pos]) if u_pos < len(updates) else None
            r = None
            if last_k is not None:
                r_pos = np.searchsorted(live, last_k + step)
                r = int(live[r_pos]) if r_pos < len(live) else None
            if u is None and r is None:
                break
            if r is None or (u is not None and u <= r):
                last_k, kind = u, "update"
            else:
                last_k, kind = r, "repeat"
            out.append((last_k, kind, int(firing[last_k - k_lo])))
        return out, last_k

    interval_us = interval_s * 1_000_000
    step = int(np.ceil(repeat_s / interval_s))
    cols = [f.name for f in NOTIFY_SCHEMA.fields]

    def fn(key, pdfs, state):
        new_s, new_e = [], []
        for pdf in pdfs:
            s = pdf["starts_at"].astype("datetime64[us]").astype(np.int64).to_numpy()
            e = pdf["ends_at"].astype("datetime64[us]")
            e = np.where(e.isna(), no_end, e.astype(np.int64))
            new_s.append(s)
            new_e.append(np.asarray(e, dtype=np.int64))
        if state.exists:
            t0, next_k, last_k, starts, ends = state.get
            starts, ends = np.asarray(starts, dtype=np.int64), np.asarray(ends, dtype=np.int64)
            last_k = None if last_k < 0 else last_k
        else:
            t0, next_k, last_k = None, 0, None
            starts = ends = np.zeros(0, dtype=np.int64)
        if new_s:
            starts = np.concatenate([starts, *new_s])
            ends = np.concatenate([ends, *new_e])
        if t0 is None:
            if len(starts) == 0:
                return
            t0 = int(starts.min()) + wait_s * 1_000_000
        wm = state.getCurrentWatermarkMs() * 1000
        k_hi = (wm - t0) // interval_us if wm >= t0 else -1
        decided, last_k = decide_ticks(starts, ends, t0, next_k, int(k_hi), last_k, interval_us, step)
        next_k = max(next_k, int(k_hi) + 1)
        # Alerts that ended by the last decided tick and started before it can neither fire nor be new again.
        done_t = t0 + (next_k - 1) * interval_us
        keep = ~((ends <= done_t) & (starts <= done_t))
        starts, ends = starts[keep], ends[keep]
        state.update((t0, next_k, -1 if last_k is None else last_k, starts.tolist(), ends.tolist()))
        state.setTimeoutTimestamp(int((t0 + next_k * interval_us) // 1000) + 1)
        if decided:
            rows = pd.DataFrame({
                "route": key[0], "alertname": key[1], "cluster": key[2], "group_value": key[3],
                "notify_at": pd.to_datetime([t0 + k * interval_us for k, _, _ in decided], unit="us"),
                "kind": [k for _, k, _ in decided], "firing": [f for _, _, f in decided],
            })
            yield rows[cols]

    return fn


def notification_stream(alerts: DataFrame, root: Route = DEFAULT_ROUTES, wait: str = WAIT,
                        interval: str = INTERVAL, repeat: str = REPEAT, lateness: str = "10 minutes") -> DataFrame:
    """Notifications of a streaming alert feed, emitted as ticks pass the watermark."""
    routed = with_groups(route_alerts(alerts, root, keep=["labels", "starts_at", "ends_at"]), root)
    keyed = routed.select(*GROUP_KEY, "starts_at", "ends_at").withWatermark("starts_at", lateness)
    fn = _group_state_fn(interval_seconds(wait), interval_seconds(interval), interval_seconds(repeat))
    return keyed.groupBy(*GROUP_KEY).applyInPandasWithState(
        fn, NOTIFY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
