"""Buffered clicks flushed by event-time timers, on a stream with keyed state.

Per user the state holds the buffered event times and the pending timers (each click sets
one at its time plus the delay; equal times are one timer). Spark allows one timeout per
key, so the timeout is the earliest pending timer; when the watermark passes it, every due
timer fires in order and clears the buffered clicks at or before it. Timers due before a
batch's rows are fired first, as they would be when the watermark moved ahead of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT = "user_id long, timer_ts timestamp, rows_cleared long"
STATE = "buffered array<long>, timers array<long>"


def epoch_millis(ts: pd.Series) -> list[int]:
    """Epoch milliseconds of a pandas series of timestamps (naive values are UTC)."""
    s = pd.to_datetime(ts)
    if s.dt.tz is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return ((s - pd.Timestamp("1970-01-01")) // pd.Timedelta(milliseconds=1)).astype("int64").tolist()


def _fire(user: int, buffered: list[int], timers: list[int], watermark: int, out: list) -> tuple[list[int], list[int]]:
    while timers and timers[0] <= watermark:
        t = timers.pop(0)
        cleared = sum(1 for b in buffered if b <= t)
        if cleared:
            buffered = [b for b in buffered if b > t]
            out.append((user, t, cleared))
    return buffered, timers


def flush_on_timers(delay_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user,) = key
        watermark = state.getCurrentWatermarkMs()
        buffered, timers = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
        out: list = []
        buffered, timers = _fire(user, buffered, timers, watermark, out)
        if not state.hasTimedOut:
            times = [t for pdf in batches for t in epoch_millis(pdf["ts"])]
            buffered += times
            timers = sorted(set(timers) | {t + delay_ms for t in times})
            buffered, timers = _fire(user, buffered, timers, watermark, out)
        if buffered or timers:
            state.update((buffered, timers))
            if timers:
                state.setTimeoutTimestamp(timers[0])
        else:
            state.remove()
        yield pd.DataFrame(
            {
                "user_id": [u for u, _, _ in out],
                "timer_ts": pd.to_datetime([t for _, t, _ in out], unit="ms"),
                "rows_cleared": [n for _, _, n in out],
            }
        )

    return step


def buffer_timer_flush_stream(clicks: DataFrame, delay_seconds: int = 5, lateness: str = "0 seconds") -> DataFrame:
    """Rows ``(user_id, timer_ts, rows_cleared)`` for every timer that clears buffered
    clicks, emitted as the watermark (event time minus ``lateness``) passes the timer."""
    rows = clicks.where(clicks["ts"].isNotNull()).dropDuplicates(["kafka_partition", "kafka_offset"]).withWatermark(
        "ts", lateness
    ).select("user_id", "ts")
    return rows.groupBy("user_id").applyInPandasWithState(
        flush_on_timers(delay_seconds * 1000), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
