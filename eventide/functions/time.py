"""Time expressions: epoch-aligned windows, local wall-clock text and epoch units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall-clock text used by the road-camera feed: UTC+8, seconds precision.
LOCAL_OFFSET_HOURS = 8
LOCAL_PATTERN = "yyyy-MM-dd HH:mm:ss"
_LOCAL_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(col_(c))


def window_start(ts: str | Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    size = seconds * 1_000_000
    shift = offset_seconds * 1_000_000
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m - F.lit(shift), F.lit(size)))


def window_end(ts: str | Column, seconds: int, offset_seconds: int = 0) -> Column:
    """End (exclusive) of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    return window_start(ts, seconds, offset_seconds) + F.make_dt_interval(secs=F.lit(seconds))


def plus_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """``ts`` moved by a number of seconds (a literal or a column)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return col_(ts) + F.make_dt_interval(secs=s)


def parse_local(text: str | Column) -> Column:
    """UTC instant of local UTC+8 text in exactly ``yyyy-MM-dd HH:mm:ss``; null otherwise."""
    t = col_(text)
    parsed = F.try_to_timestamp(t, F.lit(LOCAL_PATTERN))
    ok = t.rlike(_LOCAL_SHAPE) & parsed.isNotNull()
    return F.when(ok, parsed - F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS)))


def local_text(ts: str | Column) -> Column:
    """UTC+8 wall-clock text of an instant (the session is pinned to UTC)."""
    return F.date_format(col_(ts) + F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS)), LOCAL_PATTERN)


def iso_millis(ts: str | Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a final 'Z'."""
    return F.date_format(col_(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_seconds(value: str | Column) -> Column:
    """Epoch seconds from a value that may be seconds or milliseconds (above 10^11)."""
    v = col_(value)
    return F.when(v > F.lit(100_000_000_000), F.floor(v / F.lit(1000))).otherwise(v).cast("long")
