"""Watermarks and late data on a stored log with a known arrival order.

A row's watermark is ``W = max(ts of earlier rows) - delay``. For a window ending at ``end``
the row is late when ``end <= W`` and expired when ``end + lateness <= W``. This replays what
a streaming job with that delay would have decided for each row, so a team can audit a
landed log and choose a delay and lateness before deploying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds, window_end
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running


def with_watermark(
    df: DataFrame,
    ts: str,
    order: list[str],
    delay_seconds: int,
    by: list[str] | None = None,
    name: str = "watermark",
    marker: Column | None = None,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``name``: the largest ``ts`` among earlier rows (in ``order``) minus the delay.

    ``by`` keeps one watermark per key (for example per source partition); ``marker``
    restricts which rows advance it (punctuated watermarks). Null when no earlier row counts.
    """
    value = F.col(ts) if marker is None else F.when(marker, F.col(ts))
    out = running(
        df,
        by=by or [],
        order=[F.col(c) for c in order],
        chunk_on=micros(order[0]) if dict(df.dtypes)[order[0]].startswith("timestamp") else F.col(order[0]),
        aggs=[Run("_wm_max", "max", value, inclusive=False)],
        target_rows=target_rows,
    )
    wm = F.col("_wm_max") - F.make_dt_interval(secs=F.lit(delay_seconds)) if delay_seconds else F.col("_wm_max")
    return out.withColumn(name, wm).drop("_wm_max")


def lateness_flags(
    df: DataFrame, ts: str, watermark: str, window_seconds: int, lateness_seconds: int
) -> DataFrame:
    """Add ``window_start``, ``late`` and ``expired``; both false when ts or W is null."""
    end = window_end(ts, window_seconds)
    known = F.col(ts).isNotNull() & F.col(watermark).isNotNull()
    late = known & (end <= F.col(watermark))
    expired = known & (plus_seconds(end, lateness_seconds) <= F.col(watermark))
    return (
        df.withColumn("window_start", end - F.make_dt_interval(secs=F.lit(window_seconds)))
        .withColumn("late", F.coalesce(late, F.lit(False)))
        .withColumn("expired", F.coalesce(expired, F.lit(False)))
    )


def final_watermark(df: DataFrame, ts: str, delay_seconds: int) -> Column:
    """The watermark after the last row, as a scalar subquery (pass the raw source: the
    largest time does not depend on de-duplication or order)."""
    return df.agg((F.max(ts) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("w")).scalar()


def time_violations(df: DataFrame, ts: str, by: list[str], order: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rows whose time goes backwards: ``ts < max(ts of earlier rows of the key)``.

    Adds ``max_before`` and ``violates``; a job can then flag, drop or fail on them.
    """
    out = with_watermark(df, ts, order, 0, by=by, name="max_before", target_rows=target_rows)
    return out.withColumn(
        "violates", F.coalesce(F.col(ts) < F.col("max_before"), F.lit(False))
    )


def enforce_ascending(df: DataFrame, ts: str, by: list[str], order: list[str], mode: str = "flag") -> DataFrame:
    """Apply an ascending-time policy: ``flag`` keeps all rows with the flag, ``drop``
    removes violating rows and ``fail`` raises an error on the first one."""
    flagged = time_violations(df, ts, by, order)
    if mode == "flag":
        return flagged
    if mode == "drop":
        return flagged.where(~F.col("violates")).drop("violates", "max_before")
    if mode == "fail":
        return flagged.withColumn(
            "violates",
            F.when(F.col("violates"), F.raise_error(F.lit("event time went backwards"))).otherwise(F.col("violates")),
        ).drop("violates", "max_before")
    raise ValueError(f"unknown mode {mode!r}")
