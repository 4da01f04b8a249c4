"""Time-bounded joins: window joins, co-groups, interval joins and as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    lower_seconds: int,
    upper_seconds: int,
    lower_inclusive: bool = True,
    upper_inclusive: bool = True,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides also join on a time bucket as wide as the interval, so a hot key is split
    by time instead of meeting in one task: a left row in bucket ``b`` can only match right
    rows in buckets ``b + lower // width`` to ``b + upper // width``, and each right row is
    copied to the few left buckets that can reach it.
    """
    width = max(upper_seconds - lower_seconds, 1) * 1_000_000
    lo_us, hi_us = lower_seconds * 1_000_000, upper_seconds * 1_000_000
    lb = F.floor(micros(left_ts) / F.lit(width))
    l2 = left.withColumn("__b", lb)
    # right rows reach left buckets floor((r - hi) / width) .. floor((r - lo) / width)
    rmin = F.floor((micros(right_ts) - F.lit(hi_us)) / F.lit(width))
    rmax = F.floor((micros(right_ts) - F.lit(lo_us)) / F.lit(width))
    r2 = right.withColumn("__b", F.explode(F.sequence(rmin, rmax)))
    cond = [l2[lk] == r2[rk] for lk, rk in keys] + [l2["__b"] == r2["__b"]]
    lo_bound = l2[left_ts] + F.make_dt_interval(secs=F.lit(lower_seconds))
    hi_bound = l2[left_ts] + F.make_dt_interval(secs=F.lit(upper_seconds))
    cond.append(r2[right_ts] >= lo_bound if lower_inclusive else r2[right_ts] > lo_bound)
    cond.append(r2[right_ts] <= hi_bound if upper_inclusive else r2[right_ts] < hi_bound)
    joined = l2.join(r2, on=cond, how="inner")
    return joined.drop(l2["__b"]).drop(r2["__b"])


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_seq: str,
    payload: list[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Backward as-of join: each left row gets the right row of its key with the latest
    ``(right_time, right_seq)`` at or before ``left_time``; rows with none get nulls.

    Both sides are unioned in time order (right rows first on equal times) and the latest
    right row is carried forward with a running last-non-null per key, which the chunked
    running aggregate splits for hot keys.
    """
    fields = [F.col(right_seq).alias("__seq"), *[F.col(c).alias(c) for c in payload]]
    r = right.select(
        F.col(key).alias("__key"),
        F.col(right_time).alias("__t"),
        F.lit(0).alias("__side"),
        F.col(right_seq).cast("long").alias("__tie"),
        F.struct(*fields).alias("__rule"),
    )
    lcols = left.columns
    l = left.select(
        F.col(key).alias("__key"),
        F.col(left_time).alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast("long").alias("__tie"),
        F.lit(None).cast(r.schema["__rule"].dataType).alias("__rule"),
        F.struct(*[F.col(c) for c in lcols]).alias("__left"),
    )
    both = l.unionByName(r, allowMissingColumns=True)
    carried = running(
        both,
        ["__key"],
        [F.col("__t"), F.col("__side"), F.col("__tie")],
        micros("__t"),
        [Run("__match", "last_nonnull", F.col("__rule"))],
        target_rows,
    )
    out = carried.where(F.col("__side") == F.lit(1)).select("__left.*", "__match")
    return out


def window_cogroup(
    left: DataFrame, right: DataFrame, keys: list[str], left_items: Column, right_items: Column
) -> DataFrame:
    """Per key, both sides' values side by side (sorted), either possibly empty."""
    tagged = left.select(*keys, left_items.alias("__v"), F.lit(0).alias("__side")).unionByName(
        right.select(*keys, right_items.alias("__v"), F.lit(1).alias("__side"))
    )
    return tagged.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("__side") == 0, F.col("__v")))).alias("left_items"),
        F.array_sort(F.collect_list(F.when(F.col("__side") == 1, F.col("__v")))).alias("right_items"),
    )
