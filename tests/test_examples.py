"""Operators on small hand-built inputs with known results: keyed events at second
offsets, out-of-order events, and one camera's photos (plus odd rows)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.joins import interval_join
from eventide.operators.lateness import lateness_flags, with_watermark
from eventide.operators.running import Run, running

T0 = 1587314570  # epoch seconds of offset t = 0


def _events(spark, rows):
    data = [(i, k, v, dt.datetime.fromtimestamp(T0 + t, dt.timezone.utc)) for i, (k, v, t) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, v int, ts timestamp")


SIX = [("k1", 11, 2), ("k2", 2, 4), ("k3", 3, 6), ("k2", 5, 5), ("k3", 10, 7), ("k1", 9, 9)]
TEN = [("k1", 6, 1), ("k2", 2, 4), ("k4", 8, 3), ("k3", 3, 6), ("k2", 5, 5), ("k1", 9, 2), ("k3", 13, 7),
       ("k1", 15, 12), ("k2", 1, 9), ("k4", 20, 11)]


def test_rolling_max_per_key(spark):
    out = running(_events(spark, SIX), ["k"], [F.col("seq")], F.col("seq"), [Run("m", "max", F.col("v"))])
    assert [r.m for r in out.orderBy("seq").collect()] == [11, 2, 3, 5, 10, 11]


def test_tumbling_sums(spark):
    df = _events(spark, SIX)
    five = df.groupBy(window_start("ts", 5).alias("w"), "k").agg(F.sum("v").alias("s")).collect()
    got = {((r.w.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds() - T0, r.k): r.s for r in five}
    assert got == {(0, "k1"): 11, (0, "k2"): 2, (5, "k1"): 9, (5, "k2"): 5, (5, "k3"): 13}
    three = df.groupBy(window_start("ts", 3).alias("w"), "k").agg(F.sum("v").alias("s")).collect()
    got = {((r.w.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds() - T0, r.k): r.s for r in three}
    assert got == {(1, "k1"): 11, (4, "k2"): 7, (4, "k3"): 3, (7, "k1"): 9, (7, "k3"): 10}


def test_interval_join_bounds(spark):
    left = _events(spark, SIX)
    right = _events(spark, [("k4", 11, 2), ("k5", 2, 4), ("k1", 7, 17), ("k2", 12, 0)]).select(
        F.col("k").alias("rk"), F.col("v").alias("rv"), F.col("ts").alias("rts"))
    both = interval_join(left, right, [("k", "rk")], "ts", "rts", -5, 5)
    assert sorted((r.k, r.v, r.rv) for r in both.collect()) == [("k2", 2, 12), ("k2", 5, 12)]
    strict = interval_join(left, right, [("k", "rk")], "ts", "rts", -5, 5, lower_inclusive=False)
    assert sorted((r.k, r.v, r.rv) for r in strict.collect()) == [("k2", 2, 12)]


def test_expired_rows_behind_the_watermark(spark):
    marked = with_watermark(_events(spark, TEN), "ts", ["seq"], 0)
    flagged = lateness_flags(marked, "ts", "watermark", 3, 0)
    expired = sorted((r.k, r.v) for r in flagged.where("expired").collect())
    assert expired == [("k1", 9), ("k2", 1), ("k4", 8)]
