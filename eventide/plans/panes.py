"""Early results and window trimming, as ordinary rows.

A pane is one emitted result of a window: ``(window_start, pane_end or pane_no, value)``.
Cumulative, purging, processing-time, delta and predicate triggers, and count, time, delta
and predicate evictors, are each expressed as aggregates and running aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds, window_start
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.sources.tables import ARRIVAL_ORDER, MESSAGE_ID, distinct_messages, exactly, read_table

HOUR = 3600
STEP = 600


def _buys(spark: SparkSession, base: str) -> DataFrame:
    log = read_table(spark, base, "behavior_log")
    return distinct_messages(log.where(exactly("behavior", "buy") & F.col("ts").isNotNull()), "ts", "proc_ts")


def _steps(df: DataFrame) -> DataFrame:
    """Window start and the 1-based ten-minute step of the window holding each row."""
    ws = window_start("ts", HOUR)
    step = F.floor((micros("ts") - F.unix_micros(ws)) / F.lit(STEP * 1_000_000)).cast("int") + F.lit(1)
    return df.select(ws.alias("window_start"), step.alias("step"))


def early_hourly_buys(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative purchases per hourly window at every ten-minute boundary, from the first
    boundary after the window's earliest purchase to the window end."""
    steps = _steps(_buys(spark, base))
    n = HOUR // STEP
    per_window = steps.groupBy("window_start").agg(
        F.min("step").alias("first"), *[F.count_if(F.col("step") == F.lit(k)).alias(f"c{k}") for k in range(1, n + 1)]
    )
    cumulative = [sum((F.col(f"c{j}") for j in range(2, k + 1)), F.col("c1")) for k in range(1, n + 1)]
    panes = F.array(*[F.struct(F.lit(k).alias("step"), cumulative[k - 1].alias("buy_cnt")) for k in range(1, n + 1)])
    return (
        per_window.select("window_start", "first", F.explode(panes).alias("p"))
        .where(F.col("p.step") >= F.col("first"))
        .select(
            "window_start",
            plus_seconds("window_start", F.col("p.step") * F.lit(STEP)).alias("pane_end"),
            (F.col("p.step") - F.col("first") + F.lit(1)).cast("int").alias("pane_no"),
            F.col("p.buy_cnt").cast("long").alias("buy_cnt"),
        )
    )


def purged_hourly_buys(spark: SparkSession, base: str) -> DataFrame:
    """Hourly purchase panes every ten minutes that clear after each emission: each pane is
    the increment since the previous boundary; empty steps emit nothing."""
    steps = _steps(_buys(spark, base))
    return steps.groupBy("window_start", "step").agg(F.count(F.lit(1)).alias("buy_cnt")).select(
        "window_start", plus_seconds("window_start", F.col("step") * F.lit(STEP)).alias("pane_end"), "buy_cnt"
    )


def processing_time_panes(spark: SparkSession, base: str) -> DataFrame:
    """Partial hourly purchase counts refreshed at every whole minute of arrival time; a
    pane is emitted only when the count changed since the previous minute."""
    buys = _buys(spark, base)
    emit = window_start("proc_ts", 60) + F.make_dt_interval(mins=F.lit(1))
    per_minute = buys.groupBy(window_start("ts", HOUR).alias("window_start"), emit.alias("emitted_at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("window_start").orderBy("emitted_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select("window_start", "emitted_at", F.sum("n").over(w).cast("long").alias("buy_cnt"))


def buy_predicate_panes(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per user and hour: an early pane at each purchase counting the window's messages so
    far, then a final pane at close counting all of them."""
    log = read_table(spark, base, "behavior_log")
    msgs = distinct_messages(log.where(F.col("ts").isNotNull()), "user_id", "ts", "behavior").withColumn(
        "window_start", window_start("ts", HOUR)
    )
    is_buy = exactly("behavior", "buy")
    counted = running(
        msgs, ["user_id", "window_start"], [F.col("ts"), F.col("kafka_partition"), F.col("kafka_offset")], micros("ts"),
        [Run("events", "count"), Run("pane_no", "sum", is_buy.cast("long"))], target_rows,
    )
    early = counted.where(is_buy).select(
        "user_id", "window_start", F.col("pane_no").cast("int").alias("pane_no"), F.lit("early").alias("kind"),
        F.col("events").cast("long").alias("events"),
    )
    final = msgs.groupBy("user_id", "window_start").agg(
        (F.count_if(is_buy) + F.lit(1)).cast("int").alias("pane_no"), F.lit("final").alias("kind"), F.count(F.lit(1)).alias("events")
    )
    return early.unionByName(final)


# ---------------------------------------------------------------------------- gauges


def _samples(spark: SparkSession, base: str) -> DataFrame:
    s = read_table(spark, base, "metric_samples")
    return s.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("window_start", window_start("sample_ts", HOUR))


def _delta_panes(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Sequential delta trigger over one window's samples (sorted by seq)."""
    pdf = pdf.sort_values("seq")
    values = pdf["value"].to_numpy(dtype=float)
    seqs = pdf["seq"].to_numpy()
    sums = np.cumsum(values)
    out = []
    baseline = values[0] if len(values) else None
    for i in range(1, len(values)):
        if values[i] - baseline > threshold:
            out.append((seqs[i], i + 1, sums[i]))
            baseline = values[i]
    first = pdf.iloc[0] if len(pdf) else None
    rows = pd.DataFrame(out, columns=["trigger_seq", "samples", "pane_sum"])
    if first is not None:
        rows.insert(0, "window_start", first["window_start"])
        rows.insert(0, "metric", first["metrics"])
        rows.insert(0, "job", first["job"])
    return rows


def metric_delta_panes(spark: SparkSession, base: str, threshold: float = 100.0) -> DataFrame:
    """Per gauge and hour, a pane whenever a sample exceeds the last emitting sample's value
    (the first sample at the start) by more than ``threshold``; panes are not purged.

    The baseline depends on every earlier emission, so each (gauge, hour) group is scanned
    in order by a small pandas function; groups are bounded by one gauge's hour.
    """
    samples = _samples(spark, base).select("job", "metrics", "window_start", "seq", "value")
    schema = "job string, metric string, window_start timestamp, trigger_seq long, samples long, pane_sum double"
    return samples.groupBy("job", "metrics", "window_start").applyInPandas(lambda pdf: _delta_panes(pdf, threshold), schema)


def metric_recent_samples(spark: SparkSession, base: str, span_seconds: int = 300) -> DataFrame:
    """Per gauge and hour, only samples from the window's last ``span_seconds`` (after the
    window's largest sample time minus the span) are aggregated."""
    s = _samples(spark, base)
    keys = ["job", "metrics", "window_start"]
    last = s.groupBy(*keys).agg(F.max("sample_ts").alias("m"))
    kept = s.join(last, keys).where(F.col("sample_ts") > F.col("m") - F.make_dt_interval(secs=F.lit(span_seconds)))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("kept"), F.sum("value").alias("kept_sum")).select(
        "job", F.col("metrics").alias("metric"), "window_start", "kept", "kept_sum"
    )


def metric_delta_trim(spark: SparkSession, base: str, threshold: float = 100.0) -> DataFrame:
    """Per gauge and hour, samples lying ``threshold`` or more below the window's last
    sample (largest seq) are dropped before aggregating."""
    s = _samples(spark, base)
    keys = ["job", "metrics", "window_start"]
    last = s.groupBy(*keys).agg(F.max_by("value", "seq").alias("last"))
    flagged = s.join(last, keys).withColumn("drop", (F.col("last") - F.col("value")) >= F.lit(threshold))
    return flagged.groupBy(*keys).agg(
        F.count_if(~F.col("drop")).alias("kept"),
        F.sum(F.when(~F.col("drop"), F.col("value"))).alias("kept_sum"),
        F.count_if(F.col("drop")).alias("dropped"),
    ).select("job", F.col("metrics").alias("metric"), "window_start", "kept", "kept_sum", "dropped")


def trimmed_panes(
    df: DataFrame, keys: list[str], order: list[Column], chunk_on: Column, emit: Column, before: Column, after: Column,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Early panes of a window with two evictors: rows matching ``before`` are removed
    before every emission, rows matching ``after`` are removed right after the first pane
    that holds them. A pane is emitted at each row matching ``emit``.

    Returns one row per pane: ``keys``, ``pane_no`` and ``rows`` (the pane's row count).
    A row matching ``after`` counts only in the first pane emitted at or after it.
    """
    kept = df.where(~before | before.isNull())
    counted = running(
        kept, keys, order, chunk_on,
        [Run("__rows", "count"), Run("pane_no", "sum", emit.cast("long")),
         Run("__after", "sum", after.cast("long"))],
        target_rows,
    )
    # rows matching `after` that were already emitted in an earlier pane are gone
    panes = counted.where(emit)
    pane_after = running(
        panes, keys, order, chunk_on, [Run("__gone", "last", F.col("__after"), inclusive=False)], target_rows
    )
    return pane_after.select(
        *keys, F.col("pane_no").cast("int").alias("pane_no"),
        (F.col("__rows") - F.coalesce(F.col("__gone"), F.lit(0))).cast("long").alias("rows"),
    )


def trim_by_predicates(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per user and hour, an early pane at each purchase. Messages with a behavior outside
    the four known values are evicted before every emission; 'cart' messages are evicted
    after the first pane that holds them, so a cart counts once."""
    log = read_table(spark, base, "behavior_log")
    msgs = distinct_messages(log.where(F.col("ts").isNotNull()), "user_id", "ts", "behavior").withColumn(
        "window_start", window_start("ts", HOUR)
    )
    b = F.col("behavior")
    out = trimmed_panes(
        msgs, ["user_id", "window_start"], [F.col("ts"), F.col("kafka_partition"), F.col("kafka_offset")], micros("ts"),
        emit=exactly("behavior", "buy"), before=F.coalesce(~b.isin("buy", "pv", "cart", "fav"), F.lit(True)),
        after=F.coalesce(b == F.lit("cart"), F.lit(False)), target_rows=target_rows,
    )
    return out.withColumnRenamed("rows", "events")


# ---------------------------------------------------------------------------- reference SQL

_BUYS = """
WITH b AS (SELECT DISTINCT kafka_partition, kafka_offset, ts, proc_ts FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
s AS (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
             CAST(floor((epoch_us(ts) % 3600000000) / 600000000) AS INTEGER) + 1 AS step, proc_ts FROM b)
"""

EARLY_HOURLY_BUYS_SQL = _BUYS + """
, f AS (SELECT window_start, min(step) AS first FROM s GROUP BY 1),
p AS (SELECT f.window_start, k AS step, f.first FROM f, range(1, 7) t(k) WHERE k >= f.first)
SELECT p.window_start, p.window_start + to_seconds(p.step * 600) AS pane_end, CAST(p.step - p.first + 1 AS INTEGER) AS pane_no,
       (SELECT count(*) FROM s WHERE s.window_start = p.window_start AND s.step <= p.step) AS buy_cnt
FROM p
"""

PURGED_HOURLY_BUYS_SQL = _BUYS + """
SELECT window_start, window_start + to_seconds(step * 600) AS pane_end, count(*) AS buy_cnt FROM s GROUP BY window_start, step
"""

PROCESSING_TIME_PANES_SQL = _BUYS + """
, m AS (SELECT window_start, to_timestamp(floor(epoch_us(proc_ts) / 60000000) * 60 + 60) AS emitted_at, count(*) AS n
        FROM s GROUP BY 1, 2)
SELECT window_start, emitted_at, CAST(sum(n) OVER (PARTITION BY window_start ORDER BY emitted_at) AS BIGINT) AS buy_cnt FROM m
"""

BUY_PREDICATE_PANES_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts, behavior FROM behavior_log WHERE ts IS NOT NULL),
w AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start FROM m),
r AS (SELECT *, count(*) OVER o AS events, sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER o AS pane_no
      FROM w WINDOW o AS (PARTITION BY user_id, window_start ORDER BY ts, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, window_start, CAST(pane_no AS INTEGER) AS pane_no, 'early' AS kind, events FROM r WHERE behavior = 'buy'
UNION ALL
SELECT user_id, window_start, CAST(count(*) FILTER (WHERE behavior = 'buy') + 1 AS INTEGER), 'final', count(*)
FROM w GROUP BY user_id, window_start
"""

_SAMPLES = """
WITH s AS (SELECT *, to_timestamp(floor(epoch_us(sample_ts) / 3600000000) * 3600) AS window_start FROM metric_samples
           WHERE value IS NOT NULL AND NOT isnan(value))
"""

METRIC_RECENT_SAMPLES_SQL = _SAMPLES + """
, m AS (SELECT job, metrics, window_start, max(sample_ts) AS mx FROM s GROUP BY 1, 2, 3)
SELECT s.job, s.metrics AS metric, s.window_start, count(*) AS kept, sum(value) AS kept_sum
FROM s JOIN m USING (job, metrics, window_start) WHERE sample_ts > mx - INTERVAL 5 MINUTE GROUP BY 1, 2, 3
"""

METRIC_DELTA_TRIM_SQL = _SAMPLES + """
, l AS (SELECT job, metrics, window_start, arg_max(value, seq) AS last FROM s GROUP BY 1, 2, 3)
SELECT s.job, s.metrics AS metric, s.window_start, count(*) FILTER (WHERE last - value < 100) AS kept,
       sum(value) FILTER (WHERE last - value < 100) AS kept_sum, count(*) FILTER (WHERE last - value >= 100) AS dropped
FROM s JOIN l USING (job, metrics, window_start) GROUP BY 1, 2, 3
"""

METRIC_DELTA_PANES_SQL = "WITH RECURSIVE" + _SAMPLES.replace("WITH s AS", " s AS", 1) + """
, o AS (SELECT job, metrics, window_start, seq, value,
               row_number() OVER (PARTITION BY job, metrics, window_start ORDER BY seq) AS i,
               sum(value) OVER (PARTITION BY job, metrics, window_start ORDER BY seq) AS csum FROM s),
r AS (SELECT job, metrics, window_start, i, value AS base, false AS emit, seq, csum FROM o WHERE i = 1
      UNION ALL
      SELECT o.job, o.metrics, o.window_start, o.i,
             CASE WHEN o.value - r.base > 100 THEN o.value ELSE r.base END,
             o.value - r.base > 100, o.seq, o.csum
      FROM r JOIN o ON o.job = r.job AND o.metrics = r.metrics AND o.window_start = r.window_start AND o.i = r.i + 1)
SELECT job, metrics AS metric, window_start, seq AS trigger_seq, i AS samples, csum AS pane_sum FROM r WHERE emit
"""
