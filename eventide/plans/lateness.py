"""Watermark audits and late-data handling over the click log in arrival order.

Arrival order is ``(proc_ts, kafka_partition, kafka_offset)``. The watermark of a message is
the largest event time among earlier messages minus the delay; it is computed by the
chunked running maximum of ``eventide.operators.running``, so no single task sees the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds, window_start
from eventide.operators.lateness import final_watermark, lateness_flags, time_violations, with_watermark
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.sources.tables import ARRIVAL_ORDER, MESSAGE_ID, distinct_messages, exactly, read_table

HOUR = 3600
DELAY = 5
LATENESS = 600


def audited(log: DataFrame, delay: int = DELAY, lateness: int = LATENESS, window: int = HOUR,
            target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Distinct messages with their watermark and late / expired flags."""
    msgs = distinct_messages(log, "ts", "proc_ts", "user_id", "item_id", "behavior")
    marked = with_watermark(msgs, "ts", ARRIVAL_ORDER, delay, target_rows=target_rows)
    return lateness_flags(marked, "ts", "watermark", window, lateness)


def watermark_audit(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per message: the bounded-delay watermark at its arrival, and whether it is late or
    expired for hourly windows (delay 5 s, lateness 10 minutes)."""
    out = audited(read_table(spark, base, "behavior_log"), target_rows=target_rows)
    return out.select(*MESSAGE_ID, "ts", "watermark", "late", "expired")


def late_data_report(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per hourly window: messages on time, late but accepted, and expired, with the
    largest lag behind the watermark, to help choose a delay."""
    out = audited(read_table(spark, base, "behavior_log"), target_rows=target_rows).where(F.col("ts").isNotNull())
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return out.groupBy("window_start").agg(
        F.count_if(~F.col("late")).alias("on_time"),
        F.count_if(F.col("late") & ~F.col("expired")).alias("late_kept"),
        F.count_if(F.col("expired")).alias("expired"),
        F.max(F.when(F.col("late"), behind)).alias("max_behind_s"),
    )


def late_clicks_side_output(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Messages that arrive after their hourly window closed (lateness 0), as a side output
    instead of being dropped silently."""
    log = read_table(spark, base, "behavior_log")
    out = audited(log, lateness=0, target_rows=target_rows).where(F.col("ts").isNotNull() & F.col("late"))
    return out.select(*MESSAGE_ID, "user_id", "item_id", "behavior", "ts", "proc_ts", "window_start")


def on_close_counts(log: DataFrame, delay: int = DELAY, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Purchase messages that an on-close hourly aggregate counts, and the closed windows."""
    out = audited(log, delay=delay, lateness=0, target_rows=target_rows).where(F.col("ts").isNotNull())
    closing = final_watermark(log, "ts", delay)
    counted = out.where(exactly("behavior", "buy") & ~F.col("late"))
    return counted.where(plus_seconds("window_start", HOUR) <= closing)


def hourly_buys_on_close(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Hourly purchases emitted once the watermark passes the window end; purchases too
    late for a closed window are dropped and windows still open are not emitted."""
    counted = on_close_counts(read_table(spark, base, "behavior_log"), target_rows=target_rows)
    return counted.groupBy("window_start").agg(F.count(F.lit(1)).alias("buy_cnt"))


def late_allowed_panes(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Hourly purchase panes with allowed lateness: an on-time pane when the watermark first
    reaches the window end, then a cumulative pane for each late but unexpired purchase."""
    log = read_table(spark, base, "behavior_log")
    out = audited(log, target_rows=target_rows).where(F.col("ts").isNotNull())
    closing = final_watermark(log, "ts", DELAY)
    buys = out.where(exactly("behavior", "buy"))
    on_time = (
        buys.where(~F.col("late") & (plus_seconds("window_start", HOUR) <= closing))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("on_time"))
    )
    late = buys.where(F.col("late") & ~F.col("expired"))
    ranked = running(
        late, ["window_start"], [F.col(c) for c in ARRIVAL_ORDER], micros("proc_ts"), [Run("_k", "count")], target_rows
    ).join(on_time, "window_start", "left")
    has_first = F.col("on_time").isNotNull()
    late_panes = ranked.select(
        "window_start",
        (F.col("_k") + F.when(has_first, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("pane_no"),
        (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("_k")).cast("long").alias("buy_cnt"),
    )
    first_panes = on_time.select("window_start", F.lit(1).alias("pane_no"), F.col("on_time").alias("buy_cnt"))
    return first_panes.unionByName(late_panes)


def ascending_time_violations(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Messages whose event time goes backwards within their source partition."""
    msgs = distinct_messages(read_table(spark, base, "behavior_log"), "ts")
    flagged = time_violations(msgs, "ts", ["kafka_partition"], ["kafka_offset"], target_rows)
    return flagged.where(F.col("violates")).select(
        *MESSAGE_ID,
        "ts",
        "max_before",
        ((F.unix_micros("max_before") - F.unix_micros("ts")) / F.lit(1000)).cast("long").alias("behind_ms"),
    )


def punctuated_watermark(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per source partition, a watermark advanced only by purchase messages (markers)."""
    msgs = distinct_messages(read_table(spark, base, "behavior_log"), "ts", "behavior")
    marker = exactly("behavior", "buy") & F.col("ts").isNotNull()
    out = with_watermark(msgs, "ts", ["kafka_offset"], 0, by=["kafka_partition"], marker=marker, target_rows=target_rows)
    return out.select(
        *MESSAGE_ID, "ts", "watermark", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("behind")
    )


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of the watermark rules above, with an unpartitioned window as the order.

_AUDIT_CTE = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, behavior, ts, proc_ts FROM behavior_log),
a AS (SELECT *, max(ts) OVER (ORDER BY proc_ts, kafka_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark,
             to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start
      FROM m),
f AS (SELECT *, coalesce(window_start + INTERVAL 1 HOUR <= watermark, false) AS late,
             coalesce(window_start + INTERVAL 1 HOUR + INTERVAL 10 MINUTE <= watermark, false) AS expired
      FROM a)
"""

WATERMARK_AUDIT_SQL = _AUDIT_CTE + "SELECT kafka_partition, kafka_offset, ts, watermark, late, expired FROM f"

LATE_DATA_REPORT_SQL = _AUDIT_CTE + """
SELECT window_start, count(*) FILTER (WHERE NOT late) AS on_time,
       count(*) FILTER (WHERE late AND NOT expired) AS late_kept, count(*) FILTER (WHERE expired) AS expired,
       max(CASE WHEN late THEN CAST(floor((epoch_us(watermark) - epoch_us(ts)) / 1000000) AS BIGINT) END) AS max_behind_s
FROM f WHERE ts IS NOT NULL GROUP BY window_start
"""

LATE_CLICKS_SIDE_OUTPUT_SQL = _AUDIT_CTE + """
SELECT kafka_partition, kafka_offset, user_id, item_id, behavior, ts, proc_ts, window_start
FROM f WHERE ts IS NOT NULL AND late
"""

HOURLY_BUYS_ON_CLOSE_SQL = _AUDIT_CTE + """
SELECT window_start, count(*) AS buy_cnt FROM f
WHERE ts IS NOT NULL AND behavior = 'buy' AND NOT late
  AND window_start + INTERVAL 1 HOUR <= (SELECT max(ts) - INTERVAL 5 SECOND FROM m)
GROUP BY window_start
"""

ASCENDING_TIME_VIOLATIONS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, ts FROM behavior_log),
a AS (SELECT *, max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM m)
SELECT kafka_partition, kafka_offset, ts, max_before,
       CAST((epoch_us(max_before) - epoch_us(ts)) / 1000 AS BIGINT) AS behind_ms
FROM a WHERE ts < max_before
"""

PUNCTUATED_WATERMARK_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, ts, behavior FROM behavior_log),
a AS (SELECT *, max(CASE WHEN behavior = 'buy' THEN ts END) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM m)
SELECT kafka_partition, kafka_offset, ts, watermark, coalesce(ts < watermark, false) AS behind FROM a
"""
