"""Keyed state with timers and time-to-live, replayed over the stored click log.

Both jobs need each row's recent past per user, a bounded range frame. Hot users are cut
into time chunks, and rows near a chunk's end are copied into the next chunk (a halo as
long as the frame), so every frame is complete inside one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds
from eventide.operators.running import DEFAULT_TARGET_ROWS, assign_chunks
from eventide.sources.tables import MESSAGE_ID, distinct_messages, read_table


def buffer_timer_flush(spark: SparkSession, base: str, delay_seconds: int = 5, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per user, buffered messages each set a timer ``delay_seconds`` after their event
    time; a firing timer clears the whole buffer. One row per timer that clears messages.

    A message is cleared by the earliest timer at or after its time. Timers are message
    times plus the delay, so that timer is the delay plus the earliest message time within
    ``delay_seconds`` before it: a range-frame minimum.
    """
    log = read_table(spark, base, "behavior_log")
    msgs = distinct_messages(log.where(F.col("ts").isNotNull()), "user_id", "ts").withColumn("__t", micros("ts"))
    halo = delay_seconds * 1_000_000
    chunked, keys = assign_chunks(msgs, ["user_id"], F.col("__t"), target_rows, halo=halo)
    w = Window.partitionBy(*keys, "__chunk").orderBy("__t").rangeBetween(-halo, 0)
    timed = chunked.withColumn("__first", F.min("ts").over(w)).where(~F.col("__ctx"))
    return timed.groupBy("user_id", plus_seconds("__first", delay_seconds).alias("timer_ts")).agg(
        F.count(F.lit(1)).alias("rows_cleared")
    )


def recent_items_ttl(spark: SparkSession, base: str, ttl_seconds: int = 10, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per user, a list state of items whose entries expire ``ttl_seconds`` after being
    written (reading does not renew them); the live entries right after each append."""
    log = read_table(spark, base, "behavior_log")
    msgs = distinct_messages(log, "user_id", "item_id", "proc_ts").withColumn("__t", micros("proc_ts"))
    span = ttl_seconds * 1_000_000 - 1
    chunked, keys = assign_chunks(msgs, ["user_id"], F.col("__t"), target_rows, halo=span)
    w = Window.partitionBy(*keys, "__chunk").orderBy("__t").rangeBetween(-span, 0)
    entry = F.struct("__t", "kafka_partition", "kafka_offset", "item_id")
    me = F.struct(F.col("__t").alias("t"), F.col("kafka_partition").alias("p"), F.col("kafka_offset").alias("o"))
    framed = chunked.withColumn("__frame", F.collect_list(entry).over(w)).where(~F.col("__ctx"))
    visible = F.array_sort(
        F.filter(
            "__frame",
            lambda e: F.struct(e["__t"].alias("t"), e["kafka_partition"].alias("p"), e["kafka_offset"].alias("o")) <= me,
        )
    )
    items = F.transform(visible, lambda e: e["item_id"])
    return framed.select(*MESSAGE_ID, "user_id", items.alias("live_items"), F.size(items).alias("live_count"))


# ---------------------------------------------------------------------------- reference SQL

BUFFER_TIMER_FLUSH_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts FROM behavior_log WHERE ts IS NOT NULL),
t AS (SELECT DISTINCT user_id, ts + INTERVAL 5 SECOND AS timer_ts FROM m),
c AS (SELECT m.user_id, (SELECT min(timer_ts) FROM t WHERE t.user_id = m.user_id AND t.timer_ts >= m.ts) AS timer_ts FROM m)
SELECT user_id, timer_ts, count(*) AS rows_cleared FROM c GROUP BY 1, 2
"""

RECENT_ITEMS_TTL_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, proc_ts FROM behavior_log)
SELECT a.kafka_partition, a.kafka_offset, a.user_id,
       list(b.item_id ORDER BY b.proc_ts, b.kafka_partition, b.kafka_offset) AS live_items, CAST(count(*) AS INTEGER) AS live_count
FROM m a JOIN m b ON a.user_id = b.user_id
 AND (b.proc_ts, b.kafka_partition, b.kafka_offset) <= (a.proc_ts, a.kafka_partition, a.kafka_offset)
 AND a.proc_ts - b.proc_ts < INTERVAL 10 SECOND
GROUP BY 1, 2, 3
"""
