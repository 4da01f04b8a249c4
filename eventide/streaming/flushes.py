"""Buffered clicks flushed by event-time timers, on a stream in any order.

Each click sets a timer ``delay`` seconds after its time, and a firing timer clears the user's
buffer. A click is therefore cleared by the timer of the earliest click that lies at most
``delay`` before it. That depends on a few seconds only, so clicks are looked at in spans as long
as the delay, each with the span before it. A batch looks anew at the spans it adds clicks to and
at those right after them, and logs which timer clears each of their clicks. The last entry of a
click counts. Late clicks thus take their place in event time, the end of the input leaves no
timer waiting, and the result doesn't depend on batches, file order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds
from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import MESSAGE_ID, read_stream

CLICKS = "kafka_partition int, kafka_offset bigint, user_id bigint, ts timestamp"
CLEARED = f"{CLICKS}, batch bigint, timer_ts timestamp"


class Flushes:
    """``foreachBatch`` step that logs clicks and the timers that clear them."""

    def __init__(self, root: str, delay_seconds: int = 5):
        self.delay = delay_seconds
        self.clicks, self.cleared = (BatchLog(f"{root.rstrip('/')}/{name}") for name in ("clicks", "cleared"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.clicks.all(spark, CLICKS, before=batch_id)
        rows = batch.where(F.col("ts").isNotNull()).select(earlier.columns).distinct()
        self.clicks(rows.join(earlier.select(MESSAGE_ID), MESSAGE_ID, "left_anti"), batch_id)

        known = self.clicks.all(spark, CLICKS, before=batch_id + 1)
        length = self.delay * 1_000_000
        span = F.floor(micros("ts") / F.lit(length))
        spans = F.explode(F.array(span, span + 1)).alias("span")
        touched = known.join(earlier.select(MESSAGE_ID), MESSAGE_ID, "left_anti").select("user_id", spans).distinct()
        near = known.select("*", spans).join(touched, ["user_id", "span"]).withColumn("at", micros("ts"))
        before = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(-length, 0)
        timed = near.withColumn("first", F.min("ts").over(before)).where(F.col("span") == span)
        self.cleared(timed.select(*earlier.columns, F.lit(batch_id).alias("batch"), plus_seconds("first", self.delay).alias("timer_ts")), batch_id)

    def timers(self, spark: SparkSession) -> DataFrame:
        """Each timer that clears clicks: user_id, timer_ts, rows_cleared."""
        last = F.max(F.struct("batch", "timer_ts")).alias("last")
        found = self.cleared.all(spark, CLEARED).groupBy(*MESSAGE_ID, "user_id").agg(last)
        return found.groupBy("user_id", F.col("last.timer_ts").alias("timer_ts")).agg(F.count("*").alias("rows_cleared"))


def buffer_timer_flush_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user, the timers that clear buffered clicks, from a stream over the click table."""
    root = work_dir(spark, "flushes")
    step = Flushes(f"{root}/out")
    clicks = read_stream(spark, base, "behavior_log", max_files_per_trigger)
    query = clicks.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
    return step.timers(spark)
