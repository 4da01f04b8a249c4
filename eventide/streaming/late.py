"""Hourly purchase counts on a stream, with late purchases sent to a side table.

A purchase is late when, before it arrived, some message of any behavior had already moved the
watermark past the end of the purchase's window. So each window closes with one message: the
first to arrive among those whose time lies a delay or more past its end. An index holds the first
arrival per hour of event time; a window closes with the earliest entry of all hours from its end on.

Files need not come in arrival order. A later file may hold an earlier message, which moves
closings forward and makes purchases late that seemed on time. Each batch therefore also looks at
earlier purchases between the old closing of their window and the new one. Closings only ever
move forward, so every late purchase is written to the side table exactly once, and the result
doesn't depend on batches, file order or restarts.

Everything is a log of batches that a replayed batch leaves as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import plus_seconds, window_start
from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import ARRIVAL_ORDER, MESSAGE_ID, exactly, read_stream

HOUR = 3600
_ARRIVAL = "struct<proc_ts: timestamp, kafka_partition: int, kafka_offset: bigint>"
PURCHASES = (
    "kafka_partition int, kafka_offset bigint, proc_ts timestamp, user_id bigint, item_id bigint, "
    "behavior string, ts timestamp, window_start timestamp"
)
FIRSTS = f"hour timestamp, arrival {_ARRIVAL}"


def closings(firsts: DataFrame, windows: DataFrame) -> DataFrame:
    """The arrival that closes each of ``windows`` (window_start), from the first arrivals per hour
    of event time; windows that are still open are left out.

    Both tables have a row per hour, so one task puts them in order.
    """
    hours = firsts.groupBy("hour").agg(F.min("arrival").alias("arrival")).withColumn("window_start", F.lit(None).cast("timestamp"))
    asked = windows.select(plus_seconds("window_start", HOUR).alias("hour"), F.lit(None).cast(_ARRIVAL).alias("arrival"), "window_start")
    onwards = Window.orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = hours.unionByName(asked).withColumn("closing", F.min("arrival").over(onwards))
    return found.where("window_start is not null and closing is not null").select("window_start", "closing")


class SideOutput:
    """``foreachBatch`` step that logs purchases and sends late ones to the side table."""

    def __init__(self, root: str, delay_seconds: int = 5):
        self.delay = delay_seconds
        self.firsts, self.purchases, self.side = (BatchLog(f"{root.rstrip('/')}/{name}") for name in ("firsts", "purchases", "late"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("ts").isNotNull())
        hour = window_start(plus_seconds("ts", -self.delay), HOUR).alias("hour")
        self.firsts(rows.groupBy(hour).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")), batch_id)

        earlier = self.purchases.all(spark, PURCHASES, before=batch_id)
        buys = rows.where(exactly("behavior", "buy")).withColumn("window_start", window_start("ts", HOUR))
        buys = buys.select(earlier.columns).distinct()
        # A copy of a message that an earlier batch has logged is no new purchase.
        self.purchases(buys.join(earlier.select(MESSAGE_ID), MESSAGE_ID, "left_anti"), batch_id)

        known = self.purchases.all(spark, PURCHASES, before=batch_id + 1)
        windows = known.select("window_start").distinct()
        now = closings(self.firsts.all(spark, FIRSTS, before=batch_id + 1), windows)
        before = closings(self.firsts.all(spark, FIRSTS, before=batch_id), windows).withColumnRenamed("closing", "old_closing")
        closed = now.join(before, "window_start", "left")
        arrival = F.struct(*ARRIVAL_ORDER)
        moved = closed.where("old_closing is null or closing < old_closing")
        overtaken = earlier.join(moved, "window_start").where(
            (arrival > F.col("closing")) & (F.col("old_closing").isNull() | (arrival <= F.col("old_closing")))
        )
        new = known.join(earlier.select(MESSAGE_ID), MESSAGE_ID, "left_anti")
        late = new.join(closed, "window_start").where(arrival > F.col("closing"))
        self.side(overtaken.select(earlier.columns).union(late.select(earlier.columns)), batch_id)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Purchases in the side table."""
        return self.side.all(spark, PURCHASES)

    def hourly_counts(self, spark: SparkSession) -> DataFrame:
        """Per window with a purchase, how many came in time (``buy_cnt``) and late (``late_cnt``)."""
        bought = self.purchases.all(spark, PURCHASES).select("window_start", F.lit(1).alias("n"), F.lit(0).alias("late"))
        late = self.late_rows(spark).select("window_start", F.lit(0), F.lit(1))
        sums = bought.union(late).groupBy("window_start")
        return sums.agg((F.sum("n") - F.sum("late")).alias("buy_cnt"), F.sum("late").alias("late_cnt"))


def start_side_output(clicks: DataFrame, step: SideOutput, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the split on a click stream. The stream itself keeps no state."""
    writer = clicks.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def late_clicks_side_table_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour, the purchases that came in time and those that came after their window had closed
    and went to the side table, from a stream over the click table."""
    root = work_dir(spark, "late_clicks")
    step = SideOutput(f"{root}/out")
    clicks = read_stream(spark, base, "behavior_log", max_files_per_trigger)
    start_side_output(clicks, step, f"{root}/checkpoint").awaitTermination()
    return step.hourly_counts(spark)
