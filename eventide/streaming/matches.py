"""Clicks matched to category rules on a stream, whichever comes first.

A click belongs to the latest rule of its category received at or before its arrival, so every
rule holds from its receipt until the next one's. A batch matches its own clicks against all
rules known by then, and earlier clicks against the rules it brings: a rule that comes late still
takes over the clicks in its time. Each match is logged with the rule's place in time, and a
click's match is the latest in that order. So the result doesn't depend on batches, restarts or
which stream is ahead. Every click also sets a timer that fires whether it was matched or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import plus_seconds
from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import MESSAGE_ID, read_stream

CLICKS = "kafka_partition int, kafka_offset bigint, category_id bigint, proc_ts timestamp"
RULES = "seq bigint, category_id bigint, payload string, received_at timestamp"
MATCHED = "kafka_partition int, kafka_offset bigint, received_at timestamp, seq bigint, payload string"


def matched(clicks: DataFrame, rules: DataFrame) -> DataFrame:
    """Each click with the one of ``rules`` in force at its arrival."""
    order = Window.partitionBy("category_id").orderBy("received_at", "seq")
    held = rules.withColumn("until", F.lead("received_at").over(order))
    in_force = "proc_ts >= received_at and (until is null or proc_ts < until)"
    return clicks.join(held, "category_id").where(in_force).select(*MESSAGE_ID, "received_at", "seq", "payload")


class Matches:
    """``foreachBatch`` step over clicks and rules in one stream, told apart by ``seq``."""

    def __init__(self, root: str):
        self.clicks, self.rules, self.found = (BatchLog(f"{root.rstrip('/')}/{name}") for name in ("clicks", "rules", "found"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.clicks.all(spark, CLICKS, before=batch_id)
        clicks = batch.where("seq is null").select(earlier.columns).distinct()
        self.clicks(clicks.join(earlier.select(MESSAGE_ID), MESSAGE_ID, "left_anti"), batch_id)
        self.rules(batch.where("seq is not null").selectExpr("seq", "category_id", "payload", "proc_ts as received_at"), batch_id)

        known = self.rules.all(spark, RULES, before=batch_id + 1)
        new = self.rules.all(spark, RULES, before=batch_id + 1).join(self.rules.all(spark, RULES, before=batch_id).select("seq"), "seq", "left_anti")
        self.found(matched(clicks, known).union(matched(earlier, new)), batch_id)

    def rows(self, spark: SparkSession, delay_seconds: int = 10) -> DataFrame:
        """The last match of every matched click, and a timer row for every click."""
        clicks = self.clicks.all(spark, CLICKS)
        last = self.found.all(spark, MATCHED).groupBy(*MESSAGE_ID).agg(F.max(F.struct("received_at", "seq", "payload")).alias("last"))
        columns = *MESSAGE_ID, "category_id"
        match = clicks.join(last, MESSAGE_ID).select(
            *columns, F.lit("match").alias("kind"), F.col("proc_ts").alias("at"), F.col("last.seq").alias("rule_seq"), "last.payload"
        )
        nothing = F.lit(None).cast("bigint"), F.lit(None).cast("string")
        return match.union(clicks.select(*columns, F.lit("timer"), plus_seconds("proc_ts", delay_seconds), *nothing))


def rules_keyed_timeout_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Matches and timers of all clicks, from streams over the click and the rule table."""
    root = work_dir(spark, "matches")
    step = Matches(f"{root}/out")
    clicks = read_stream(spark, base, "behavior_log", max_files_per_trigger).where("category_id is not null")
    rules = read_stream(spark, base, "rule_updates", max_files_per_trigger).withColumnRenamed("received_at", "proc_ts")
    both = clicks.select("kafka_partition", "kafka_offset", "category_id", "proc_ts").unionByName(
        rules.select("seq", "category_id", "payload", "proc_ts"), allowMissingColumns=True
    )
    query = both.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
    return step.rows(spark)
