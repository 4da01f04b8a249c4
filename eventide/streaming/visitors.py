"""Distinct visitors so far each day, kept current on a stream.

Per (day, user) the state holds the earliest ten-minute label seen so far. A micro-batch logs this
label for each user it brings news of; a later-arriving row with an earlier label logs the user
again. A user counts as a new visitor at the earliest logged label. The running sum over the
labels of a day that hold rows is the visitor count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import read_stream

FIRSTS = "day date, user_id long, time_str string"
LABELS = "day date, time_str string"


def _labelled(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("ts").isNotNull()).select(
        F.to_date("ts").alias("day"),
        F.concat(F.substring(F.date_format("ts", "HH:mm"), 1, 4), F.lit("0")).alias("time_str"),
        "user_id",
    )


def first_labels(stream: DataFrame) -> DataFrame:
    """The earliest label of each (day, user), kept in state as rows arrive."""
    return _labelled(stream).groupBy("day", "user_id").agg(F.min("time_str").alias("time_str"))


def visitors_from_firsts(firsts: DataFrame, labels: DataFrame) -> DataFrame:
    """Visitor counts per (day, label) from logged first labels of users and the labels with rows."""
    new = firsts.groupBy("day", "user_id").agg(F.min("time_str").alias("time_str")).groupBy("day", "time_str").agg(F.count("*").alias("n"))
    per_label = labels.distinct().join(new, ["day", "time_str"], "left")
    w = Window.partitionBy("day").orderBy("time_str").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_label.select("day", "time_str", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("uv"))


def cumulative_visitors_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily visitor counts maintained by a checkpointed stream over the click table."""
    root = work_dir(spark, "visitors")
    clicks = read_stream(spark, base, "behavior_log", max_files_per_trigger)
    labels = _labelled(clicks).select("day", "time_str").dropDuplicates()

    first_log, label_log = BatchLog(f"{root}/firsts"), BatchLog(f"{root}/labels")
    q1 = first_labels(clicks).writeStream.outputMode("update").foreachBatch(first_log).option(
        "checkpointLocation", f"{root}/cp-firsts").trigger(availableNow=True).start()
    q2 = labels.writeStream.outputMode("append").foreachBatch(label_log).option(
        "checkpointLocation", f"{root}/cp-labels").trigger(availableNow=True).start()
    q1.awaitTermination()
    q2.awaitTermination()
    return visitors_from_firsts(first_log.all(spark, FIRSTS), label_log.all(spark, LABELS))
