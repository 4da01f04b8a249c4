"""The per-behavior count as a checkpointed stream whose result table is kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import MESSAGE_ID, read_stream


def behavior_counts_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages per behavior value, counted by a stream over the click table.

    Messages are de-duplicated by id without a time limit, so none is lost however late it
    comes; the state holds every id. Each micro-batch logs the complete counts; the latest
    logged batch is the result.
    """
    root = work_dir(spark, "behavior_counts")
    log = BatchLog(f"{root}/result")
    counts = (
        read_stream(spark, base, "behavior_log", max_files_per_trigger)
        .dropDuplicates(MESSAGE_ID)
        .groupBy("behavior")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    query = (
        counts.writeStream.outputMode("complete").foreachBatch(log)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return log.latest(spark, "behavior string, cnt long")
