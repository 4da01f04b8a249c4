"""The streaming word count: per word, a count kept across micro-batches, emitted for every
occurrence. Within a batch a word's occurrences are numbered in log order (time, line, position),
continuing from the count of the batches before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.running import DEFAULT_TARGET_ROWS
from eventide.plans.logs import numbered, words
from eventide.session import work_dir
from eventide.sinks.batches import BatchLog
from eventide.sources.tables import read_stream

OUTPUT = "word string, log_ts long, running_cnt long"
TOTALS = "word string, n long"


class RunningWordCounts:
    """Numbers the words of each micro-batch of log lines and logs them under ``root``.

    The counts that a batch continues from are the logged totals of the batches before it, so a
    replayed batch gives the same rows. The totals are logged first: a batch with rows has both.
    """

    def __init__(self, root: str, target_rows: int = DEFAULT_TARGET_ROWS):
        self.totals, self.out = (BatchLog(f"{root.rstrip('/')}/{name}") for name in ("totals", "out"))
        self.target_rows = target_rows

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        found = words(lines)
        self.totals(found.groupBy("word").agg(F.count("*").alias("n")), batch_id)
        before = self.totals.all(lines.sparkSession, TOTALS, before=batch_id).groupBy("word").agg(F.sum("n").alias("n"))
        count = (F.col("running_cnt") + F.coalesce("n", F.lit(0))).alias("running_cnt")
        self.out(numbered(found, self.target_rows).join(before, "word", "left").select("word", "log_ts", count), batch_id)


def word_count_running_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The running word count computed by a checkpointed stream over the log table."""
    root = work_dir(spark, "words")
    counts = RunningWordCounts(root)
    query = (
        read_stream(spark, base, "server_logs", max_files_per_trigger)
        .writeStream.foreachBatch(counts)
        .option("checkpointLocation", f"{root}/cp").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return counts.out.all(spark, OUTPUT)
