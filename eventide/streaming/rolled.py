"""An archive of raw topic messages in files that close at a set size.

Each topic partition's messages lie one after another, in offset order, and are cut into files by
the bytes before them. So the cuts don't depend on how the messages came in, and a busy partition is
written by as many tasks as it has files. A manifest lists every file with its offsets, which tells a
replay where to start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.session import work_dir
from eventide.sinks import fs
from eventide.sources.tables import SCHEMAS, read_stream

PARTITION = ["topic", "kafka_partition"]
MESSAGE = [*PARTITION, "kafka_offset"]
FILE = [*PARTITION, "file_no"]
MANIFEST = ["first_offset", "last_offset", "messages", "bytes"]
MANIFEST_DDL = (
    "topic string, kafka_partition int, file_no bigint, first_offset bigint, last_offset bigint, "
    "messages bigint, bytes bigint, folder string"
)
LIMIT = 400 * 1024 * 1024


class SizeRolledFiles:
    """``foreachBatch`` step that adds raw messages to the archive under ``root``.

    A batch goes on with the last file of each of its partitions: that file's messages are written
    again together with the new ones. Messages that come behind later offsets reopen the files from
    their place on; one that is already there changes nothing. Every batch writes a new folder, then
    a new manifest, and last an entry named by the batch id, so a stopped batch leaves nothing that a
    reader sees and a replayed one finds its entry.
    """

    def __init__(self, root: str, limit: int = LIMIT, target_rows: int = DEFAULT_TARGET_ROWS):
        self.root, self.limit, self.target_rows = root.rstrip("/"), limit, target_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if fs.exists(spark, f"{self.root}/batches/{batch_id:020d}"):
            return
        files = self.manifest(spark)
        first = batch.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("first_new"))
        goes_on = F.max(F.when(F.col("first_offset") <= F.col("first_new"), F.col("file_no")))
        resume = files.join(first, PARTITION).groupBy(*PARTITION).agg(F.coalesce(goes_on, F.lit(0)).alias("resume_no"))
        files = files.join(resume, PARTITION, "left")
        reopened = files.where("file_no >= resume_no").drop("resume_no")
        kept = files.where("resume_no is null or file_no < resume_no").drop("resume_no")

        rows = batch.select(*MESSAGE, "msg_key", "msg_value", "kafka_ts").union(self._stored(spark, reopened))
        sizes = rows.select(*MESSAGE, F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long").alias("size")).distinct()
        before = Run("before", "sum", F.col("size"), inclusive=False)
        sizes = running(sizes, PARTITION, [F.col("kafka_offset")], F.col("kafka_offset"), [before], self.target_rows)
        start = kept.groupBy(*PARTITION).agg(F.sum("bytes").alias("start"))
        number = F.expr(f"(coalesce(start, 0) + coalesce(before, 0)) div {self.limit}")
        placed = sizes.join(start, PARTITION, "left").select(*MESSAGE, "size", number.alias("file_no")).persist()
        folder = f"{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        try:
            (
                rows.dropDuplicates(MESSAGE).join(placed.drop("size"), MESSAGE)
                .repartition(*FILE).sortWithinPartitions(*FILE, "kafka_offset")
                .write.partitionBy(*FILE).parquet(f"{self.root}/files/folder={folder}")
            )
            written = placed.groupBy(*FILE).agg(
                F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                F.count(F.lit(1)).alias("messages"), F.sum("size").alias("bytes"),
            )
            kept.unionByName(written.withColumn("folder", F.lit(folder))).write.parquet(f"{self.root}/manifests/{folder}")
        finally:
            placed.unpersist()
        fs.add_entry(spark, f"{self.root}/batches", batch_id, folder)

    def _stored(self, spark: SparkSession, files: DataFrame) -> DataFrame:
        """The messages of some files of a manifest."""
        folders = [f"{self.root}/files/folder={r.folder}" for r in files.select("folder").distinct().collect()]
        schema = f"{SCHEMAS['topic_messages']}, file_no bigint, folder string"
        if folders:
            stored = spark.read.schema(schema).option("basePath", f"{self.root}/files").parquet(*folders)
        else:
            stored = spark.createDataFrame([], schema)
        found = stored.join(files.select("folder", *FILE), ["folder", *FILE], "left_semi")
        return found.select(*MESSAGE, "msg_key", "msg_value", "kafka_ts")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row per file with its offsets, size and folder."""
        latest = fs.latest_entry(spark, f"{self.root}/batches")
        if latest is None:
            return spark.createDataFrame([], MANIFEST_DDL)
        return spark.read.schema(MANIFEST_DDL).parquet(f"{self.root}/manifests/{latest[1]}")

    def messages(self, spark: SparkSession, since: DataFrame | None = None) -> DataFrame:
        """All archived messages, or with ``since`` (topic, kafka_partition, kafka_offset) those of
        the named partitions from that offset on. Only the files that hold them are read."""
        files = self.manifest(spark)
        if since is None:
            return self._stored(spark, files)
        since = since.withColumnRenamed("kafka_offset", "since")
        needed = files.join(since, PARTITION).where("last_offset >= since")
        return self._stored(spark, needed).join(since, PARTITION).where("kafka_offset >= since").drop("since")


def start_rolled_archive(messages: DataFrame, step: SizeRolledFiles, checkpoint: str, available_now: bool = True,
                         interval: str = "60 seconds") -> StreamingQuery:
    """Archive a raw topic stream with ``step``; a restart goes on from ``checkpoint``."""
    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def size_rolled_archive(spark: SparkSession, base: str, limit: int = 65_536, max_files_per_trigger: int | None = None) -> DataFrame:
    """All topics archived in files of ``limit`` bytes; the result is the manifest."""
    root = work_dir(spark, "rolled")
    step = SizeRolledFiles(f"{root}/archive", limit)
    messages = read_stream(spark, base, "topic_messages", max_files_per_trigger)
    start_rolled_archive(messages, step, f"{root}/checkpoint").awaitTermination()
    return step.manifest(spark).select(*FILE, *MANIFEST)


SIZE_ROLLED_ARCHIVE_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, coalesce(octet_length(msg_value), 0) AS size FROM topic_messages),
s AS (SELECT *, coalesce(sum(size) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM m)
SELECT topic, kafka_partition, CAST(before // 65536 AS BIGINT) AS file_no, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, count(*) AS messages, CAST(sum(size) AS BIGINT) AS bytes
FROM s GROUP BY 1, 2, 3
"""
