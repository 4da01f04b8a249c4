"""Checkpointed stream jobs over files of raw topic messages.

Each job reads the topic table as a file stream, so a restart resumes from the checkpoint:
files already processed are not read again and a batch interrupted mid-way is replayed
with the same input. Sinks are written so that a replay adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.topics import AVRO_TOPIC, DECODED_COLUMNS, JSON_TOPIC, decode_json_messages, decode_registry_frames
from eventide.sinks import fs
from eventide.sinks.batches import BatchLog
from eventide.sinks.landing import PartitionCommitter, create_table
from eventide.session import work_dir
from eventide.sources.tables import read_stream, read_table

LANDED_DDL = "kafka_partition INT, kafka_offset BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts TIMESTAMP"
LANDED_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "item_id", "category_id", "behavior", "day", "hour"]


def valid_clicks(stream: DataFrame) -> DataFrame:
    """Valid JSON click messages of a raw topic stream, typed."""
    msgs = stream.where(F.col("topic") == F.lit(JSON_TOPIC))
    return decode_json_messages(msgs).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def start_hourly_landing(
    clicks: DataFrame, table: str, location: str, checkpoint: str, merge: bool = False,
    delay_seconds: int = 0, available_now: bool = True, interval: str = "60 seconds",
) -> StreamingQuery:
    """Land a typed click stream into ``table`` partitioned by day and hour, committing
    partitions as the watermark passes them (merged into one file when ``merge``)."""
    create_table(clicks.sparkSession, table, location, LANDED_DDL)
    writer = clicks.writeStream.foreachBatch(PartitionCommitter(table, location, "ts", delay_seconds, merge)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _landed(spark: SparkSession, base: str, merge: bool, max_files_per_trigger: int | None = None) -> DataFrame:
    root = work_dir(spark, "landing")
    table = "behavior_hourly_" + root.rsplit("-", 1)[1]
    stream = valid_clicks(read_stream(spark, base, "topic_messages", max_files_per_trigger))
    query = start_hourly_landing(stream, table, f"{root}/table", f"{root}/checkpoint", merge=merge)
    query.awaitTermination()
    return spark.table(table).select(*LANDED_COLUMNS)


def behavior_to_hourly_partitions(spark: SparkSession, base: str) -> DataFrame:
    """JSON click messages landed into a table partitioned by day and hour strings; each
    partition is registered in the catalog and gets a success marker when complete. The
    result is the table read back."""
    return _landed(spark, base, merge=False)


def compact_committed_partitions(spark: SparkSession, base: str) -> DataFrame:
    """The same landing, with each committed partition's files merged into one Snappy
    Parquet file before its success marker is written."""
    return _landed(spark, base, merge=True)


class BucketedText:
    """``foreachBatch`` step writing ``(bucket, line)`` rows as text files in one folder per
    bucket, named exactly by the bucket. Each batch is staged, then its files move to names
    made of the batch id; a replayed batch finds them in place and adds nothing. Lines are
    sorted inside a batch, so a file split by ``max_records_per_file`` is the same on replay.
    """

    def __init__(self, location: str, max_records_per_file: int | None = None):
        self.location = location.rstrip("/")
        self.max_records = max_records_per_file

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{self.location}/_staging/{batch_id}-{uuid.uuid4().hex}"
        writer = (
            batch.repartition("bucket").sortWithinPartitions("bucket", "kafka_partition", "kafka_offset")
            .select("bucket", "value").write.partitionBy("bucket")
        )
        if self.max_records:
            writer = writer.option("maxRecordsPerFile", str(self.max_records))
        writer.text(stage)
        for folder in fs.list_dirs(spark, stage):
            bucket = folder.rsplit("bucket=", 1)[1]
            for i, (path, _) in enumerate(fs.list_files(spark, folder)):
                fs.rename(spark, path, f"{self.location}/{bucket}/part-{batch_id:010d}-{i:05d}.txt")


def start_text_archive(lines: DataFrame, location: str, checkpoint: str, available_now: bool = True,
                       interval: str = "60 seconds", max_records_per_file: int | None = None) -> StreamingQuery:
    """Archive a stream of ``(bucket, value, kafka_partition, kafka_offset)`` rows as text
    files in hourly bucket folders. Files roll with every micro-batch (at least every
    ``interval`` on a live stream) and after ``max_records_per_file`` lines."""
    writer = lines.writeStream.foreachBatch(BucketedText(location, max_records_per_file)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def archive_lines(stream: DataFrame, topic: str) -> DataFrame:
    """Raw messages of ``topic`` as text lines with their hourly bucket of broker time."""
    msgs = stream.where((F.col("topic") == F.lit(topic)) & F.col("msg_value").isNotNull())
    return msgs.select(
        F.date_format("kafka_ts", "yyyy-MM-dd--HH").alias("bucket"), F.col("msg_value").cast("string").alias("value"),
        "kafka_partition", "kafka_offset",
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Archived lines with the bucket folder they are in."""
    files = spark.read.text(f"{location.rstrip('/')}/[0-9]*/part-*.txt")
    bucket = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/part-[^/]+$", 1)
    return files.select(bucket.alias("bucket"), F.col("value").alias("line"))


def archive_topic_files(spark: SparkSession, base: str, topic: str = "device_logs") -> DataFrame:
    """Raw messages of a topic copied to text files in hourly folders; the archived lines
    read back with their folder."""
    root = work_dir(spark, "archive")
    query = start_text_archive(archive_lines(read_stream(spark, base, "topic_messages"), topic), f"{root}/files", f"{root}/checkpoint")
    query.awaitTermination()
    return read_archive(spark, f"{root}/files")


CLICKS_DDL = "topic string, " + LANDED_DDL
QUARANTINE_DDL = "topic string, kafka_partition int, kafka_offset bigint, reason string, msg_value binary"


class ClickTopics:
    """``foreachBatch`` step landing the JSON and the Avro click topic together: valid messages
    in a typed table, all others with their raw value and the reason in a quarantine table.
    Both are batch logs, so a replayed batch adds nothing. The schema registry in the folder
    ``base`` is read again for every batch, so new writer schemas are known at once."""

    def __init__(self, root: str, base: str):
        self.base = base
        self.clicks = BatchLog(f"{root}/clicks")
        self.quarantine = BatchLog(f"{root}/quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        registry = read_table(batch.sparkSession, self.base, "schema_registry")
        columns = ["topic", *DECODED_COLUMNS, "reason", "msg_value"]
        json = decode_json_messages(batch.where(F.col("topic") == JSON_TOPIC)).select(columns)
        avro = decode_registry_frames(batch.where(F.col("topic") == AVRO_TOPIC), registry)
        decoded = json.union(avro.withColumn("topic", F.lit(AVRO_TOPIC)).select(columns)).persist()
        try:
            self.clicks(decoded.where("reason is null").drop("reason", "msg_value"), batch_id)
            self.quarantine(decoded.where("reason is not null").select("topic", "kafka_partition", "kafka_offset", "reason", "msg_value"), batch_id)
        finally:
            decoded.unpersist()

    def balance(self, spark: SparkSession) -> DataFrame:
        """Landed and rejected messages per topic partition, and the offsets that are missing."""
        ids = ["topic", "kafka_partition", "kafka_offset"]
        landed = self.clicks.all(spark, CLICKS_DDL).select(*ids, F.lit(1).alias("ok"))
        rejected = self.quarantine.all(spark, QUARANTINE_DDL).select(*ids, F.lit(0).alias("ok"))
        counts = landed.union(rejected).groupBy("topic", "kafka_partition").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("ok").alias("valid"), F.sum(1 - F.col("ok")).alias("rejected"),
            F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        )
        return counts.withColumn("missing_offsets", F.expr("last_offset - first_offset + 1 - messages"))


def start_click_topics(messages: DataFrame, step: ClickTopics, checkpoint: str, available_now: bool = True,
                       interval: str = "60 seconds") -> StreamingQuery:
    """Land a raw topic stream with ``step``; a restart goes on from ``checkpoint``."""
    writer = messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def click_topics_ingest(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both click topics landed in one run; the balance per topic partition shows any loss."""
    root = work_dir(spark, "click-topics")
    step = ClickTopics(root, base)
    start_click_topics(read_stream(spark, base, "topic_messages", max_files_per_trigger), step, f"{root}/checkpoint").awaitTermination()
    return step.balance(spark)
