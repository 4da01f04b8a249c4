"""Stream jobs: restarts neither lose nor repeat messages, partitions are committed with a
marker, merged partitions hold one file, and the archive is exactly once."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from eventide.sources.tables import read_stream
from tests.compare import part_file
from eventide.streaming.ingest import (
    archive_lines,
    read_archive,
    start_hourly_landing,
    start_text_archive,
    valid_clicks,
)


def _split_topic(src_base, pieces):
    """Copy the topic table into several files so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(os.path.join(src_base, "topic_messages.parquet"))
    step = (table.num_rows + pieces - 1) // pieces
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), part_file(folder, "topic_messages", f"{i:02d}"))
    return folder


def _land(spark, source, table, root, merge, max_files):
    stream = valid_clicks(read_stream(spark, source, "topic_messages", max_files))
    q = start_hourly_landing(stream, table, f"{root}/table", f"{root}/checkpoint", merge=merge)
    q.awaitTermination()
    return q


def test_archive_is_exactly_once_across_restarts(spark, sf001):
    source = _split_topic(sf001, 3)
    root = tempfile.mkdtemp(prefix="archive-")
    for _ in range(2):
        stream = archive_lines(read_stream(spark, source, "topic_messages", 1), "device_logs")
        start_text_archive(stream, f"{root}/files", f"{root}/checkpoint").awaitTermination()
    got = sorted((r.bucket, r.line) for r in read_archive(spark, f"{root}/files").collect())
    rows = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).to_pylist()
    want = sorted(
        (r["kafka_ts"].strftime("%Y-%m-%d--%H"), r["msg_value"].decode("utf-8"))
        for r in rows if r["topic"] == "device_logs" and r["msg_value"] is not None
    )
    assert got == want


def test_side_output_partitions_the_purchases(spark, sf001):
    from eventide.streaming.late import SideOutput, late_clicks_side_table_streamed, start_side_output

    source = tempfile.mkdtemp(prefix="late-")
    table = pq.read_table(os.path.join(sf001, "behavior_log.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        # newest slice first, so later batches carry rows behind the watermark
        pq.write_table(table.slice((3 - i) * step, step), part_file(source, "behavior_log", f"{i:02d}"))
    root = tempfile.mkdtemp(prefix="side-")
    job = SideOutput(f"{root}/out")
    for _ in range(2):
        start_side_output(read_stream(spark, source, "behavior_log", 1), job, f"{root}/cp").awaitTermination()
    late = job.late_rows(spark)
    assert late.count() > 0
    late_buys = late.where(F.col("behavior") == "buy").count()
    counted = sum(r.buy_cnt for r in job.hourly_counts(spark).collect())
    rows = {(r["kafka_partition"], r["kafka_offset"]): r for r in table.to_pylist()}
    buys = sum(1 for r in rows.values() if r["behavior"] == "buy" and r["ts"] is not None)
    assert late_buys + counted == buys

    hours = late_clicks_side_table_streamed(spark, source, 1).collect()
    assert sum(r.buy_cnt for r in hours) == counted
    assert sum(r.late_cnt for r in hours) == late.count()


def test_archive_rolls_files_by_row_count(spark, sf001):
    root = tempfile.mkdtemp(prefix="roll-")
    stream = archive_lines(read_stream(spark, sf001, "topic_messages"), "device_logs")
    start_text_archive(stream, f"{root}/files", f"{root}/cp", max_records_per_file=2).awaitTermination()
    counts = spark.read.text(f"{root}/files/[0-9]*/part-*.txt").groupBy(F.col("_metadata.file_path")).count().collect()
    assert counts and max(r["count"] for r in counts) <= 2


def _click_file(folder, name, rows, mtime):
    """A topic file of JSON click messages (made up for the test)."""
    import datetime as dt
    import json

    import pyarrow as pa

    recs = []
    for part, off, user, ts in rows:
        body = json.dumps({"user_id": str(user), "item_id": "7", "behavior": "pv", "ts": ts}).encode()
        recs.append({"topic": "user_behavior", "kafka_partition": part, "kafka_offset": off, "msg_key": str(user).encode(),
                     "msg_value": body, "kafka_ts": dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)})
    schema = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("msg_key", pa.binary()), ("msg_value", pa.binary()), ("kafka_ts", pa.timestamp("us", tz="UTC"))])
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(recs, schema=schema), path)
    os.utime(path, (mtime, mtime))
