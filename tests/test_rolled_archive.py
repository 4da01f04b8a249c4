"""Files that close at a set size: whole content, the same cuts whatever the order and the stops."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.sources.tables import read_stream, read_table
from eventide.streaming.rolled import FILE, MANIFEST, MESSAGE, SIZE_ROLLED_ARCHIVE_SQL, SizeRolledFiles, start_rolled_archive
from tests.compare import data_dir, diff, duck, duck_rows, part_file, spark_rows

COLUMNS = [*MESSAGE, "msg_key", "msg_value", "kafka_ts"]


@pytest.mark.parametrize("scale,order", [("sf0.001", [0, 1, 2]), ("odd", [2, 0, 1])])
def test_stops_and_order_do_not_change_the_files(spark, scale, order):
    base, source, root = data_dir(scale), tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="rolled-")
    table = pq.read_table(os.path.join(base, "topic_messages.parquet"))
    step = -(-table.num_rows // 3)
    job = SizeRolledFiles(f"{root}/archive", 65_536, target_rows=500)
    for n, piece in enumerate(order):  # a new part of the table before every start
        pq.write_table(table.slice(piece * step, step), part_file(source, "topic_messages", f"{n:02d}"))
        start_rolled_archive(read_stream(spark, source, "topic_messages", 1), job, f"{root}/checkpoint").awaitTermination()
    got = spark_rows(job.manifest(spark).select(*FILE, *MANIFEST))
    want = duck_rows(duck(base), SIZE_ROLLED_ARCHIVE_SQL)
    assert got == want and len(want) > 3, diff(got, want)

    messages = read_table(spark, base, "topic_messages").select(COLUMNS).distinct()
    assert spark_rows(job.messages(spark).select(COLUMNS)) == spark_rows(messages)
    assert job.manifest(spark).count() <= sum(name.endswith(".parquet") for _, _, names in os.walk(f"{root}/archive/files") for name in names)

    job(read_table(spark, base, "topic_messages"), 0)  # a replayed batch
    assert spark_rows(job.manifest(spark).select(*FILE, *MANIFEST)) == want

    since = spark.createDataFrame([("device_logs", 0, 20)], "topic string, kafka_partition int, kafka_offset bigint")
    later = messages.where("topic = 'device_logs' and kafka_partition = 0 and kafka_offset >= 20")
    assert spark_rows(job.messages(spark, since).select(COLUMNS)) == spark_rows(later)
