"""Tables stored as folders, messages out of order, bad messages and slow remote calls. All
messages and keys are made up for the tests."""

import os
import struct
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from eventide.operators.running import assign_chunks
from eventide.plans import clickstream, documents
from eventide.streaming.counts import behavior_counts_streamed
from eventide.streaming.documents import search_docs_upsert_streamed
from tests.compare import part_file, spark_rows


def test_streams_read_folders_and_keep_late_messages(spark, sf001):
    source = tempfile.mkdtemp(prefix="parts-")
    os.symlink(os.path.join(sf001, "category_dim.parquet"), os.path.join(source, "category_dim.parquet"))
    table = pq.read_table(os.path.join(sf001, "behavior_log.parquet")).sort_by("proc_ts")
    step = (table.num_rows + 3) // 4
    for i in range(4):  # the newest messages come first
        path = part_file(source, "behavior_log", f"{i}")
        pq.write_table(table.slice((3 - i) * step, step), path)
        os.utime(path, (1_700_000_000 + 60 * i,) * 2)
    counts = behavior_counts_streamed(spark, source, max_files_per_trigger=1)
    assert spark_rows(counts) == spark_rows(clickstream.behavior_counts(spark, sf001))
    docs = search_docs_upsert_streamed(spark, source, max_files_per_trigger=1)
    assert spark_rows(docs) == spark_rows(documents.search_docs_upsert(spark, sf001))


def test_hot_keys_are_found_alike_in_any_row_order(spark):
    rows = spark.range(60_000).select((F.col("id") % 7 == 0).cast("int").alias("k"), F.col("id").alias("t"))
    chunks = [
        assign_chunks(df, ["k"], F.col("t"), target_rows=20_000)[0].groupBy("k", "__chunk").count()
        for df in (rows, rows.repartition(5, "t").orderBy(F.desc("t")))
    ]
    assert spark_rows(chunks[0]) == spark_rows(chunks[1])
