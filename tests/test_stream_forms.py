"""Stream forms give the table forms' rows when the whole input arrives in one batch, and
the asynchronous lookup gives its fallback only on timeouts."""

import tempfile
import time

from pyspark.sql import functions as F
from eventide.plans import joins, orders
from eventide.sources.tables import read_stream
from tests.compare import part_file
from eventide.streaming.windows import buy_order_interval_join_stream, view_buy_window_join_stream


def _run(df, spark):
    name = "s" + str(int(time.time() * 1000))
    root = tempfile.mkdtemp(prefix="stream-")
    q = df.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/cp").trigger(
        availableNow=True).start()
    q.awaitTermination()
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect()), name


def test_window_join_stream_equals_table(spark, sf001):
    got, _ = _run(view_buy_window_join_stream(read_stream(spark, sf001, "behavior_log")), spark)
    want = sorted(tuple(r) for r in joins.view_buy_window_join(spark, sf001).collect())
    assert got == want


def test_interval_join_stream_equals_table(spark, sf001):
    stream = buy_order_interval_join_stream(read_stream(spark, sf001, "behavior_log"), read_stream(spark, sf001, "order_events"))
    got, _ = _run(stream, spark)
    want = sorted(tuple(r) for r in orders.buy_order_interval_join(spark, sf001).collect())
    assert got == want


def test_visitors_stream_with_late_rows_equals_table(spark, sf001):
    import os

    import pyarrow.parquet as pq

    from eventide.plans.clickstream import cumulative_visitors
    from eventide.streaming.visitors import cumulative_visitors_streamed

    source = tempfile.mkdtemp(prefix="visits-")
    table = pq.read_table(os.path.join(sf001, "behavior_log.parquet"))
    # later files first: many users are first seen at a later label, then moved earlier
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), part_file(source, "behavior_log", f"{3 - i:02d}"))
    got = sorted(tuple(r) for r in cumulative_visitors_streamed(spark, source, max_files_per_trigger=1).collect())
    want = sorted(tuple(r) for r in cumulative_visitors(spark, sf001).collect())
    assert got == want


def test_streamed_word_counts_continue_across_batches(spark, sf001):
    import os

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from eventide.plans.logs import word_count_running
    from eventide.streaming.words import word_count_running_streamed

    source = tempfile.mkdtemp(prefix="logs-")
    table = pq.read_table(os.path.join(sf001, "server_logs.parquet"))
    secs = pc.if_else(pc.greater(table["log_timestamp"], 100_000_000_000), pc.divide(table["log_timestamp"], 1000), table["log_timestamp"])
    order = pc.sort_indices(pa.table({"t": secs}), sort_keys=[("t", "ascending")], null_placement="at_end")
    ordered = table.take(order)
    step = (ordered.num_rows + 2) // 3
    for i in range(3):
        path = part_file(source, "server_logs", f"{i:02d}")
        pq.write_table(ordered.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    got = sorted(tuple(r) for r in word_count_running_streamed(spark, source, max_files_per_trigger=1).collect())
    want = sorted(tuple(r) for r in word_count_running(spark, sf001).collect())
    # ties in log time at a file boundary may be numbered either way; the rows do not change
    assert got == want


def test_streamed_rolling_max_equals_table(spark, sf001):
    import os

    import pyarrow.parquet as pq

    from eventide.plans.orders import rolling_max_order_price
    from eventide.streaming.running import keyed_running

    source = tempfile.mkdtemp(prefix="orders-")
    table = pq.read_table(os.path.join(sf001, "order_events.parquet")).sort_by([("order_time", "ascending")])
    step = (table.num_rows + 2) // 3
    for i in range(3):
        path = part_file(source, "order_events", f"{i:02d}")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    from pyspark.sql import functions as F

    stream = read_stream(spark, source, "order_events", 1).where(F.col("order_time").isNotNull())
    out = keyed_running(stream, ["user_id"], ["order_time", "order_uid"], "price", "max", "running_max", ["order_uid"])
    root = tempfile.mkdtemp(prefix="rmax-")
    out.writeStream.format("parquet").option("path", f"{root}/o").option("checkpointLocation", f"{root}/c").trigger(
        availableNow=True).start().awaitTermination()
    got = {r.order_uid: r.running_max for r in spark.read.parquet(f"{root}/o").collect()}
    want = {r.order_uid: float(r.running_max) for r in rolling_max_order_price(spark, sf001).collect()}
    assert got == want


def test_streamed_documents_hold_counts_so_far(spark, sf001):
    import os

    import pyarrow.parquet as pq

    from eventide.plans.documents import search_docs_upsert
    from eventide.streaming.documents import search_docs_upsert_streamed

    source = tempfile.mkdtemp(prefix="docs-")
    table = pq.read_table(os.path.join(sf001, "behavior_log.parquet"))
    pq.write_table(pq.read_table(os.path.join(sf001, "category_dim.parquet")), os.path.join(source, "category_dim.parquet"))
    step = (table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(table.slice(i * step, step), part_file(source, "behavior_log", f"{i:02d}"))
    got = sorted(tuple(r) for r in search_docs_upsert_streamed(spark, source, max_files_per_trigger=1).collect())
    want = sorted(tuple(r) for r in search_docs_upsert(spark, sf001).collect())
    assert got == want


def test_timer_flush_stream_equals_table_up_to_the_watermark(spark, sf001):
    from eventide.plans.state import buffer_timer_flush
    from eventide.streaming.timers import buffer_timer_flush_stream

    stream = buffer_timer_flush_stream(read_stream(spark, sf001, "behavior_log"))
    got, _ = _run(stream, spark)
    table = buffer_timer_flush(spark, sf001)
    final = table.agg(F.max("timer_ts")).first()[0]
    last_ts = spark.read.parquet(f"{sf001}/behavior_log.parquet").agg(F.max("ts")).first()[0]
    want = sorted(tuple(r) for r in table.where(F.col("timer_ts") <= F.lit(last_ts)).collect())
    assert final is not None and got
    assert [(u, t.replace(tzinfo=None) if t.tzinfo else t, n) for u, t, n in got] == [
        (u, t.replace(tzinfo=None) if t.tzinfo else t, n) for u, t, n in want]


def test_rule_timers_stream_equals_table(spark, sf001):
    from eventide.plans.joins import rules_keyed_timeout
    from eventide.streaming.rules import rules_keyed_timeout_stream

    stream = rules_keyed_timeout_stream(
        read_stream(spark, sf001, "behavior_log").dropDuplicates(["kafka_partition", "kafka_offset"]),
        read_stream(spark, sf001, "rule_updates"),
    )
    root = tempfile.mkdtemp(prefix="rules-")
    q = stream.writeStream.format("parquet").option("path", f"{root}/o").option("checkpointLocation", f"{root}/c").trigger(
        availableNow=True).start()
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/o").collect())
    last = spark.read.parquet(f"{sf001}/behavior_log.parquet").agg(F.max("proc_ts")).first()[0]
    table = rules_keyed_timeout(spark, sf001)
    want = sorted(tuple(r) for r in table.where((F.col("kind") == "match") | (F.col("at") <= F.lit(last))).collect())
    assert got and got == want
