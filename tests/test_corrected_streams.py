"""Streams whose results must not depend on the order in which files come."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.plans.joins import rules_keyed_timeout
from eventide.plans.lateness import late_clicks_side_output
from eventide.plans.state import buffer_timer_flush
from eventide.sources.tables import read_stream
from eventide.streaming.flushes import Flushes, buffer_timer_flush_streamed
from eventide.streaming.late import late_clicks_side_table_streamed
from eventide.streaming.matches import rules_keyed_timeout_streamed
from tests.compare import part_file, spark_rows


def sliced(source, tables, newest_first):
    """The tables as folders of overlapping slices, with names in the order they are to be read."""
    folder = tempfile.mkdtemp(prefix="slices-")
    for name, parts in tables.items():
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            number = parts - 1 - i if newest_first else i
            path = part_file(folder, name, f"{i:02d}")
            pq.write_table(table.slice(max(0, number * step - 20), step + 20), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize("newest_first", [True, False])
def test_late_purchases(spark, sf001, newest_first):
    late = [r for r in late_clicks_side_output(spark, sf001).collect() if r.behavior == "buy"]
    table = pq.read_table(os.path.join(sf001, "behavior_log.parquet")).to_pylist()
    buys = {(r["kafka_partition"], r["kafka_offset"]) for r in table if r["behavior"] == "buy" and r["ts"]}
    rows = late_clicks_side_table_streamed(spark, sliced(sf001, {"behavior_log": 3}, newest_first), 1).collect()
    expected = {}
    for r in late:
        expected[r.window_start] = expected.get(r.window_start, 0) + 1
    assert late and {r.window_start: r.late_cnt for r in rows if r.late_cnt} == expected
    assert sum(r.buy_cnt + r.late_cnt for r in rows) == len(buys)


@pytest.mark.parametrize("newest_first", [True, False])
def test_timers(spark, sf001, newest_first):
    found = buffer_timer_flush_streamed(spark, sliced(sf001, {"behavior_log": 3}, newest_first), 1)
    assert spark_rows(found) == spark_rows(buffer_timer_flush(spark, sf001))


def test_timers_after_a_restart_and_a_replayed_batch(spark, sf001):
    folder, root = sliced(sf001, {"behavior_log": 2}, True), tempfile.mkdtemp(prefix="flushes-")
    step = Flushes(f"{root}/out")
    for _ in range(2):
        clicks = read_stream(spark, folder, "behavior_log", 1)
        query = clicks.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
        query.start().awaitTermination()
    step(spark.read.parquet(f"{folder}/behavior_log.parquet"), 1)
    assert spark_rows(step.timers(spark)) == spark_rows(buffer_timer_flush(spark, sf001))


@pytest.mark.parametrize("newest_first", [True, False])
def test_rules_and_clicks(spark, sf001, newest_first):
    folder = sliced(sf001, {"behavior_log": 3, "rule_updates": 4}, newest_first)
    assert spark_rows(rules_keyed_timeout_streamed(spark, folder, 1)) == spark_rows(rules_keyed_timeout(spark, sf001))
