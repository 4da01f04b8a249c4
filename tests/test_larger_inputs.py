"""Jobs whose batches and tasks stay bounded as their tables grow."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from eventide.plans import catalog, clickstream
from eventide.sources.tables import read_stream
from eventide.streaming import visitors
from eventide.streaming.words import RunningWordCounts


def in_small_files(source: str, target: str, table: str, files: int) -> str:
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    os.makedirs(os.path.join(target, f"{table}.parquet"))
    step = -(-rows.num_rows // files)
    for i in range(files):
        pq.write_table(rows.slice(i * step, step), os.path.join(target, f"{table}.parquet", f"part-{i:02d}.parquet"))
    return target


def test_progress_takes_small_files_together(spark, sf001, tmp_path):
    source = in_small_files(sf001, str(tmp_path), "behavior_log", 12)
    rows = catalog.stream_progress_metrics(spark, source).collect()
    total = pq.read_table(os.path.join(sf001, "behavior_log.parquet")).num_rows
    assert sum(r.num_input_rows for r in rows) == total and len([r for r in rows if r.num_input_rows]) == 1


def test_visitor_state_needs_no_python_call_per_user(spark, sf001):
    plan = visitors.first_labels(read_stream(spark, sf001, "behavior_log"))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
    assert visitors.cumulative_visitors_streamed(spark, sf001).count() > 0


def test_frequent_word_is_counted_in_stretches(spark, tmp_path):
    """A replayed batch adds nothing, and a word of many stretches keeps one count across batches."""
    lines = "log_timestamp bigint, ip string, message string"
    counts = RunningWordCounts(str(tmp_path / "counts"), target_rows=50)
    for batch, start in ((0, 0), (1, 1000), (1, 1000)):
        counts(spark.createDataFrame([(start + i, "a", "up up down") for i in range(300)], lines), batch)
    rows = counts.out.all(spark, "word string, log_ts long, running_cnt long").collect()
    ups = sorted((r.running_cnt, r.log_ts) for r in rows if r.word == "up")
    assert ups == [(i + 1, i // 2 if i < 600 else 1000 + (i - 600) // 2) for i in range(1200)]
    assert sorted(r.running_cnt for r in rows if r.word == "down") == list(range(1, 601))


def test_sliding_windows_copy_no_views(spark, sf001):
    plan = clickstream.sliding_item_views(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
