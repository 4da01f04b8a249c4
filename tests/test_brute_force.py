"""Jobs without reference SQL, checked against event-by-event Python replays of the click
log (small scale) or against properties their outputs must have."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream, documents, lateness, metrics, panes, partitioning

HOUR = dt.timedelta(hours=1)


def _messages(base):
    rows = pq.read_table(os.path.join(base, "behavior_log.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["kafka_partition"], r["kafka_offset"])] = r
    return list(seen.values())


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_late_allowed_panes_replay(spark, base):
    msgs = sorted((m for m in _messages(base) if m["ts"] is not None),
                  key=lambda m: (m["proc_ts"], m["kafka_partition"], m["kafka_offset"]))
    delay, lateness_ = dt.timedelta(seconds=5), dt.timedelta(minutes=10)
    count, panes_, fired, out = defaultdict(int), defaultdict(int), set(), []
    max_ts = None

    def fire(watermark):
        for ws in sorted(count):
            if ws not in fired and ws + HOUR <= watermark:
                fired.add(ws)
                panes_[ws] += 1
                out.append((ws, panes_[ws], count[ws]))

    for m in msgs:
        wm = max_ts - delay if max_ts is not None else None
        if wm is not None:
            fire(wm)
        if m["behavior"] == "buy":
            ws = _hour(m["ts"])
            if wm is None or ws + HOUR > wm:
                count[ws] += 1
            elif wm < ws + HOUR + lateness_:
                count[ws] += 1
                fired.add(ws)
                panes_[ws] += 1
                out.append((ws, panes_[ws], count[ws]))
        max_ts = m["ts"] if max_ts is None else max(max_ts, m["ts"])
    fire(max_ts - delay)
    want = sorted((_naive(a), b, c) for a, b, c in out)
    got = sorted((_naive(r.window_start), r.pane_no, r.buy_cnt) for r in lateness.late_allowed_panes(spark, base).collect())
    assert got == want


def test_trim_by_predicates_replay(spark, base):
    msgs = sorted((m for m in _messages(base) if m["ts"] is not None),
                  key=lambda m: (m["ts"], m["kafka_partition"], m["kafka_offset"]))
    contents, pane_no, out = defaultdict(list), defaultdict(int), []
    for m in msgs:
        key = (m["user_id"], _hour(m["ts"]))
        if m["behavior"] not in ("buy", "pv", "cart", "fav"):
            continue
        contents[key].append(m)
        if m["behavior"] == "buy":
            pane_no[key] += 1
            out.append((key[0], _naive(key[1]), pane_no[key], len(contents[key])))
            contents[key] = [x for x in contents[key] if x["behavior"] != "cart"]
    got = sorted((r.user_id, _naive(r.window_start), r.pane_no, r.events) for r in panes.trim_by_predicates(spark, base).collect())
    assert got == sorted(out)


def test_user_hour_item_lists_replay(spark, base):
    groups = defaultdict(list)
    for m in _messages(base):
        if m["ts"] is not None:
            groups[(m["user_id"], _naive(_hour(m["ts"])))].append(m)
    want = {}
    for key, ms in groups.items():
        ms.sort(key=lambda m: (m["ts"], m["kafka_partition"], m["kafka_offset"]))
        want[key] = ([m["item_id"] for m in ms], [m["behavior"] for m in ms])
    got = {(r.user_id, _naive(r.window_start)): (list(r.items), list(r.behaviors))
           for r in clickstream.user_hour_item_lists(spark, base).collect()}
    assert got == want


def test_search_documents_parse(spark, base):
    msgs = {f"{m['kafka_partition']}-{m['kafka_offset']}": m for m in _messages(base)}
    docs = {r.doc_id: json.loads(r.doc) for r in documents.search_docs_append(spark, base).collect()}
    assert docs.keys() == msgs.keys()
    for doc_id, doc in docs.items():
        m = msgs[doc_id]
        assert doc["user_id"] == m["user_id"] and doc["item_id"] == m["item_id"]
        assert doc["category_id"] == m["category_id"] and doc["behavior"] == m["behavior"]
        if m["ts"] is None:
            assert doc["ts"] is None
        else:
            assert doc["ts"] == _naive(m["ts"]).isoformat(timespec="milliseconds") + "Z"


def test_queue_messages_are_label_maps(spark, base):
    rows = pq.read_table(os.path.join(base, "metric_samples.parquet")).to_pylist()
    got = {r.seq: r.message for r in metrics.queue_json_publish(spark, base).collect()}
    assert len(got) == len(rows)
    for r in rows:
        want = None if r["labels"] is None else dict(r["labels"])
        assert json.loads(got[r["seq"]]) == want


def test_task_placement(spark, base):
    n_rows = pq.read_table(os.path.join(base, "behavior_log.parquet")).num_rows
    by_user = partitioning.partition_by_user(spark, base).collect()
    assert len(by_user) == n_rows
    tasks = defaultdict(set)
    for r in by_user:
        tasks[r.user_id].add(r.task)
    assert all(len(t) == 1 for t in tasks.values())
    custom = partitioning.partition_custom_target(spark, base).withColumn("p", F.spark_partition_id()).collect()
    assert all(r.task == r.user_id % 8 == r.p for r in custom)
    first = sorted(tuple(r) for r in partitioning.random_spread(spark, base).collect())
    again = sorted(tuple(r) for r in partitioning.random_spread(spark, base).collect())
    assert first == again and len(first) == n_rows
    balanced = partitioning.rebalance_rows(spark, base).groupBy("task").count().collect()
    sizes = [r["count"] for r in balanced]
    assert sum(sizes) == n_rows and max(sizes) - min(sizes) <= 64
    assert partitioning.rescale_rows(spark, base).select("task").distinct().count() <= 2
    copies = partitioning.broadcast_copies(spark, base).withColumn("p", F.spark_partition_id()).collect()
    assert all(r.task == r.p for r in copies)
