"""Catalog, generator, progress and report jobs checked against the tables they read."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.plans import catalog, clickstream, metrics


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_multi_insert_targets_hold_their_queries(spark, sf001):
    out = {r.target: r.rows for r in catalog.sql_multi_insert(spark, sf001).collect()}
    hourly = next(t for t in out if t.startswith("hourly_buys_"))
    per_cat = next(t for t in out if t.startswith("category_buys_"))
    landed = next(t for t in out if t.startswith("clicks_by_hour_"))
    assert _rows(spark.table(hourly)) == _rows(clickstream.buys_per_hour(spark, sf001))
    assert _rows(spark.table(per_cat)) == _rows(clickstream.category_buys(spark, sf001))
    log = pq.read_table(os.path.join(sf001, "behavior_log.parquet")).to_pylist()
    assert out[landed] == sum(1 for r in log if r["ts"] is not None)


def test_clone_holds_the_source_rows(spark, sf001):
    clone = catalog.clone_table_definition(spark, sf001)
    src = catalog.define_clicks(spark, sf001, "clicks_for_clone_test")
    assert clone.columns == src.columns
    assert _rows(clone) == _rows(src)
    only = catalog.clone_table_definition(spark, sf001, generated_only=True)
    assert only.columns == list(catalog.CLICK_COMPUTED)


def test_generated_orders_are_bounded_and_repeatable(spark, sf001):
    orders = pq.read_table(os.path.join(sf001, "order_events.parquet")).to_pylist()
    a = catalog.datagen_random_orders(spark, sf001)
    rows = a.collect()
    assert len(rows) == len(orders)
    assert _rows(a) == _rows(catalog.datagen_random_orders(spark, sf001))
    pmax = max(o["product_id"] for o in orders)
    times = [o["order_time"] for o in orders if o["order_time"] is not None]
    lo, hi = min(times), max(times)
    for r in rows:
        assert 1 <= r.product_id <= pmax and r.price >= 0
        assert lo.replace(tzinfo=None) <= r.order_time.replace(tzinfo=None) <= hi.replace(tzinfo=None)


def test_progress_counts_every_row(spark, sf001):
    prog = catalog.stream_progress_metrics(spark, sf001).collect()
    n = pq.read_table(os.path.join(sf001, "behavior_log.parquet")).num_rows
    assert sum(r.num_input_rows for r in prog) == n and all(r.duration_ms >= 0 for r in prog)


def test_push_bodies_hold_every_series(spark, sf001):
    series = metrics.gauge_push_groups(spark, sf001).collect()
    bodies = {(r.job, r.grouping): r.body.splitlines() for r in metrics.gauge_push_bodies(spark, sf001).collect()}
    assert sum(len(v) for v in bodies.values()) == len(series)
    for s in series:
        labels = ",".join(f'{k}="{v}"' for k, _, v in (part.partition("=") for part in s.labels.split(",") if part))
        line = s.metric + (f"{{{labels}}}" if labels else "") + " "
        assert any(b.startswith(line) for b in bodies[(s.job, s.grouping)])


def test_stream_definition_needs_a_timestamp(spark, sf001):
    import pytest

    df = catalog.define_click_stream(spark, sf001, "click_stream_view")
    assert df.isStreaming and set(catalog.CLICK_COMPUTED) <= set(df.columns)
    with pytest.raises(ValueError):
        catalog.define_click_stream(spark, sf001, "bad_view", time_column="behavior")
