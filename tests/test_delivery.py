"""Delivery through a transport that writes each request to a file and fails now and then."""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.plans.documents import search_docs_append
from eventide.plans.metrics import queue_json_publish
from eventide.sinks.delivery import DeliveryError, FailureLimit, bulk_requests, deliver, send_all


def test_the_sixth_failure_within_a_second_fails_the_batch():
    limit = FailureLimit()
    for at in (0.0, 0.1, 0.2, 0.3, 0.4):
        limit.failed(at, OSError())
    limit.failed(1.05, OSError())  # the first one is over a second old
    with pytest.raises(DeliveryError):
        limit.failed(1.06, OSError())


def test_failed_sends_are_tried_again_in_order():
    got, calls = [], []

    def send(body):
        calls.append(body)
        if len(calls) % 3 == 0:
            raise OSError("busy")
        got.append(body)

    bodies = [str(i).encode() for i in range(20)]
    ticks = iter(range(1000))
    assert send_all(iter(bodies), send, FailureLimit(), lambda: next(ticks)) == (20, len(calls) - 20)
    assert got == bodies


def to_files(folder):
    """A made-up store: every fourth request of a task fails once."""

    def connect():
        calls = []

        def send(body):
            calls.append(1)
            if len(calls) % 4 == 0:
                raise OSError("busy")
            with open(os.path.join(folder, uuid.uuid4().hex), "wb") as file:
                file.write(body)

        return send

    return connect


def received(folder):
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            yield file.read()


def test_bulk_documents_reach_the_store(spark, sf001):
    docs = search_docs_append(spark, sf001)
    folder = tempfile.mkdtemp(prefix="store-")
    report = deliver(bulk_requests(docs, "clicks", actions=50), to_files(folder), tolerated=10_000).collect()
    stored = {}
    for body in received(folder):
        lines = body.splitlines()
        assert len(lines) <= 100
        stored |= {json.loads(a)["index"]["_id"]: json.loads(d) for a, d in zip(lines[::2], lines[1::2], strict=True)}
    assert sum(r.sent for r in report) == len(os.listdir(folder)) and sum(r.failures for r in report) > 0
    assert stored == {r.doc_id: json.loads(r.doc) for r in docs.collect()}


def test_a_dead_queue_fails_the_job(spark, sf001):
    messages = queue_json_publish(spark, sf001).select(F.col("message").alias("body"))

    def connect():
        def send(body):
            raise OSError("gone")

        return send

    with pytest.raises(Exception, match="sends failed within"):
        deliver(messages, connect).collect()
