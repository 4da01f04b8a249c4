"""Sending records to a store or queue, partition by partition.

``connect`` opens a client once per task and returns its send function, which takes one request
body and raises if it fails. A failed send is tried again, so nothing is skipped. When more sends
fail within a short time than are tolerated, the task fails and with it the batch; Spark then runs
the task again from its start. Delivery is thus at least once. Bulk actions carry the document's
id, so a repeated one replaces the document by itself.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Send = Callable[[bytes], None]
TOLERATED, WITHIN_SECONDS = 5, 1.0
# A request that keeps failing slowly never passes the limit above; it may be tried this often.
TRIES = 10
# A bulk request is sent when it holds this many actions or bytes.
ACTIONS, BYTES = 1000, 5_000_000


class DeliveryError(RuntimeError):
    """More sends failed than are tolerated."""


class FailureLimit:
    """Failed sends within the last ``seconds``; the one that exceeds ``tolerated`` raises."""

    def __init__(self, tolerated: int = TOLERATED, seconds: float = WITHIN_SECONDS):
        self.tolerated, self.seconds = tolerated, seconds
        self.times: deque[float] = deque()

    def failed(self, at: float, why: Exception) -> None:
        self.times.append(at)
        while self.times[0] <= at - self.seconds:
            self.times.popleft()
        if len(self.times) > self.tolerated:
            raise DeliveryError(f"{len(self.times)} sends failed within {self.seconds} s") from why


def send_all(bodies: Iterator[bytes], send: Send, limit: FailureLimit, clock: Callable[[], float] = time.monotonic) -> tuple[int, int]:
    """Send ``bodies`` in order; how many were sent and how many tries failed."""
    sent = failures = 0
    for body in bodies:
        for attempt in range(1, TRIES + 1):
            try:
                send(body)
                break
            except Exception as why:
                failures += 1
                limit.failed(clock(), why)
                if attempt == TRIES:
                    raise DeliveryError(f"a request failed {TRIES} times") from why
        sent += 1
    return sent, failures


def deliver(requests: DataFrame, connect: Callable[[], Send], tolerated: int = TOLERATED, seconds: float = WITHIN_SECONDS) -> DataFrame:
    """Send the ``body`` of all ``requests``, each partition in its order. The result, one row
    (sent, failures) per partition with requests, must be read for anything to be sent, and once only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies = (body.encode() if isinstance(body, str) else body for batch in batches for body in batch["body"].to_pylist())
        first = next(bodies, None)
        if first is not None:
            everything = (body for part in ([first], bodies) for body in part)
            sent, failures = send_all(everything, connect(), FailureLimit(tolerated, seconds))
            yield pa.RecordBatch.from_pydict({"sent": pa.array([sent], pa.int64()), "failures": pa.array([failures], pa.int64())})

    return requests.select("body").mapInArrow(run, "sent bigint, failures bigint")


def bulk_requests(docs: DataFrame, index: str, actions: int = ACTIONS, size: int = BYTES) -> DataFrame:
    """Bulk request bodies that index ``docs`` (doc_id, doc), a line for each action and each document.
    Every task gathers its own, up to ``actions`` documents or ``size`` bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        held = 0
        for batch in batches:
            for doc_id, doc in zip(batch["doc_id"].to_pylist(), batch["doc"].to_pylist(), strict=True):
                action = json.dumps({"index": {"_index": index, "_id": doc_id}})
                lines.append(f"{action}\n{doc}\n")
                held += len(lines[-1].encode())
                if len(lines) >= actions or held >= size:
                    yield pa.RecordBatch.from_pydict({"body": ["".join(lines)]})
                    lines, held = [], 0
        if lines:
            yield pa.RecordBatch.from_pydict({"body": ["".join(lines)]})

    return docs.select("doc_id", "doc").mapInArrow(gather, "body string")
