"""Fixed-size summaries of a whole table, built in every task and merged segment by segment.

A summary is a numpy array of a set size, whatever the table's. Tasks cut theirs into segments;
the segments with one number meet in one task and are merged as they stream in, so no task holds
more than a few segments beside its own summary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = 64
SCHEMA = pa.schema([("segment", pa.int32()), ("state", pa.binary())])


class Filter:
    """A Bloom filter over 64-bit hashes with two bits per entry, in 32-bit words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.mask = np.uint64(32 * len(words) - 1)

    def _bits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in (hashes, hashes >> np.uint64(32)):
            at = part & self.mask
            yield (at >> np.uint64(5)).astype(np.int64), np.uint32(1) << (at & np.uint64(31)).astype(np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        for at, bit in self._bits(hashes):
            np.bitwise_or.at(self.words, at, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        (a, x), (b, y) = self._bits(hashes)
        return ((self.words[a] & x) != 0) & ((self.words[b] & y) != 0)


def summarize(
    rows: DataFrame,
    build: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray | None:
    """Build a summary of ``rows`` in every task and merge them; None for an empty table.

    ``build`` gives ``SEGMENTS`` rows of unsigned 32-bit numbers; ``merge`` joins two such rows. Small input partitions share a task, since each task sends a whole summary.
    """
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, state in enumerate(build(batches)):
            columns = [pa.array([segment], pa.int32()), pa.array([state.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, state in zip(batch["segment"].to_pylist(), batch["state"], strict=True):
                part = np.frombuffer(state.as_buffer(), np.uint32)
                found[segment] = merge(found[segment], part) if segment in found else part.copy()
        columns = [pa.array(list(found), pa.int32()), pa.array([a.tobytes() for a in found.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

    types = "segment int, state binary"
    rows = rows.coalesce(tasks).mapInArrow(parts, types).repartition(SEGMENTS, "segment").mapInArrow(merged, types)
    states = sorted((r["segment"], bytes(r["state"])) for r in rows.collect())
    return np.stack([np.frombuffer(s, np.uint32) for _, s in states]) if states else None
