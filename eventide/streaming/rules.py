"""Keyed rule matching on a stream: clicks and rule updates of a category meet in one keyed
state. The state holds the category's latest rule and the pending timers; within a batch
rows are taken in time order (a rule before a click at the same instant), each click is
matched to the rule in force and sets a timer ``delay`` later, and timers are emitted as
the watermark on arrival time passes them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.streaming.timers import epoch_millis

OUTPUT = "kafka_partition int, kafka_offset long, category_id long, kind string, at timestamp, rule_seq long, payload string"
STATE = "rule_seq long, payload string, timers array<struct<at: long, p: int, o: long>>"


def _rows(out: list) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "kafka_partition": pd.array([r[0] for r in out], dtype="Int32"),
            "kafka_offset": pd.array([r[1] for r in out], dtype="Int64"),
            "category_id": pd.array([r[2] for r in out], dtype="Int64"),
            "kind": [r[3] for r in out],
            "at": pd.to_datetime([r[4] for r in out], unit="ms"),
            "rule_seq": pd.array([r[5] for r in out], dtype="Int64"),
            "payload": [r[6] for r in out],
        }
    )


def match_with_timers(delay_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (category,) = key
        watermark = state.getCurrentWatermarkMs()
        if state.exists:
            rule_seq, payload, timers = state.get[0], state.get[1], [tuple(t) for t in state.get[2]]
        else:
            rule_seq, payload, timers = None, None, []
        out: list = []

        def fire():
            nonlocal timers
            due = sorted(t for t in timers if t[0] <= watermark)
            timers = [t for t in timers if t[0] > watermark]
            out.extend((p, o, category, "timer", at, None, None) for at, p, o in due)

        fire()
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True)
            rows = rows.assign(tms=epoch_millis(rows["t"])).sort_values(["tms", "side", "seq"], kind="stable")
            for r in rows.itertuples(index=False):
                if r.side == 0:
                    rule_seq, payload = int(r.seq), r.payload
                    continue
                if rule_seq is not None:
                    out.append((int(r.kafka_partition), int(r.kafka_offset), category, "match", r.tms, rule_seq, payload))
                timers.append((r.tms + delay_ms, int(r.kafka_partition), int(r.kafka_offset)))
            fire()
        state.update((rule_seq, payload, [{"at": a, "p": p, "o": o} for a, p, o in timers]))
        if timers:
            state.setTimeoutTimestamp(min(t[0] for t in timers))
        yield _rows(out)

    return step


def rules_keyed_timeout_stream(clicks: DataFrame, rules: DataFrame, delay_seconds: int = 10, lateness: str = "0 seconds") -> DataFrame:
    """Matches and timer rows for a click stream and a rule-update stream."""
    c = clicks.where(F.col("category_id").isNotNull()).select(
        "category_id", F.col("proc_ts").alias("t"), F.lit(1).alias("side"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("payload"), "kafka_partition", "kafka_offset",
    )
    r = rules.select(
        "category_id", F.col("received_at").alias("t"), F.lit(0).alias("side"), "seq", "payload",
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset"),
    )
    both = c.unionByName(r).withWatermark("t", lateness)
    return both.groupBy("category_id").applyInPandasWithState(
        match_with_timers(delay_seconds * 1000), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
