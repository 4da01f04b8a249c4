"""Running values per key on a stream, one output per input row, with keyed state.

Spark's update mode emits one row per key and micro-batch; a rolling result needs one per
row. Here each key's state holds its aggregate so far; within a micro-batch the key's rows
are sorted by the given order and their running values continue from the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_KINDS = ("count", "sum", "max", "min")


def _accumulate(values: np.ndarray, kind: str, start):
    if kind == "count":
        out = np.arange(1, len(values) + 1, dtype="int64") + (start or 0)
    elif kind == "sum":
        out = np.cumsum(values.astype("float64")) + (start or 0.0)
    elif kind == "max":
        out = np.maximum.accumulate(values.astype("float64"))
        out = np.maximum(out, start) if start is not None else out
    else:
        out = np.minimum.accumulate(values.astype("float64"))
        out = np.minimum(out, start) if start is not None else out
    return out


def keyed_running(
    stream: DataFrame, keys: list[str], order: list[str], value: str | None, kind: str, out: str, keep: list[str]
) -> DataFrame:
    """Add ``out``, the running ``kind`` of ``value`` per key, to every row of a stream.

    Returns ``keys + keep + [out]``. Values are numbers (a sum or extreme comes back as a
    double); null values are skipped by sum, max and min.
    """
    if kind not in _KINDS:
        raise ValueError(f"unknown running aggregate {kind!r}")
    fields = {f.name: f.dataType for f in stream.schema.fields}
    out_type = T.LongType() if kind == "count" else T.DoubleType()
    schema = T.StructType([T.StructField(c, fields[c]) for c in [*keys, *keep]] + [T.StructField(out, out_type)])
    state_schema = T.StructType([T.StructField("acc", out_type)])

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        late = [rows[c].isna() for c in order]
        rows = rows.assign(**{f"_null{i}": n for i, n in enumerate(late)})
        rows = rows.sort_values([x for i, c in enumerate(order) for x in (f"_null{i}", c)], kind="stable")
        start = state.get[0] if state.exists else None
        if kind == "count":
            acc = _accumulate(np.zeros(len(rows)), kind, start)
        else:
            vals = rows[value].astype("float64").to_numpy()
            filled = np.where(np.isnan(vals), 0.0 if kind == "sum" else (-np.inf if kind == "max" else np.inf), vals)
            acc = _accumulate(filled, kind, start)
            acc = np.where(np.isinf(acc), np.nan, acc)
        last = acc[-1]
        state.update((None if (kind != "count" and np.isnan(last)) else last.item(),))
        frame = rows[[*keys, *keep]].copy()
        frame[out] = acc
        yield frame

    return stream.select(*dict.fromkeys([*keys, *keep, *order, *([value] if value else [])])).groupBy(*keys).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
