"""Running (prefix) aggregates per key in a given order, safe for hot keys.

A running value per row ("rolling" results, watermarks, first-seen flags, sessions) is a
window aggregate over ``partitionBy(key).orderBy(order)``. Done naively, every row of a key
lands in one task, and with no key at all the whole table does. Here each key whose row
count passes ``target_rows`` is cut into time chunks along the leading order column:

1. a small seeded sample estimates rows per key and the span of the order column (with no
   key, an exact global count is cheap);
2. heavy keys get ``ceil(rows / target_rows)`` chunks of equal width, light keys one chunk;
   chunk numbers only need to rise with the order, so rows outside the sampled span are
   still placed correctly;
3. each heavy chunk is summarised, and a window over those few summaries gives the value
   carried in from the chunks before it;
4. the row-level window runs per ``(key, chunk)`` and is combined with the carry.

The chunk summaries of heavy keys number at most ``2 * rows / target_rows``, which bounds
what is broadcast. Nothing is collected to the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 2_000_000
SAMPLE_HITS = 200
SAMPLE_SEED = 17
LIGHT = -2
MIN_CHUNK_ROWS = 50_000

_KINDS = {"max", "min", "sum", "count", "first", "last", "last_nonnull"}


@dataclass(frozen=True)
class Run:
    """One running aggregate: ``kind`` of ``expr`` over the rows before (and, when
    ``inclusive``, including) each row of its key."""

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"{self.kind} needs an expression")


def assign_chunks(
    df: DataFrame,
    by: list[str],
    chunk_on: Column,
    target_rows: int = DEFAULT_TARGET_ROWS,
    halo: int = 0,
    nulls_last: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Add ``__chunk`` (time chunk within the key) and return the grouping columns used.

    ``chunk_on`` is a numeric column that rises with the order (for example
    ``unix_micros(ts)``); null values form the first chunk, as ascending
    order puts nulls first, or the last one with ``nulls_last``. With ``halo > 0`` rows lying
    within ``halo`` before the end of their chunk are also copied into the next chunk with
    ``__ctx = true``, so range frames reaching back ``halo`` see every row they need.
    """
    keys = list(by) if by else ["__g"]
    base = df.withColumn("__o", chunk_on.cast("long"))
    if not by:
        base = base.withColumn("__g", F.lit(0))
        stats, scale = base, 1.0
    else:
        # Heavy keys are found from a sample: a key with target_rows rows shows up about
        # SAMPLE_HITS times. Rows are sampled by their content, so that every evaluation of
        # the plan picks the same ones, in whatever order they arrive. Which keys get chunked never changes the result, only
        # how the work is spread, so an estimate is enough.
        scale = min(1.0, SAMPLE_HITS / float(target_rows))
        content = [c for c, kind in base.dtypes if not re.search("map<|variant", kind)]
        draw = F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), *content), F.lit(1 << 40)) / F.lit(float(1 << 40))
        stats = base.where(draw < scale) if scale < 1.0 else base
    estimate = F.count(F.lit(1)) / F.lit(scale)
    chunks = F.ceil(F.col("__n") / F.lit(target_rows))
    threshold = target_rows
    if not by:
        # With no key the row count is exact: spread even a modest table over the shuffle
        # partitions rather than sorting it in one task.
        parallel = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        chunks = F.greatest(chunks, F.least(F.lit(parallel), F.ceil(F.col("__n") / F.lit(MIN_CHUNK_ROWS))))
        threshold = min(target_rows, MIN_CHUNK_ROWS)
    heavy = (
        stats.groupBy(*keys)
        .agg(estimate.alias("__n"), F.min("__o").alias("__lo"), F.max("__o").alias("__hi"))
        .where(F.col("__n") > F.lit(threshold))
        .select(
            *keys,
            chunks.cast("long").alias("__k"),
            F.col("__lo"),
            F.greatest(F.ceil((F.col("__hi") - F.col("__lo") + F.lit(1)) / chunks), F.lit(max(halo, 1)))
            .cast("long")
            .alias("__w"),
        )
    )
    # At most rows / target_rows keys can be heavy (scaled estimates), so this side is small.
    joined = base.join(F.broadcast(heavy), on=keys, how="left")
    # Light keys form one chunk, LIGHT; a heavy key's rows without an order value come
    # first (-1) or last (k), the others in chunks 0 .. k-1 (rows outside the sampled span
    # join the end chunks).
    spot = F.floor((F.col("__o") - F.col("__lo")) / F.col("__w"))
    chunk = (
        F.when(F.col("__w").isNull(), F.lit(LIGHT))
        .when(F.col("__o").isNull(), F.col("__k") if nulls_last else F.lit(-1))
        .otherwise(F.least(F.greatest(spot, F.lit(0)), F.col("__k") - F.lit(1)))
        .cast("long")
    )
    out = joined.withColumn("__chunk", chunk).withColumn("__ctx", F.lit(False))
    if halo > 0:
        chunk_end = F.col("__lo") + (F.col("__chunk") + F.lit(1)) * F.col("__w")
        near_end = F.col("__w").isNotNull() & F.col("__o").isNotNull() & (F.col("__o") >= chunk_end - F.lit(halo))
        copies = out.where(near_end).withColumn("__chunk", F.col("__chunk") + F.lit(1)).withColumn("__ctx", F.lit(True))
        out = out.unionByName(copies)
    return out, keys


def _summary(run: Run, order_struct: Column) -> Column:
    e = run.expr
    if run.kind == "max":
        return F.max(e)
    if run.kind == "min":
        return F.min(e)
    if run.kind == "sum":
        return F.sum(e)
    if run.kind == "count":
        return F.count(F.lit(1))
    if run.kind == "first":
        return F.min_by(e, order_struct)
    if run.kind == "last":
        return F.max_by(e, order_struct)
    return F.max_by(e, F.when(e.isNotNull(), order_struct))


def _carry(run: Run, col: str, frame) -> Column:
    c = F.col(col)
    if run.kind == "max":
        return F.max(c).over(frame)
    if run.kind == "min":
        return F.min(c).over(frame)
    if run.kind in ("sum", "count"):
        return F.sum(c).over(frame)
    if run.kind == "first":
        return F.first(c).over(frame)
    if run.kind == "last":
        return F.last(c).over(frame)
    return F.last(c, ignorenulls=True).over(frame)


def _local(run: Run, frame) -> Column:
    e = run.expr
    if run.kind == "max":
        return F.max(e).over(frame)
    if run.kind == "min":
        return F.min(e).over(frame)
    if run.kind == "sum":
        return F.sum(e).over(frame)
    if run.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if run.kind == "first":
        return F.first(e).over(frame)
    if run.kind == "last":
        return F.last(e).over(frame)
    return F.last(e, ignorenulls=True).over(frame)


def _stage(chunked: DataFrame, keys: list[str], order: list[Column], aggs: list[Run], tag: int) -> DataFrame:
    """One pass of running aggregates over already chunked rows."""
    order_struct = F.struct(*order)
    c, ccn = f"__c{tag}_", f"__ccn{tag}"

    # Summaries of heavy keys' chunks and the value each chunk inherits from earlier ones.
    summary_cols = [_summary(r, order_struct).alias(f"__s{i}") for i, r in enumerate(aggs)]
    summaries = (
        chunked.where(F.col("__w").isNotNull())
        .groupBy(*keys, "__chunk")
        .agg(F.count(F.lit(1)).alias("__scn"), *summary_cols)
    )
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        *keys,
        "__chunk",
        F.coalesce(F.sum("__scn").over(before), F.lit(0)).alias(ccn),
        *[_carry(r, f"__s{i}", before).alias(f"{c}{i}") for i, r in enumerate(aggs)],
    )
    # Bounded by the number of heavy chunks (see module notes).
    with_carry = chunked.join(F.broadcast(carry), on=[*keys, "__chunk"], how="left")

    part = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    incl = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = part.rowsBetween(Window.unboundedPreceding, -1)

    result = with_carry
    for i, r in enumerate(aggs):
        frame = incl if r.inclusive else excl
        local = _local(r, frame)
        carried = F.col(f"{c}{i}")
        has_carry = F.coalesce(F.col(ccn), F.lit(0)) > F.lit(0)
        if r.kind == "max":
            value = F.greatest(carried, local)
        elif r.kind == "min":
            value = F.least(carried, local)
        elif r.kind == "sum":
            value = F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(carried + local)
        elif r.kind == "count":
            value = F.coalesce(carried, F.lit(0)) + local
        elif r.kind == "first":
            value = F.when(has_carry, carried).otherwise(local)
        elif r.kind == "last":
            value = F.when(F.count(F.lit(1)).over(frame) > F.lit(0), local).otherwise(carried)
        else:
            value = F.coalesce(local, carried)
        result = result.withColumn(r.name, value)
    return result.drop(ccn, *[f"{c}{i}" for i in range(len(aggs))])


def running(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    chunk_on: Column,
    aggs: list[Run],
    target_rows: int = DEFAULT_TARGET_ROWS,
    nulls_last: bool = False,
) -> DataFrame:
    """Add one column per ``Run``: its running value over the key's rows in ``order``.

    ``order`` columns are ascending (nulls first); ``chunk_on`` is numeric and rises with the
    first of them, its nulls first or, with ``nulls_last``, last. Ties in ``order`` are broken
    arbitrarily.
    """
    chunked, keys = assign_chunks(df, by, chunk_on, target_rows, nulls_last=nulls_last)
    result = _stage(chunked, keys, order, aggs, 0)
    drop = ["__o", "__n", "__k", "__lo", "__w", "__chunk", "__ctx"]
    if not by:
        drop.append("__g")
    return result.drop(*drop)
