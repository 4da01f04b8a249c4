"""The chunked running aggregate equals a plain window aggregate, hot keys included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.running import Run, assign_chunks, running


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_chunked_equals_plain_window(spark):
    # one hot key holding most rows, a few light keys, null values and null order values
    data = [("hot", i, (i * 7) % 13 if i % 5 else None) for i in range(300)]
    data += [("a", 3, 1), ("a", 1, 5), ("b", 2, None), ("c", None, 4), ("hot", None, 9)]
    df = spark.createDataFrame(data, "k string, t long, v long").withColumn("id", F.monotonically_increasing_id())
    order = [F.col("t"), F.col("id")]
    aggs = [
        Run("mx", "max", F.col("v")),
        Run("mn_x", "min", F.col("v"), inclusive=False),
        Run("sm", "sum", F.col("v")),
        Run("cnt_x", "count", inclusive=False),
        Run("fst", "first", F.col("v")),
        Run("lst_x", "last", F.col("v"), inclusive=False),
        Run("lnn", "last_nonnull", F.col("v")),
    ]
    chunked = running(df, ["k"], order, F.col("t"), aggs, target_rows=17)
    w = Window.partitionBy("k").orderBy(*order)
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "k", "t", "v", "id",
        F.max("v").over(inc).alias("mx"),
        F.min("v").over(exc).alias("mn_x"),
        F.sum("v").over(inc).alias("sm"),
        F.count(F.lit(1)).over(exc).alias("cnt_x"),
        F.first("v").over(inc).alias("fst"),
        F.last("v").over(exc).alias("lst_x"),
        F.last("v", ignorenulls=True).over(inc).alias("lnn"),
    )
    cols = ["k", "t", "v", "id", "mx", "mn_x", "sm", "cnt_x", "fst", "lst_x", "lnn"]
    assert _rows(chunked, cols) == _rows(plain, cols)


def test_unkeyed_running_max(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 101).alias("v"), F.col("id").alias("t"))
    out = running(df, [], [F.col("t")], F.col("t"), [Run("m", "max", F.col("v"), inclusive=False)], target_rows=40)
    got = {r.t: r.m for r in out.collect()}
    best = None
    for t in range(500):
        assert got[t] == best
        v = t * 37 % 101
        best = v if best is None else max(best, v)


def test_sampled_heavy_keys(spark, monkeypatch):
    """With hot keys found from a sample, results are still exact."""
    from eventide.operators import running as mod

    monkeypatch.setattr(mod, "SAMPLE_HITS", 5)
    data = [("hot", i, (i * 11) % 17) for i in range(400)] + [("cold", i, i) for i in range(7)]
    df = spark.createDataFrame(data, "k string, t long, v long")
    out = running(df, ["k"], [F.col("t")], F.col("t"), [Run("s", "sum", F.col("v")), Run("p", "last", F.col("v"), inclusive=False)], target_rows=20)
    got = {(r.k, r.t): (r.s, r.p) for r in out.collect()}
    for key in ("hot", "cold"):
        total, prev = 0, None
        for k, t, v in [d for d in data if d[0] == key]:
            total += v
            assert got[(k, t)] == (total, prev)
            prev = v



def test_rows_outside_the_sampled_span(spark, monkeypatch):
    """Rows before or after the sampled span of a hot key, and rows with no order value,
    still come out in order."""
    from eventide.operators import running as mod

    monkeypatch.setattr(mod, "SAMPLE_HITS", 3)
    data = [("hot", t) for t in range(0, 600)] + [("hot", None), ("hot", None)]
    df = spark.createDataFrame(data, "k string, t long")
    out = running(df, ["k"], [F.col("t")], F.col("t"), [Run("n", "count")], target_rows=40)
    got = sorted((r.t if r.t is not None else -1, r.n) for r in out.collect())
    assert [n for _, n in got] == list(range(1, 603))


def test_a_frequent_word_is_spread_over_chunks(spark):
    """Rows without a time neither stretch the chunks nor come before the others."""
    rows = [("a", None if i % 50 == 0 else i) for i in range(5000)]
    words = spark.createDataFrame(rows, "word string, t bigint")
    chunked, _ = assign_chunks(words, ["word"], F.col("t"), target_rows=500, nulls_last=True)
    sizes = [r["count"] for r in chunked.groupBy("__chunk").count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 1000
    order = [F.isnull("t"), F.col("t")]
    counted = running(words, ["word"], order, F.col("t"), [Run("n", "count")], target_rows=500, nulls_last=True)
    assert [r.t for r in counted.orderBy("n").collect()] == sorted((t for _, t in rows), key=lambda t: (t is None, t or 0))
