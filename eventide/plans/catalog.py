"""Table definitions and multi-target SQL jobs in the session catalog, plus generated
load-test orders and a running stream's progress counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.clickstream import CATEGORY_NAMES, OTHER_CATEGORY
from eventide.session import checkpoint_root, work_dir
from eventide.sources.tables import read_stream, read_table

# Computed columns of the click table definition: name -> SQL expression over its columns.
CLICK_COMPUTED = {
    "day": "date_format(ts, 'yyyy-MM-dd')",
    "hour": "date_format(ts, 'HH')",
}


def define_clicks(spark: SparkSession, base: str, view: str) -> DataFrame:
    """The click source as a temporary view with its computed columns."""
    log = read_table(spark, base, "behavior_log")
    df = log.withColumns({name: F.expr(expr) for name, expr in CLICK_COMPUTED.items()})
    df.createOrReplaceTempView(view)
    return df


def define_click_stream(spark: SparkSession, base: str, view: str, time_column: str = "ts", delay: str = "5 seconds") -> DataFrame:
    """The click source as a streaming view with its computed columns and a watermark on
    ``time_column``, which must be a timestamp (a text column is rejected)."""
    stream = read_stream(spark, base, "behavior_log")
    kind = dict(stream.dtypes).get(time_column)
    if kind != "timestamp":
        raise ValueError(f"watermark column {time_column!r} must be a timestamp, not {kind}")
    df = stream.withColumns({name: F.expr(expr) for name, expr in CLICK_COMPUTED.items()}).withWatermark(time_column, delay)
    df.createOrReplaceTempView(view)
    return df


def multi_insert(spark: SparkSession, source: DataFrame, view: str, statements: list[str]) -> DataFrame:
    """Run several ``INSERT INTO ... SELECT ... FROM <view>`` statements as one job over a
    source read once: the source is checkpointed to the shared checkpoint folder and the
    view points at that copy, so every insert reads the same rows. Not atomic across
    targets. Returns one row per statement with its target's row count afterwards."""
    checkpoint_root(spark)
    once = source.checkpoint(eager=True)
    once.createOrReplaceTempView(view)
    done = []
    for stmt in statements:
        spark.sql(stmt)
        target = stmt.split()[2]
        done.append((target, spark.table(target).count()))
    return spark.createDataFrame(done, "target string, rows long")


def sql_multi_insert(spark: SparkSession, base: str) -> DataFrame:
    """A SQL script's table definitions and three INSERT statements over the click stream,
    run as one job that reads the source once: hourly purchases, purchases per category
    and an hourly-partitioned copy of the clicks."""
    root = work_dir(spark, "multi_insert")
    tag = root.rsplit("-", 1)[1]
    hourly, per_cat, landed = f"hourly_buys_{tag}", f"category_buys_{tag}", f"clicks_by_hour_{tag}"
    view = f"clicks_{tag}"
    dim = f"category_dim_{tag}"
    read_table(spark, base, "category_dim").createOrReplaceTempView(dim)
    definitions = [
        f"CREATE TABLE {hourly} (window_start TIMESTAMP, hour_of_day BIGINT, buy_cnt BIGINT) USING parquet LOCATION '{root}/{hourly}'",
        f"CREATE TABLE {per_cat} (category_name STRING, buy_cnt BIGINT) USING parquet LOCATION '{root}/{per_cat}'",
        f"CREATE TABLE {landed} (user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts TIMESTAMP, "
        f"day STRING, hour STRING) USING parquet PARTITIONED BY (day, hour) LOCATION '{root}/{landed}'",
    ]
    for ddl in definitions:
        spark.sql(ddl)
    names = " ".join(f"WHEN {k} THEN '{v}'" for k, v in CATEGORY_NAMES.items())
    statements = [
        f"INSERT INTO {hourly} SELECT date_trunc('HOUR', ts), hour(date_trunc('HOUR', ts)), count(*) FROM "
        f"(SELECT DISTINCT kafka_partition, kafka_offset, ts FROM {view} WHERE behavior = 'buy' AND ts IS NOT NULL) "
        f"GROUP BY date_trunc('HOUR', ts)",
        f"INSERT INTO {per_cat} SELECT CASE d.parent_category_id {names} ELSE '{OTHER_CATEGORY}' END, count(*) FROM "
        f"(SELECT DISTINCT kafka_partition, kafka_offset, category_id FROM {view} WHERE behavior = 'buy') c "
        f"LEFT JOIN {dim} d ON c.category_id = d.sub_category_id GROUP BY 1",
        f"INSERT INTO {landed} SELECT user_id, item_id, category_id, behavior, ts, day, hour FROM {view} WHERE ts IS NOT NULL",
    ]
    source = define_clicks(spark, base, view)
    return multi_insert(spark, source, view, statements)


def clone_table_definition(spark: SparkSession, base: str, generated_only: bool = False) -> DataFrame:
    """Create a table with another table's definition (``CREATE TABLE ... LIKE``), then
    insert into it. With ``generated_only`` the copy holds only the computed columns of
    the click definition. Returns the new table's rows."""
    root = work_dir(spark, "clone")
    tag = root.rsplit("-", 1)[1]
    source, clone = f"clicks_src_{tag}", f"clicks_copy_{tag}"
    clicks = define_clicks(spark, base, f"clicks_view_{tag}")
    if generated_only:
        clicks = clicks.select(*CLICK_COMPUTED)
    clicks.limit(0).write.option("path", f"{root}/{source}").saveAsTable(source)
    spark.sql(f"CREATE TABLE {clone} LIKE {source} USING parquet LOCATION '{root}/{clone}'")
    clicks.write.insertInto(clone)
    return spark.table(clone)


def datagen_random_orders(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Random load-test orders shaped like ``order_events``: as many rows as it holds, ids
    bounded by its largest product id, two-decimal prices up to its largest price, and
    times inside its time span. Values come from seeded hashes of the row number, so a
    retried task regenerates the same rows."""
    orders = read_table(spark, base, "order_events")
    bounds = orders.agg(
        F.count(F.lit(1)).alias("n"), F.max("product_id").alias("pmax"), F.max("price").alias("price_max"),
        F.min("order_time").alias("t0"), F.max("order_time").alias("t1"),
    ).first()
    n = int(bounds["n"])
    cents = max(int((bounds["price_max"] or 1) * 100), 1)
    t0 = int(bounds["t0"].timestamp() * 1_000_000) if bounds["t0"] else 0
    span = max(int(bounds["t1"].timestamp() * 1_000_000) - t0, 1) if bounds["t1"] else 1

    def rng(k: int):
        return F.abs(F.xxhash64(F.lit(seed), F.lit(k), F.col("id")))

    return spark.range(1, n + 1).select(
        F.col("id").alias("order_uid"),
        (F.pmod(rng(1), F.lit(int(bounds["pmax"] or 1))) + F.lit(1)).alias("product_id"),
        (F.pmod(rng(2), F.lit(cents)) / F.lit(100)).cast("decimal(32,2)").alias("price"),
        F.timestamp_micros(F.lit(t0) + F.pmod(rng(3), F.lit(span))).alias("order_time"),
    )


BATCH_BYTES = 256 << 20
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def stream_progress_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Run the per-behavior count as a stream over the click table and read its status
    and per-batch counters (rows in, rows out, state rows, batch time).

    A micro-batch takes files up to a size, not a number of them: each one commits all of the
    state, which would cost a table of many small files far more time than its rows do."""
    root = work_dir(spark, "progress")
    counts = (
        read_stream(spark, base, "behavior_log", max_bytes_per_trigger=BATCH_BYTES)
        .dropDuplicates(["kafka_partition", "kafka_offset"])
        .groupBy("behavior")
        .count()
    )
    # By default Spark keeps the counters of the last hundred batches only.
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(2**31 - 1))
    query = (
        counts.writeStream.outputMode("update").format("noop")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    query.awaitTermination()
    status = query.status.get("message", "")
    rows = []
    for p in query.recentProgress:
        sink_rows = p.get("sink", {}).get("numOutputRows", -1)
        state = sum(op.get("numRowsTotal", 0) for op in p.get("stateOperators", []))
        rows.append((p["batchId"], p.get("numInputRows", 0), sink_rows, state, p.get("durationMs", {}).get("triggerExecution", 0), status))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
