"""Orders settled against purchase clicks one to one.

The events of a user and item are read in time order by one pass that remembers only the purchases
still free within the time limit, so a busy user or item needs no more memory than others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.sources.tables import exactly, read_table

WITHIN_SECONDS = 1800


def settle(orders: DataFrame, purchases: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """``orders`` (order_uid, user_id, product_id, price, order_time) with the ``click_ts`` of the
    purchase (user_id, item_id, ts) each one takes, or null. Orders choose by time, then id; each
    takes the earliest free purchase of its user and item that is at most ``within_seconds`` old.
    As all limits are equal, no other way of choosing serves more orders."""
    order = orders.select(
        "order_uid", "user_id", F.col("product_id").alias("item_id"), "price", F.col("order_time").alias("at"), F.lit(1).alias("is_order")
    )
    no_order = [F.lit(None).cast("long").alias("order_uid"), F.lit(None).cast("decimal(32,2)").alias("price")]
    purchase = purchases.select(no_order[0], "user_id", "item_id", no_order[1], F.col("ts").alias("at"), F.lit(0).alias("is_order"))
    events = order.union(purchase).withColumn("micros", micros("at"))
    ordered = events.repartition("user_id", "item_id").sortWithinPartitions("user_id", "item_id", "micros", "is_order", "order_uid")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, free = None, deque()
        for batch in batches:
            taken = []
            columns = (batch[name].to_pylist() for name in ("user_id", "item_id", "micros", "is_order"))
            for user, item, at, is_order in zip(*columns, strict=True):
                if (user, item) != pair:
                    pair, free = (user, item), deque()
                click = None
                if at is not None and None not in pair:
                    while free and free[0] < at - within_seconds * 1_000_000:
                        free.popleft()
                    if not is_order:
                        free.append(at)
                    elif free:
                        click = free.popleft()
                taken.append(click)
            result = batch.select(["order_uid", "user_id", "item_id", "price", "micros"]).append_column("click", pa.array(taken, pa.int64()))
            yield result.filter(pc.equal(batch["is_order"], 1))

    matched = ordered.drop("at").mapInArrow(
        run, "order_uid bigint, user_id bigint, item_id bigint, price decimal(32,2), micros bigint, click bigint"
    )
    return matched.select(
        "order_uid", "user_id", F.col("item_id").alias("product_id"), "price",
        F.timestamp_micros("click").alias("click_ts"), F.expr("(micros - click) div 1000").alias("delay_ms"),
    )


def order_click_matching(spark: SparkSession, base: str) -> DataFrame:
    """Every order with the purchase click it is settled against, if any."""
    clicks = read_table(spark, base, "behavior_log").where(exactly("behavior", "buy") & F.col("ts").isNotNull())
    return settle(read_table(spark, base, "order_events"), clicks.select("user_id", "item_id", "ts").distinct())
