"""Native Structured Streaming forms of windowed counts and time-bounded joins.

Watermarks bound the state: a window's count is emitted once the watermark passes its end
(append mode) and join state for rows older than the watermark is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import MESSAGE_ID


def _deduped(stream: DataFrame, delay: str) -> DataFrame:
    """Each message once, however late, then the watermark for what follows."""
    return stream.dropDuplicates(MESSAGE_ID).withWatermark("ts", delay)


def hourly_buys_on_close_stream(clicks: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Purchases per hour, each window emitted once when the watermark passes its end."""
    buys = _deduped(clicks.where((F.col("behavior") == F.lit("buy")) & F.col("ts").isNotNull()), delay)
    return buys.groupBy(F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("buy_cnt")).select(
        F.col("w.start").alias("window_start"), "buy_cnt"
    )


def view_buy_window_join_stream(clicks: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Views joined with purchases of the same user and ten-minute window, both sides
    watermarked by ``delay``."""
    base = clicks.where(F.col("ts").isNotNull())
    views = _deduped(base.where(F.col("behavior") == F.lit("pv")), delay).select(
        F.col("user_id").alias("v_user"), F.window("ts", "10 minutes").alias("v_w"),
        F.col("kafka_partition").alias("view_partition"), F.col("kafka_offset").alias("view_offset"),
        F.col("item_id").alias("view_item"),
    )
    buys = _deduped(base.where(F.col("behavior") == F.lit("buy")), delay).select(
        F.col("user_id").alias("b_user"), F.window("ts", "10 minutes").alias("b_w"),
        F.col("kafka_partition").alias("buy_partition"), F.col("kafka_offset").alias("buy_offset"),
        F.col("item_id").alias("buy_item"),
    )
    joined = views.join(buys, (F.col("v_user") == F.col("b_user")) & (F.col("v_w") == F.col("b_w")))
    return joined.select(
        F.col("v_user").alias("user_id"), F.col("v_w.start").alias("window_start"),
        "view_partition", "view_offset", "view_item", "buy_partition", "buy_offset", "buy_item",
    )


def buy_order_interval_join_stream(clicks: DataFrame, orders: DataFrame, minutes: int = 30, delay: str = "5 seconds") -> DataFrame:
    """Purchase clicks matched to orders of the same user and product placed within
    ``minutes`` after the click; watermarks on both sides let old state go."""
    buys = _deduped(clicks.where((F.col("behavior") == F.lit("buy")) & F.col("ts").isNotNull()), delay)
    placed = orders.where(F.col("order_time").isNotNull()).withWatermark("order_time", delay).select(
        F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"), "order_uid", "order_time", "price"
    )
    cond = (
        (F.col("user_id") == F.col("o_user")) & (F.col("item_id") == F.col("o_product"))
        & (F.col("order_time") >= F.col("ts")) & (F.col("order_time") <= F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES"))
    )
    return buys.join(placed, cond).select(
        *MESSAGE_ID, "user_id", "item_id", "ts", "order_uid", "order_time", "price",
        ((F.unix_micros("order_time") - F.unix_micros("ts")) / F.lit(1000)).cast("long").alias("delay_ms"),
    )
