"""Order analytics over ``order_events``: running values per user and overall, folds,
top orders, hourly revenue, and purchase-to-order matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds, window_start
from eventide.operators.joins import interval_join
from eventide.operators.lookup import lookup_join
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.plans.clickstream import category_name
from eventide.sources.tables import ARRIVAL_ORDER, MESSAGE_ID, distinct_messages, exactly, read_table

HOUR = 3600
ORDER_COLS = ["order_time", "order_uid"]


def timed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders that carry an order time."""
    return read_table(spark, base, "order_events").where(F.col("order_time").isNotNull())


def rolling_max_order_price(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Running maximum, minimum and exact sum of each user's order prices, one row per order."""
    out = running(
        timed_orders(spark, base),
        ["user_id"],
        [F.col(c) for c in ORDER_COLS],
        micros("order_time"),
        [Run("running_max", "max", F.col("price")), Run("running_min", "min", F.col("price")),
         Run("running_sum", "sum", F.col("price"))],
        target_rows,
    )
    return out.select(
        "order_uid", "user_id", "running_max", "running_min", F.col("running_sum").cast("decimal(38,2)").alias("running_sum")
    )


def rolling_cheapest_order(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """After each order, the user's whole order row with the lowest price so far; the
    earliest such order wins ties (a running minimum of (price, time, id))."""
    row = F.struct(F.col("price"), F.col("order_time"), F.col("order_uid"))
    out = running(timed_orders(spark, base), ["user_id"], [F.col(c) for c in ORDER_COLS], micros("order_time"), [Run("m", "min", row)], target_rows)
    return out.select(
        "order_uid", "user_id",
        F.col("m.order_uid").alias("min_order_uid"), F.col("m.price").alias("min_price"), F.col("m.order_time").alias("min_order_time"),
    )


def order_pair_sum(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per user, each order's price plus the previous order's (ROWS 1 PRECEDING frame)."""
    out = running(
        timed_orders(spark, base), ["user_id"], [F.col(c) for c in ORDER_COLS], micros("order_time"),
        [Run("prev", "last", F.col("price"), inclusive=False)], target_rows,
    )
    total = F.when(F.col("prev").isNull(), F.col("price")).otherwise(F.col("price") + F.col("prev"))
    return out.select("order_uid", "user_id", total.cast("decimal(33,2)").alias("pair_sum"))


def running_max_price_global(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Unpartitioned running maximum price over all orders in time order."""
    out = running(timed_orders(spark, base), [], [F.col(c) for c in ORDER_COLS], micros("order_time"),
                  [Run("running_max", "max", F.col("price"))], target_rows)
    return out.select("order_uid", "order_time", "running_max")


def order_price_trail(spark: SparkSession, base: str) -> DataFrame:
    """Seeded, ordered fold of each user's prices: 'default' then '-price' per order."""
    orders = timed_orders(spark, base)
    grouped = orders.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("order_time", "order_uid", F.col("price").cast("string").alias("p")))).alias("r"),
        F.count(F.lit(1)).alias("orders"),
    )
    trail = F.aggregate("r", F.lit("default"), lambda acc, x: F.concat(acc, F.lit("-"), x["p"]))
    return grouped.select("user_id", trail.alias("trail"), "orders")


def largest_orders_top5(spark: SparkSession, base: str) -> DataFrame:
    """The five highest-priced orders; a limit of 5 then 6 keeps 5."""
    orders = read_table(spark, base, "order_events")
    top = orders.orderBy(F.col("price").desc(), F.col("order_uid").asc()).limit(5).limit(6)
    return top.select("order_uid", "user_id", "product_id", "price", "order_time")


def product_hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per product and hour: exact revenue, order count and latest order time."""
    return (
        timed_orders(spark, base)
        .groupBy("product_id", window_start("order_time", HOUR).alias("window_start"))
        .agg(
            F.sum("price").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.max("order_time").alias("last_order_time"),
        )
        .select("product_id", "window_start", plus_seconds("window_start", HOUR).alias("window_end"),
                "revenue", "orders", "last_order_time")
    )


def daily_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per day and top-level category name.

    A product's category is the one of its latest click that names a category. Orders are summed
    per day and product before they meet the categories, so each counts once.
    """
    log = read_table(spark, base, "behavior_log").where(F.col("category_id").isNotNull())
    latest = F.max_by("category_id", F.struct(*ARRIVAL_ORDER)).alias("category_id")
    categories = log.groupBy(F.col("item_id").alias("product_id")).agg(latest)
    sold = timed_orders(spark, base).groupBy(F.to_date("order_time").alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")
    )
    dim = read_table(spark, base, "category_dim").withColumnRenamed("sub_category_id", "category_id")
    named = lookup_join(sold.join(categories, "product_id", "left"), dim, "category_id", "left")
    return named.groupBy("day", category_name("parent_category_id").alias("category_name")).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def purchase_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct purchase messages with an event time."""
    log = read_table(spark, base, "behavior_log")
    return distinct_messages(
        log.where(exactly("behavior", "buy") & F.col("ts").isNotNull()), "user_id", "item_id", "ts", "category_id"
    )


def matched_orders(buys: DataFrame, orders: DataFrame, minutes: int = 30) -> DataFrame:
    """Purchase clicks paired with orders of the same user and product placed within
    ``minutes`` after the click, both bounds inclusive."""
    o = orders.select(
        F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"),
        "order_uid", "order_time", "price",
    )
    return interval_join(buys, o, [("user_id", "o_user"), ("item_id", "o_product")], "ts", "order_time", 0, minutes * 60)


def buy_order_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase click with the orders of the same user and product in the 30 minutes
    after it."""
    pairs = matched_orders(purchase_clicks(spark, base), timed_orders(spark, base))
    delay = ((F.unix_micros("order_time") - F.unix_micros("ts")) / F.lit(1000)).cast("long")
    return pairs.select(*MESSAGE_ID, "user_id", "item_id", "ts", "order_uid", "order_time", "price", delay.alias("delay_ms"))


def buy_to_order_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per category name: purchase clicks, how many led to an order within 30 minutes, and
    the revenue of all matched pairs."""
    buys = purchase_clicks(spark, base)
    dim = read_table(spark, base, "category_dim")
    pairs = matched_orders(buys, timed_orders(spark, base))
    per_buy = pairs.groupBy(*MESSAGE_ID).agg(F.sum("price").alias("rev"))
    named = lookup_join(buys, dim, buys["category_id"] == dim["sub_category_id"], "left").withColumn(
        "category_name", category_name("parent_category_id")
    )
    return (
        named.join(per_buy, MESSAGE_ID, "left")
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("buys"),
            F.count(F.col("rev")).alias("converted"),
            F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )


def unified_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and orders, two differently typed streams, mapped to one activity stream."""
    log = read_table(spark, base, "behavior_log")
    orders = read_table(spark, base, "order_events")
    clicks = log.select(
        F.lit("click").alias("source"), "user_id", F.col("ts").alias("at"), F.col("behavior").alias("action"),
        "item_id", F.lit(None).cast("decimal(32,2)").alias("amount"),
        F.concat_ws("-", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("ref"),
    )
    placed = orders.select(
        F.lit("order").alias("source"), "user_id", F.col("order_time").alias("at"), F.col("order_status").alias("action"),
        F.col("product_id").alias("item_id"), F.col("price").alias("amount"), F.col("order_uid").cast("string").alias("ref"),
    )
    return clicks.unionByName(placed)


# ---------------------------------------------------------------------------- reference SQL

_TIMED = "(SELECT * FROM order_events WHERE order_time IS NOT NULL)"

ROLLING_MAX_ORDER_PRICE_SQL = f"""
SELECT order_uid, user_id, max(price) OVER w AS running_max, min(price) OVER w AS running_min,
       CAST(sum(price) OVER w AS DECIMAL(38,2)) AS running_sum
FROM {_TIMED} WINDOW w AS (PARTITION BY user_id ORDER BY order_time, order_uid
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_CHEAPEST_ORDER_SQL = f"""
SELECT order_uid, user_id, m.order_uid AS min_order_uid, m.price AS min_price, m.order_time AS min_order_time
FROM (SELECT order_uid, user_id,
             min({{'price': price, 'order_time': order_time, 'order_uid': order_uid}}) OVER
               (PARTITION BY user_id ORDER BY order_time, order_uid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM {_TIMED})
"""

ORDER_PAIR_SUM_SQL = f"""
SELECT order_uid, user_id, CAST(sum(price) OVER (PARTITION BY user_id ORDER BY order_time, order_uid
                                                 ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS DECIMAL(33,2)) AS pair_sum
FROM {_TIMED}
"""

RUNNING_MAX_PRICE_GLOBAL_SQL = f"""
SELECT order_uid, order_time, max(price) OVER (ORDER BY order_time, order_uid
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM {_TIMED}
"""

ORDER_PRICE_TRAIL_SQL = f"""
SELECT user_id, 'default-' || string_agg(CAST(price AS VARCHAR), '-' ORDER BY order_time, order_uid) AS trail,
       count(*) AS orders
FROM {_TIMED} GROUP BY user_id
"""

LARGEST_ORDERS_TOP5_SQL = """
SELECT order_uid, user_id, product_id, price, order_time FROM order_events
ORDER BY price DESC, order_uid LIMIT 5
"""

PRODUCT_HOURLY_REVENUE_SQL = f"""
SELECT product_id, to_timestamp(floor(epoch_us(order_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(order_time) / 3600000000) * 3600 + 3600) AS window_end,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders, max(order_time) AS last_order_time
FROM {_TIMED} GROUP BY 1, 2, 3
"""

_PAIRS = f"""
WITH b AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, ts, category_id FROM behavior_log
           WHERE behavior = 'buy' AND ts IS NOT NULL),
p AS (SELECT b.*, o.order_uid, o.order_time, o.price FROM b JOIN {_TIMED} o
      ON o.user_id = b.user_id AND o.product_id = b.item_id
     AND o.order_time >= b.ts AND o.order_time <= b.ts + INTERVAL 30 MINUTE)
"""

BUY_ORDER_INTERVAL_JOIN_SQL = _PAIRS + """
SELECT kafka_partition, kafka_offset, user_id, item_id, ts, order_uid, order_time, price,
       CAST((epoch_us(order_time) - epoch_us(ts)) / 1000 AS BIGINT) AS delay_ms FROM p
"""

BUY_TO_ORDER_CONVERSION_SQL = _PAIRS + """
, r AS (SELECT kafka_partition, kafka_offset, sum(price) AS rev FROM p GROUP BY 1, 2)
SELECT CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
            WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
            WHEN 8 THEN '食品' ELSE '其他' END AS category_name,
       count(*) AS buys, count(r.rev) AS converted, CAST(coalesce(sum(r.rev), 0) AS DECIMAL(38,2)) AS revenue
FROM b LEFT JOIN category_dim d ON b.category_id = d.sub_category_id
       LEFT JOIN r ON r.kafka_partition = b.kafka_partition AND r.kafka_offset = b.kafka_offset
GROUP BY 1
"""

UNIFIED_ACTIVITY_STREAM_SQL = """
SELECT 'click' AS source, user_id, ts AS at, behavior AS action, item_id, CAST(NULL AS DECIMAL(32,2)) AS amount,
       CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR) AS ref FROM behavior_log
UNION ALL
SELECT 'order', user_id, order_time, order_status, product_id, price, CAST(order_uid AS VARCHAR) FROM order_events
"""

DAILY_CATEGORY_REVENUE_SQL = """
WITH c AS (SELECT item_id, category_id FROM behavior_log WHERE category_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY proc_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT CAST(order_time AS DATE) AS day,
       CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
            WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
            WHEN 8 THEN '食品' ELSE '其他' END AS category_name,
       count(*) AS orders, sum(price) AS revenue
FROM order_events o LEFT JOIN c ON o.product_id = c.item_id LEFT JOIN category_dim d ON c.category_id = d.sub_category_id
WHERE order_time IS NOT NULL GROUP BY 1, 2
"""
