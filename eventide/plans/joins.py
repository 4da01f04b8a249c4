"""Window joins, co-groups and rule matching over the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import plus_seconds, window_start
from eventide.operators.joins import as_of_join
from eventide.operators.running import DEFAULT_TARGET_ROWS
from eventide.sources.tables import MESSAGE_ID, distinct_messages, exactly, read_table

TEN_MINUTES = 600


def _side(log: DataFrame, behavior: str, prefix: str) -> DataFrame:
    msgs = distinct_messages(log.where(exactly("behavior", behavior) & F.col("ts").isNotNull()), "user_id", "item_id", "ts")
    return msgs.select(
        "user_id",
        window_start("ts", TEN_MINUTES).alias("window_start"),
        F.col("kafka_partition").alias(f"{prefix}_partition"),
        F.col("kafka_offset").alias(f"{prefix}_offset"),
        F.col("item_id").alias(f"{prefix}_item"),
    )


PAIR_COLUMNS = ["user_id", "window_start", "view_partition", "view_offset", "view_item", "buy_partition", "buy_offset", "buy_item"]


def view_buy_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Each user's views paired with their purchases in the same ten-minute window."""
    log = read_table(spark, base, "behavior_log")
    views, buys = _side(log, "pv", "view"), _side(log, "buy", "buy")
    return views.join(buys, ["user_id", "window_start"], "inner").select(*PAIR_COLUMNS)


def view_buy_window_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer window join of views and purchases, keeping unmatched rows of both.

    Written as the inner pairs plus each side's unmatched rows (anti joins): adaptive
    execution can split a hot user's partition in inner and anti joins, not in a full
    outer join.
    """
    log = read_table(spark, base, "behavior_log")
    views, buys = _side(log, "pv", "view"), _side(log, "buy", "buy")
    keys = ["user_id", "window_start"]
    pairs = views.join(buys, keys, "inner").select(*PAIR_COLUMNS)
    lonely_views = views.join(buys.select(*keys).distinct(), keys, "left_anti")
    lonely_buys = buys.join(views.select(*keys).distinct(), keys, "left_anti")
    return pairs.unionByName(lonely_views, allowMissingColumns=True).unionByName(
        lonely_buys, allowMissingColumns=True
    ).select(*PAIR_COLUMNS)


def view_buy_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per user and ten-minute window, all viewed and all purchased items side by side."""
    log = read_table(spark, base, "behavior_log")
    views = _side(log, "pv", "view").select("user_id", "window_start", F.col("view_item").alias("item"), F.lit(0).alias("side"))
    buys = _side(log, "buy", "buy").select("user_id", "window_start", F.col("buy_item").alias("item"), F.lit(1).alias("side"))
    return views.unionByName(buys).groupBy("user_id", "window_start").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == 0, F.col("item")))).alias("view_items"),
        F.array_sort(F.collect_list(F.when(F.col("side") == 1, F.col("item")))).alias("buy_items"),
    )


def _rule_matches(spark: SparkSession, base: str, target_rows: int) -> DataFrame:
    log = read_table(spark, base, "behavior_log")
    msgs = distinct_messages(log.where(F.col("category_id").isNotNull()), "category_id", "user_id", "proc_ts")
    rules = read_table(spark, base, "rule_updates")
    return as_of_join(msgs, rules, "category_id", "proc_ts", "received_at", "seq", ["payload"], target_rows)


def rules_as_of_join(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each message matched to the latest rule of its category received at or before it;
    messages with no rule yet are dropped."""
    m = _rule_matches(spark, base, target_rows)
    return m.where(F.col("__match").isNotNull()).select(
        *MESSAGE_ID, "category_id", "user_id", F.col("__match.__seq").alias("rule_seq"), F.col("__match.payload").alias("payload")
    )


def rules_keyed_timeout(spark: SparkSession, base: str, delay_seconds: int = 10, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Keyed rule matching where every message also sets a timer ``delay_seconds`` after
    its arrival that fires whether it matched or not."""
    m = _rule_matches(spark, base, target_rows)
    kinds = F.array(
        F.when(F.col("__match").isNotNull(), F.struct(
            F.lit("match").alias("kind"), F.col("proc_ts").alias("at"),
            F.col("__match.__seq").alias("rule_seq"), F.col("__match.payload").alias("payload"))),
        F.struct(F.lit("timer").alias("kind"), plus_seconds("proc_ts", delay_seconds).alias("at"),
                 F.lit(None).cast("long").alias("rule_seq"), F.lit(None).cast("string").alias("payload")),
    )
    return m.select(*MESSAGE_ID, "category_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k")).select(
        *MESSAGE_ID, "category_id", "k.kind", "k.at", "k.rule_seq", "k.payload"
    )


# ---------------------------------------------------------------------------- reference SQL

_SIDES = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, ts, behavior FROM behavior_log WHERE ts IS NOT NULL),
v AS (SELECT user_id, to_timestamp(floor(epoch_us(ts) / 600000000) * 600) AS window_start,
             kafka_partition AS view_partition, kafka_offset AS view_offset, item_id AS view_item FROM m WHERE behavior = 'pv'),
b AS (SELECT user_id, to_timestamp(floor(epoch_us(ts) / 600000000) * 600) AS window_start,
             kafka_partition AS buy_partition, kafka_offset AS buy_offset, item_id AS buy_item FROM m WHERE behavior = 'buy')
"""

VIEW_BUY_WINDOW_JOIN_SQL = _SIDES + """
SELECT v.user_id, v.window_start, view_partition, view_offset, view_item, buy_partition, buy_offset, buy_item
FROM v JOIN b ON v.user_id = b.user_id AND v.window_start = b.window_start
"""

VIEW_BUY_WINDOW_OUTER_JOIN_SQL = _SIDES + """
SELECT coalesce(v.user_id, b.user_id) AS user_id, coalesce(v.window_start, b.window_start) AS window_start,
       view_partition, view_offset, view_item, buy_partition, buy_offset, buy_item
FROM v FULL OUTER JOIN b ON v.user_id = b.user_id AND v.window_start = b.window_start
"""

VIEW_BUY_COGROUP_SQL = _SIDES + """
, u AS (SELECT user_id, window_start, view_item AS item, 0 AS side FROM v
        UNION ALL SELECT user_id, window_start, buy_item, 1 FROM b)
SELECT user_id, window_start,
       coalesce(list_sort(list(item) FILTER (WHERE side = 0)), []) AS view_items,
       coalesce(list_sort(list(item) FILTER (WHERE side = 1)), []) AS buy_items
FROM u GROUP BY user_id, window_start
"""

_RULES = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, category_id, user_id, proc_ts FROM behavior_log
           WHERE category_id IS NOT NULL),
r AS (SELECT m.*, (SELECT {'seq': seq, 'payload': payload} FROM rule_updates u
                   WHERE u.category_id = m.category_id AND u.received_at <= m.proc_ts
                   ORDER BY received_at DESC, seq DESC LIMIT 1) AS rule FROM m)
"""

RULES_AS_OF_JOIN_SQL = _RULES + """
SELECT kafka_partition, kafka_offset, category_id, user_id, rule.seq AS rule_seq, rule.payload AS payload
FROM r WHERE rule IS NOT NULL
"""

RULES_KEYED_TIMEOUT_SQL = _RULES + """
SELECT kafka_partition, kafka_offset, category_id, 'match' AS kind, proc_ts AS at, rule.seq AS rule_seq, rule.payload AS payload
FROM r WHERE rule IS NOT NULL
UNION ALL
SELECT kafka_partition, kafka_offset, category_id, 'timer', proc_ts + INTERVAL 10 SECOND, NULL, NULL FROM r
"""
