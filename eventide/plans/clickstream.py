"""Click-stream analytics over ``behavior_log``: purchases per window, categories,
visitors, sessions, per-user activity and top items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds, window_start
from eventide.operators.lookup import lookup_join
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.sources.tables import ARRIVAL_ORDER, MESSAGE_ID, distinct_messages, exactly, read_table

HOUR = 3600
SLICE = 600

# Top-level category names by parent_category_id; every other parent, a missing parent and a
# category absent from the dimension are "other".
CATEGORY_NAMES = {
    1: "服饰鞋包",  # apparel, shoes, bags
    2: "家装家饰",  # home furnishing
    3: "家电",  # appliances
    4: "美妆",  # beauty
    5: "母婴",  # mother and baby
    6: "3C数码",  # electronics
    7: "运动户外",  # sports, outdoors
    8: "食品",  # food
}
OTHER_CATEGORY = "其他"  # other


def clicks(spark: SparkSession, base: str) -> DataFrame:
    """The click log as delivered (replayed copies included)."""
    return read_table(spark, base, "behavior_log")


def category_name(parent: str | Column) -> Column:
    """Top-level category name of a parent category id; anything else is 'other'."""
    p = F.col(parent) if isinstance(parent, str) else parent
    expr = None
    for key, name in CATEGORY_NAMES.items():
        expr = (F.when(p == F.lit(key), F.lit(name)) if expr is None else expr.when(p == F.lit(key), F.lit(name)))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


# ---------------------------------------------------------------------------- purchases


def hourly_buys(log: DataFrame) -> DataFrame:
    """Purchases per epoch-aligned hour of event time, late rows in their own window."""
    buys = distinct_messages(log.where(exactly("behavior", "buy") & F.col("ts").isNotNull()), "ts")
    return (
        buys.groupBy(window_start("ts", HOUR).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("buy_cnt"))
        .select("window_start", F.hour("window_start").cast("long").alias("hour_of_day"), "buy_cnt")
    )


def buys_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per hourly window with the window's hour of day."""
    return hourly_buys(clicks(spark, base))


def named_buys(log: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct purchase messages with the top-level category name of their category."""
    buys = distinct_messages(log.where(exactly("behavior", "buy")), "category_id", "user_id", "item_id", "ts")
    joined = lookup_join(buys, dim, buys["category_id"] == dim["sub_category_id"], "left")
    return joined.withColumn("category_name", category_name("parent_category_id")).drop(
        "sub_category_id", "parent_category_id"
    )


def category_buys(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per top-level category name, looking categories up in the dimension."""
    named = named_buys(clicks(spark, base), read_table(spark, base, "category_dim"))
    return named.groupBy("category_name").agg(F.count(F.lit(1)).alias("buy_cnt"))


def item_buys_per_10s(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per item in ten-second windows of arrival (processing) time."""
    log = clicks(spark, base)
    buys = distinct_messages(log.where(exactly("behavior", "buy")), "item_id", "proc_ts")
    return (
        buys.groupBy("item_id", window_start("proc_ts", 10).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("buy_cnt"))
        .select("item_id", "window_start", plus_seconds("window_start", 10).alias("window_end"), "buy_cnt")
    )


def behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per behavior value exactly as stored (null is one group)."""
    msgs = distinct_messages(clicks(spark, base), "behavior")
    return msgs.groupBy("behavior").agg(F.count(F.lit(1)).alias("cnt"))


# ---------------------------------------------------------------------------- visitors


def daily_visitors(log: DataFrame) -> DataFrame:
    """Distinct visitors so far each day at every ten-minute label holding rows.

    Each user's first label of the day is found by an aggregate (no per-user sort), new users
    are counted per label, and a running sum runs over the at most 144 labels of each day.
    """
    rows = log.where(F.col("ts").isNotNull()).select(
        F.to_date("ts").alias("day"),
        F.concat(F.substring(F.date_format("ts", "HH:mm"), 1, 4), F.lit("0")).alias("time_str"),
        "user_id",
    )
    labels = rows.select("day", "time_str").distinct()
    firsts = (
        rows.groupBy("day", "user_id").agg(F.min("time_str").alias("time_str"))
        .groupBy("day", "time_str").agg(F.count(F.lit(1)).alias("new_users"))
    )
    per_label = labels.join(firsts, ["day", "time_str"], "left")
    w = Window.partitionBy("day").orderBy("time_str").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_label.select(
        "day", "time_str", F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("long").alias("uv")
    )


def cumulative_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors so far today at each ten-minute label; resets daily."""
    return daily_visitors(clicks(spark, base))


def running_distinct_users(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Exact running count of distinct users in arrival order, one value per message.

    Each user's first message comes from an aggregate (partial per task, so a hot user
    costs nothing extra). The count at a message is the number of first messages up to it:
    a running sum over the messages (weight 0) and the first messages (weight 1, placed
    just before the message they are).
    """
    msgs = distinct_messages(clicks(spark, base), "proc_ts", "user_id")
    firsts = msgs.groupBy("user_id").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("f")).select(
        "f.*", F.lit(0).alias("__kind"), F.lit(1).alias("__weight")
    )
    rows = msgs.select(*ARRIVAL_ORDER, F.lit(1).alias("__kind"), F.lit(0).alias("__weight"))
    both = rows.unionByName(firsts)
    order = [F.col(c) for c in ARRIVAL_ORDER] + [F.col("__kind")]
    out = running(both, [], order, micros("proc_ts"), [Run("uv", "sum", F.col("__weight"))], target_rows)
    return out.where(F.col("__kind") == F.lit(1)).select(*MESSAGE_ID, "proc_ts", F.col("uv").cast("long").alias("uv"))


# ---------------------------------------------------------------------------- windows


def user_hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    """One reduced row per user and hour: events and purchases, stamped with the window end."""
    msgs = distinct_messages(clicks(spark, base).where(F.col("ts").isNotNull()), "user_id", "ts", "behavior")
    return (
        msgs.groupBy("user_id", window_start("ts", HOUR).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(exactly("behavior", "buy")).alias("buys"))
        .select("user_id", "window_start", plus_seconds("window_start", HOUR).alias("window_end"), "events", "buys")
    )


def minute_event_totals(spark: SparkSession, base: str) -> DataFrame:
    """Unkeyed one-minute windows over the whole click stream."""
    msgs = distinct_messages(clicks(spark, base).where(F.col("ts").isNotNull()), "user_id", "ts", "behavior")
    return msgs.groupBy(window_start("ts", 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(exactly("behavior", "buy")).alias("buys"),
    )


def top_item_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per hourly window the most viewed item (smallest id on ties) and its views."""
    views = distinct_messages(
        clicks(spark, base).where(exactly("behavior", "pv") & F.col("ts").isNotNull()), "item_id", "ts"
    )
    per_item = views.groupBy(window_start("ts", HOUR).alias("window_start"), "item_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    best = per_item.groupBy("window_start").agg(
        F.min_by(F.struct("item_id", "views"), F.struct((-F.col("views")).alias("v"), F.col("item_id").alias("i"))).alias("b")
    )
    return best.select("window_start", F.col("b.item_id").alias("item_id"), F.col("b.views").alias("views"))


def sliding_item_views(spark: SparkSession, base: str) -> DataFrame:
    """Views per item in one-hour windows sliding every ten minutes.

    Views are counted per ten-minute slice first. Each window then comes from its first slice with
    views, which sees the counts of the slices after it, so no view is copied into six windows."""
    views = distinct_messages(
        clicks(spark, base).where(exactly("behavior", "pv") & F.col("ts").isNotNull()), "item_id", "ts"
    )
    slices = views.groupBy("item_id", F.unix_seconds(window_start("ts", SLICE)).alias("slice")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item_id").orderBy("slice")
    following = F.collect_list(F.struct("slice", "n")).over(order.rangeBetween(0, HOUR - SLICE))
    first_start = F.greatest(F.col("slice") - (HOUR - SLICE), F.lag("slice").over(order) + SLICE)
    starts = slices.select("item_id", following.alias("following"), F.sequence(first_start, "slice", F.lit(SLICE).cast("long")).alias("starts"))
    inside = F.filter("following", lambda x: x["slice"] < F.col("start") + HOUR)
    return starts.select("item_id", "following", F.explode("starts").alias("start")).select(
        "item_id",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + HOUR).alias("window_end"),
        F.aggregate(inside, F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("views"),
    )


def daily_local_user_events(spark: SparkSession, base: str) -> DataFrame:
    """Events per user and local (UTC+8) calendar day: day windows starting 16:00 UTC."""
    msgs = distinct_messages(clicks(spark, base).where(F.col("ts").isNotNull()), "user_id", "ts")
    ws = window_start("ts", 24 * HOUR, offset_seconds=16 * HOUR)
    return (
        msgs.groupBy("user_id", ws.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "user_id",
            F.to_date(F.col("window_start") + F.make_dt_interval(hours=F.lit(8))).alias("local_day"),
            "window_start",
            "events",
        )
    )


def user_hour_item_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each user's whole hour of clicks handed to a window function: ordered items and
    behaviors with the window bounds."""
    msgs = distinct_messages(
        clicks(spark, base).where(F.col("ts").isNotNull()), "user_id", "ts", "item_id", "behavior"
    )
    grouped = msgs.groupBy("user_id", window_start("ts", HOUR).alias("window_start")).agg(
        F.array_sort(F.collect_list(F.struct("ts", "kafka_partition", "kafka_offset", "item_id", "behavior"))).alias("r")
    )
    return grouped.select(
        "user_id",
        "window_start",
        plus_seconds("window_start", HOUR).alias("window_end"),
        F.transform("r", lambda x: x["item_id"]).alias("items"),
        F.transform("r", lambda x: x["behavior"]).alias("behaviors"),
    )


def hourly_behavior_paths(spark: SparkSession, base: str) -> DataFrame:
    """How often each path through the shop is taken. A path is all behaviors of one user in
    one hour, as stored, appended to an empty string in event order."""
    log = clicks(spark, base).where(F.col("ts").isNotNull() & F.col("behavior").isNotNull())
    steps = F.array_sort(F.collect_list(F.struct("ts", "kafka_partition", "kafka_offset", "behavior")))
    paths = distinct_messages(log, "user_id", "ts", "behavior").groupBy("user_id", window_start("ts", HOUR)).agg(
        F.array_join(F.transform(steps, lambda x: x["behavior"]), "").alias("path")
    )
    # Counted per user first, so a path that most users take is spread over many tasks.
    per_user = paths.groupBy("path", "user_id").agg(F.count(F.lit(1)).alias("hours"))
    return per_user.groupBy("path").agg(F.sum("hours").alias("user_hours"), F.count(F.lit(1)).alias("users"))


def user_sessions(spark: SparkSession, base: str, gap_minutes: int = 30, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Sessions per user split by more than ``gap_minutes`` of inactivity.

    A session starts where the previous message of the user is more than the gap earlier;
    session numbers are a running count of starts. Both steps are running aggregates, so a
    user with a huge share of the stream is cut into time chunks instead of one task.
    """
    msgs = distinct_messages(clicks(spark, base).where(F.col("ts").isNotNull()), "user_id", "ts", "behavior")
    order = [F.col("ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    prev = running(msgs, ["user_id"], order, micros("ts"), [Run("_prev", "last", F.col("ts"), inclusive=False)], target_rows)
    starts = prev.withColumn(
        "_start",
        (F.col("_prev").isNull() | (F.col("ts") > plus_seconds("_prev", gap_minutes * 60))).cast("long"),
    )
    numbered = running(starts, ["user_id"], order, micros("ts"), [Run("_session", "sum", F.col("_start"))], target_rows)
    return (
        numbered.groupBy("user_id", "_session")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("_last"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(exactly("behavior", "buy")).alias("buys"),
        )
        .select("user_id", "session_start", plus_seconds("_last", gap_minutes * 60).alias("session_end"), "events", "buys")
    )


def every_10th_event_per_user(spark: SparkSession, base: str, n: int = 10, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One endless window per user emitted every ``n`` messages without clearing."""
    msgs = distinct_messages(clicks(spark, base), "user_id", "proc_ts", "behavior")
    order = [F.col(c) for c in ARRIVAL_ORDER]
    out = running(
        msgs,
        ["user_id"],
        order,
        micros("proc_ts"),
        [Run("n", "count"), Run("buys", "sum", exactly("behavior", "buy").cast("long"))],
        target_rows,
    )
    return out.where(F.pmod(F.col("n"), F.lit(n)) == 0).select(
        "user_id", F.col("n").cast("long").alias("n"), F.col("buys").cast("long").alias("buys"), F.col("proc_ts").alias("last_proc_ts")
    )


def first_seen_user_items(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Write-if-absent lookup per (user, item) in arrival order: the stored behavior the
    lookup sees (the pair's first message's) and whether this message is the first."""
    msgs = distinct_messages(clicks(spark, base), "user_id", "item_id", "proc_ts", "behavior")
    order = [F.col(c) for c in ARRIVAL_ORDER]
    out = running(
        msgs,
        ["user_id", "item_id"],
        order,
        micros("proc_ts"),
        [Run("_before", "count", inclusive=False), Run("_first_behavior", "first", F.col("behavior"), inclusive=False)],
        target_rows,
    )
    is_first = F.col("_before") == F.lit(0)
    return out.select(
        *MESSAGE_ID,
        "user_id",
        "item_id",
        F.when(is_first, F.lit(None).cast("string")).otherwise(F.col("_first_behavior")).alias("previous"),
        is_first.alias("is_first"),
    )


def behavior_count_changelog(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The per-behavior count as a retract changelog: '+I' for the first message of a group,
    then a '-U' (old count) and '+U' (new count) pair for each later one."""
    msgs = distinct_messages(clicks(spark, base), "proc_ts", "behavior")
    order = [F.col(c) for c in ARRIVAL_ORDER]
    counted = running(
        msgs.withColumn("_b", F.coalesce(F.col("behavior"), F.lit("\u0000null"))).withColumn("_bn", F.col("behavior").isNull()),
        ["_b", "_bn"],
        order,
        micros("proc_ts"),
        [Run("n", "count")],
        target_rows,
    )
    entries = F.when(
        F.col("n") == F.lit(1), F.array(F.struct(F.lit(1).alias("part"), F.lit("+I").alias("op"), F.col("n").alias("cnt")))
    ).otherwise(
        F.array(
            F.struct(F.lit(0).alias("part"), F.lit("-U").alias("op"), (F.col("n") - F.lit(1)).alias("cnt")),
            F.struct(F.lit(1).alias("part"), F.lit("+U").alias("op"), F.col("n").alias("cnt")),
        )
    )
    return counted.select(*MESSAGE_ID, "behavior", F.explode(entries).alias("e")).select(
        *MESSAGE_ID, F.col("e.part").alias("part"), F.col("e.op").alias("op"), "behavior", F.col("e.cnt").cast("long").alias("cnt")
    )


def split_by_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Tag each delivered row with every named output it belongs to, one row per branch."""
    log = clicks(spark, base)
    b = F.col("behavior")
    known = b.isin("buy", "pv", "cart", "fav")
    tags = F.array(
        F.when(b == F.lit("buy"), F.lit("buys")),
        F.when(b == F.lit("pv"), F.lit("browse")),
        F.when(b.isin("cart", "fav"), F.lit("intent")),
        F.when(F.col("category_id").isNull(), F.lit("no_category")),
        F.when(b.isNull() | ~known, F.lit("rejected")),
    )
    return log.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("branch"), *MESSAGE_ID, "user_id", "item_id", "behavior")


def branch(tagged: DataFrame, name: str) -> DataFrame:
    """One named output of ``split_by_behavior``."""
    return tagged.where(F.col("branch") == F.lit(name)).drop("branch")


def behavior_category_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its parent category from the dimension; a miss gives null.

    The dimension can be scanned, so the per-row lookup becomes one left join; the timeout
    fallback of a remote lookup service (the smallest bigint) never applies to it.
    """
    msgs = distinct_messages(clicks(spark, base), "user_id", "item_id", "category_id")
    dim = read_table(spark, base, "category_dim")
    joined = lookup_join(msgs, dim, msgs["category_id"] == dim["sub_category_id"], "left")
    return joined.select(*MESSAGE_ID, "user_id", "item_id", "category_id", "parent_category_id")


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the visitors first seen on a day are active again each number of days later."""
    rows = clicks(spark, base).where(F.col("ts").isNotNull())
    days = rows.groupBy("user_id").agg(F.collect_set(F.to_date("ts")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is active on their first day, so no later day has more users.
    return counts.withColumn("new_users", F.max("users").over(Window.partitionBy("first_day")))


def clicks_without_retries(spark: SparkSession, base: str) -> DataFrame:
    """Each click once, as it first arrived, with the number of messages that delivered it.
    Producers send some clicks again under a new offset. A click without a time is never a retry."""
    # One shuffle serves both steps: equal messages and retries share these columns.
    messages = clicks(spark, base).repartition("user_id", "item_id", "ts").distinct()
    own = [F.when(F.col("ts").isNull(), F.col(c)).alias(f"own_{c}") for c in MESSAGE_ID]
    click = ["user_id", "item_id", "category_id", "behavior", "ts"]
    grouped = messages.groupBy(*click, *own).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return grouped.select(*click, *[f"first.{c}" for c in ARRIVAL_ORDER], "deliveries")


# ---------------------------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, tables as views under their names) stating what some of the
# jobs above return; tests compare the jobs with them.

HOURLY_BUYS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, ts FROM behavior_log
           WHERE behavior = 'buy' AND ts IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
       CAST(hour(to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600)) AS BIGINT) AS hour_of_day,
       count(*) AS buy_cnt
FROM m GROUP BY 1, 2
"""

CATEGORY_BUYS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, category_id FROM behavior_log WHERE behavior = 'buy')
SELECT CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
            WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
            WHEN 8 THEN '食品' ELSE '其他' END AS category_name,
       count(*) AS buy_cnt
FROM m LEFT JOIN category_dim d ON m.category_id = d.sub_category_id
GROUP BY 1
"""

HOURLY_BEHAVIOR_PATHS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts, behavior FROM behavior_log
           WHERE ts IS NOT NULL AND behavior IS NOT NULL),
p AS (SELECT user_id, string_agg(behavior, '' ORDER BY ts, kafka_partition, kafka_offset) AS path
      FROM m GROUP BY user_id, floor(epoch_us(ts) / 3600000000))
SELECT path, count(*) AS user_hours, count(DISTINCT user_id) AS users FROM p GROUP BY path
"""

ITEM_BUYS_PER_10S_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, item_id, proc_ts FROM behavior_log WHERE behavior = 'buy')
SELECT item_id, to_timestamp(floor(epoch_us(proc_ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(proc_ts) / 10000000) * 10 + 10) AS window_end, count(*) AS buy_cnt
FROM m GROUP BY 1, 2, 3
"""

BEHAVIOR_COUNTS_SQL = """
SELECT behavior, count(*) AS cnt
FROM (SELECT DISTINCT kafka_partition, kafka_offset, behavior FROM behavior_log) GROUP BY behavior
"""

CUMULATIVE_VISITORS_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS day,
                  substr(strftime(ts, '%H:%M'), 1, 4) || '0' AS time_str, user_id
           FROM behavior_log WHERE ts IS NOT NULL),
labels AS (SELECT DISTINCT day, time_str FROM r)
SELECT l.day, l.time_str,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.day = l.day AND r.time_str <= l.time_str) AS uv
FROM labels l
"""

USER_HOURLY_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts, behavior FROM behavior_log WHERE ts IS NOT NULL)
SELECT user_id, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600 + 3600) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM m GROUP BY 1, 2, 3
"""

MINUTE_EVENT_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts, behavior FROM behavior_log WHERE ts IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM m GROUP BY 1
"""

TOP_ITEM_PER_HOUR_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, item_id, ts FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL),
c AS (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start, item_id, count(*) AS views
      FROM m GROUP BY 1, 2)
SELECT window_start, item_id, views FROM c
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) = 1
"""

SLIDING_ITEM_VIEWS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, item_id, ts FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL),
s AS (SELECT item_id, floor(epoch_us(ts) / 600000000) * 600 - k * 600 AS ws
      FROM m, range(0, 6) t(k))
SELECT item_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, count(*) AS views
FROM s GROUP BY 1, 2, 3
"""

DAILY_LOCAL_USER_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts FROM behavior_log WHERE ts IS NOT NULL),
w AS (SELECT user_id, floor((epoch_us(ts) - 57600000000) / 86400000000) * 86400 + 57600 AS ws FROM m)
SELECT user_id, CAST(to_timestamp(ws + 28800) AS DATE) AS local_day, to_timestamp(ws) AS window_start,
       count(*) AS events
FROM w GROUP BY 1, 2, 3
"""

USER_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, ts, behavior FROM behavior_log WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, sid
"""

EVERY_10TH_EVENT_PER_USER_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, proc_ts, behavior FROM behavior_log),
r AS (SELECT user_id, proc_ts,
             row_number() OVER w AS n,
             sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS buys
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY proc_ts, kafka_partition, kafka_offset))
SELECT user_id, n, CAST(buys AS BIGINT) AS buys, proc_ts AS last_proc_ts FROM r WHERE n % 10 = 0
"""

FIRST_SEEN_USER_ITEMS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, proc_ts, behavior FROM behavior_log),
r AS (SELECT *, row_number() OVER w AS n, first_value(behavior) OVER w AS fb
      FROM m WINDOW w AS (PARTITION BY user_id, item_id ORDER BY proc_ts, kafka_partition, kafka_offset))
SELECT kafka_partition, kafka_offset, user_id, item_id,
       CASE WHEN n = 1 THEN NULL ELSE fb END AS previous, n = 1 AS is_first
FROM r
"""

RUNNING_DISTINCT_USERS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, proc_ts FROM behavior_log),
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY proc_ts, kafka_partition, kafka_offset) = 1
                     THEN 1 ELSE 0 END AS first FROM m)
SELECT kafka_partition, kafka_offset, proc_ts,
       CAST(sum(first) OVER (ORDER BY proc_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
FROM f
"""

BEHAVIOR_COUNT_CHANGELOG_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, proc_ts, behavior FROM behavior_log),
n AS (SELECT *, row_number() OVER (PARTITION BY behavior ORDER BY proc_ts, kafka_partition, kafka_offset) AS n FROM m)
SELECT kafka_partition, kafka_offset, 1 AS part, '+I' AS op, behavior, n AS cnt FROM n WHERE n = 1
UNION ALL SELECT kafka_partition, kafka_offset, 0, '-U', behavior, n - 1 FROM n WHERE n > 1
UNION ALL SELECT kafka_partition, kafka_offset, 1, '+U', behavior, n FROM n WHERE n > 1
"""

SPLIT_BY_BEHAVIOR_SQL = """
SELECT 'buys' AS branch, kafka_partition, kafka_offset, user_id, item_id, behavior FROM behavior_log WHERE behavior = 'buy'
UNION ALL SELECT 'browse', kafka_partition, kafka_offset, user_id, item_id, behavior FROM behavior_log WHERE behavior = 'pv'
UNION ALL SELECT 'intent', kafka_partition, kafka_offset, user_id, item_id, behavior FROM behavior_log WHERE behavior IN ('cart', 'fav')
UNION ALL SELECT 'no_category', kafka_partition, kafka_offset, user_id, item_id, behavior FROM behavior_log WHERE category_id IS NULL
UNION ALL SELECT 'rejected', kafka_partition, kafka_offset, user_id, item_id, behavior FROM behavior_log
          WHERE behavior IS NULL OR behavior NOT IN ('buy', 'pv', 'cart', 'fav')
"""

BEHAVIOR_CATEGORY_ENRICH_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, item_id, category_id FROM behavior_log)
SELECT m.kafka_partition, m.kafka_offset, m.user_id, m.item_id, m.category_id, d.parent_category_id
FROM m LEFT JOIN category_dim d ON m.category_id = d.sub_category_id
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_log WHERE ts IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users, any_value(new_users) AS new_users
FROM a JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY 1, 2
"""

CLICKS_WITHOUT_RETRIES_SQL = """
WITH m AS (SELECT DISTINCT * FROM behavior_log),
r AS (SELECT *, row_number() OVER w AS nr, count(*) OVER (PARTITION BY user_id, item_id, category_id, behavior, ts,
                CASE WHEN ts IS NULL THEN (kafka_partition, kafka_offset) END) AS deliveries
      FROM m WINDOW w AS (PARTITION BY user_id, item_id, category_id, behavior, ts,
                CASE WHEN ts IS NULL THEN (kafka_partition, kafka_offset) END ORDER BY proc_ts, kafka_partition, kafka_offset))
SELECT user_id, item_id, category_id, behavior, ts, proc_ts, kafka_partition, kafka_offset, deliveries FROM r WHERE nr = 1
"""
