"""Jobs over ``kv_writes``, the ordered log of writes to a key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus_seconds
from eventide.operators import kv
from eventide.operators.running import DEFAULT_TARGET_ROWS, Run, running
from eventide.sources.tables import read_table

AS_OF = "2025-11-17 00:00:00"


def writes(spark: SparkSession, base: str) -> DataFrame:
    """The ordered log of key-value store writes."""
    return read_table(spark, base, "kv_writes")


def kv_string_latest(spark: SparkSession, base: str) -> DataFrame:
    """The value each string key holds after all writes: last write wins."""
    return kv.string_values(writes(spark, base))


def kv_hash_merge(spark: SparkSession, base: str) -> DataFrame:
    """Hash writes merged field by field; each field keeps its latest value."""
    return kv.hash_values(writes(spark, base)).where(F.size("fields") > 0)


def kv_list_push(spark: SparkSession, base: str) -> DataFrame:
    """List writes pushed element by element to the front: newest first."""
    return kv.list_values(writes(spark, base))


def kv_set_union(spark: SparkSession, base: str) -> DataFrame:
    """The union of all members written to each set key, sorted."""
    return kv.set_values(writes(spark, base))


def kv_changelog_apply(spark: SparkSession, base: str) -> DataFrame:
    """The store after applying the whole log as a changelog."""
    return kv.apply_changelog(writes(spark, base))


def kv_list_members(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of each list or set write, as a flat map does."""
    w = writes(spark, base).where(F.col("list_value").isNotNull())
    return w.select("seq", "redis_key", F.posexplode("list_value").alias("pos", "member")).select(
        "seq", "redis_key", F.col("pos").cast("int").alias("pos"), "member"
    )


def kv_ttl_live_values(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """String values still live at ``as_of``: the key's last write at or before it, unless
    its time-to-live (renewed by every write) ran out at or before ``as_of``."""
    cutoff = F.to_timestamp(F.lit(as_of))
    w = writes(spark, base).where(
        (F.col("value_type") == F.lit("string")) & F.col("op").isin(*kv.WRITES) & (F.col("write_ts") <= cutoff)
    )
    last = w.groupBy("redis_key").agg(F.max_by(F.struct("str_value", "write_ts", "ttl_s"), "seq").alias("w"))
    expires = F.when(F.col("w.ttl_s") > 0, plus_seconds("w.write_ts", F.col("w.ttl_s")))
    return last.select("redis_key", F.col("w.str_value").alias("value"), expires.alias("expires_at")).where(
        F.col("expires_at").isNull() | (F.col("expires_at") > cutoff)
    )


def key_live_periods(spark: SparkSession, base: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Periods each key stays alive when every write extends it by its own ttl (sessions
    with a per-row gap): writes whose covers overlap or touch form one period."""
    w = writes(spark, base).where(F.col("ttl_s") > 0).withColumn("__end", plus_seconds("write_ts", F.col("ttl_s")))
    order = [F.col("write_ts"), F.col("seq")]
    reach = running(w, ["redis_key"], order, micros("write_ts"), [Run("__reach", "max", F.col("__end"), inclusive=False)], target_rows)
    starts = reach.withColumn("__new", (F.col("__reach").isNull() | (F.col("write_ts") > F.col("__reach"))).cast("long"))
    numbered = running(starts, ["redis_key"], order, micros("write_ts"), [Run("__period", "sum", F.col("__new"))], target_rows)
    return numbered.groupBy("redis_key", "__period").agg(
        F.min("write_ts").alias("period_start"), F.max("__end").alias("period_end"), F.count(F.lit(1)).alias("writes")
    ).drop("__period")


def kv_lookup_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the store's values for its user's keys 'u:<user_id>:last_item'
    (string, null on a miss) and 'u:<user_id>:recent' (list, empty on a miss)."""
    orders = read_table(spark, base, "order_events")
    store = kv.apply_changelog(writes(spark, base))
    # Only ids in plain decimal form: 'u:007:recent' is no key of user 7.
    pattern = r"^u:(0|-?[1-9][0-9]*):(last_item|recent)\z"
    parts = F.regexp_extract("redis_key", pattern, 1)
    kind = F.regexp_extract("redis_key", pattern, 2)
    per_user = (
        store.where(kind != F.lit(""))
        .withColumn("user_id", parts.try_cast("long"))
        .withColumn("kind", kind)
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.col("kind") == "last_item", F.col("str_value"))).alias("last_item"),
            F.first(F.when(F.col("kind") == "recent", F.col("list_value")), ignorenulls=True).alias("recent"),
        )
    )
    joined = orders.join(per_user, "user_id", "left")
    return joined.select(
        "order_uid", "user_id", "last_item", F.coalesce("recent", F.array().cast("array<string>")).alias("recent")
    )


# ---------------------------------------------------------------------------- reference SQL

KV_STRING_LATEST_SQL = """
SELECT redis_key, arg_max(str_value, seq) AS value, max(seq) AS last_seq FROM kv_writes
WHERE value_type = 'string' AND op IN ('+I', '+U') GROUP BY redis_key
"""

KV_SET_UNION_SQL = """
WITH m AS (SELECT redis_key, unnest(list_value) AS member FROM kv_writes
           WHERE value_type = 'set' AND op IN ('+I', '+U') AND list_value IS NOT NULL)
SELECT redis_key, list_sort(list(DISTINCT member)) AS members FROM m WHERE member IS NOT NULL GROUP BY redis_key
"""

KV_LIST_PUSH_SQL = """
WITH e AS (SELECT redis_key, seq, unnest(list_value) AS item, unnest(range(len(list_value))) AS pos FROM kv_writes
           WHERE value_type = 'list' AND op IN ('+I', '+U') AND list_value IS NOT NULL)
SELECT redis_key, list(item ORDER BY seq DESC, pos DESC) AS items FROM e WHERE item IS NOT NULL GROUP BY redis_key
"""

KV_HASH_MERGE_SQL = """
WITH f AS (SELECT redis_key, seq, unnest(map_keys(hash_value)) AS field, unnest(map_values(hash_value)) AS value
           FROM kv_writes WHERE value_type = 'hash' AND op IN ('+I', '+U') AND hash_value IS NOT NULL),
l AS (SELECT redis_key, field, arg_max(value, seq) AS value FROM f GROUP BY 1, 2)
SELECT redis_key, map_from_entries(list({'k': field, 'v': value})) AS fields FROM l GROUP BY redis_key
"""

KV_LIST_MEMBERS_SQL = """
SELECT seq, redis_key, CAST(unnest(range(len(list_value))) AS INTEGER) AS pos, unnest(list_value) AS member
FROM kv_writes WHERE list_value IS NOT NULL AND len(list_value) > 0
"""

KV_TTL_LIVE_VALUES_SQL = """
WITH w AS (SELECT * FROM kv_writes WHERE value_type = 'string' AND op IN ('+I', '+U')
           AND write_ts <= TIMESTAMPTZ '2025-11-17 00:00:00+00'),
l AS (SELECT redis_key, arg_max(str_value, seq) AS value, arg_max(write_ts, seq) AS wts, arg_max(ttl_s, seq) AS ttl FROM w GROUP BY 1)
SELECT redis_key, value, CASE WHEN ttl > 0 THEN wts + to_seconds(ttl) END AS expires_at FROM l
WHERE ttl <= 0 OR wts + to_seconds(ttl) > TIMESTAMPTZ '2025-11-17 00:00:00+00'
"""

KEY_LIVE_PERIODS_SQL = """
WITH w AS (SELECT redis_key, seq, write_ts, write_ts + to_seconds(ttl_s) AS e FROM kv_writes WHERE ttl_s > 0),
r AS (SELECT *, max(e) OVER (PARTITION BY redis_key ORDER BY write_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM w),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR write_ts > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY redis_key ORDER BY write_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM r)
SELECT redis_key, min(write_ts) AS period_start, max(e) AS period_end, count(*) AS writes FROM n GROUP BY redis_key, p
"""

_STORE = """
WITH d AS (SELECT redis_key, max(seq) AS del FROM kv_writes WHERE op = '-D' GROUP BY 1),
w AS (SELECT k.* FROM kv_writes k LEFT JOIN d USING (redis_key) WHERE op IN ('+I', '+U') AND (del IS NULL OR seq > del)),
t AS (SELECT redis_key, first(value_type) AS value_type FROM kv_writes GROUP BY 1),
s AS (SELECT redis_key, arg_max(str_value, seq) AS str_value FROM w WHERE value_type = 'string' GROUP BY 1),
hf AS (SELECT redis_key, seq, unnest(map_keys(hash_value)) AS f, unnest(map_values(hash_value)) AS v FROM w
       WHERE value_type = 'hash' AND hash_value IS NOT NULL),
h AS (SELECT redis_key, map_from_entries(list({'k': f, 'v': v})) AS hash_value
      FROM (SELECT redis_key, f, arg_max(v, seq) AS v FROM hf GROUP BY 1, 2) GROUP BY 1),
le AS (SELECT redis_key, seq, unnest(list_value) AS item, unnest(range(len(list_value))) AS pos FROM w
       WHERE value_type = 'list' AND list_value IS NOT NULL),
l AS (SELECT redis_key, list(item ORDER BY seq DESC, pos DESC) AS list_value FROM le WHERE item IS NOT NULL GROUP BY 1),
se AS (SELECT redis_key, unnest(list_value) AS m FROM w WHERE value_type = 'set' AND list_value IS NOT NULL),
st AS (SELECT redis_key, list_sort(list(DISTINCT m)) AS list_value FROM se WHERE m IS NOT NULL GROUP BY 1),
store AS (SELECT redis_key, value_type, str_value, NULL::MAP(VARCHAR, VARCHAR) AS hash_value, NULL::VARCHAR[] AS list_value FROM s JOIN t USING (redis_key)
UNION ALL SELECT redis_key, value_type, NULL, hash_value, NULL FROM h JOIN t USING (redis_key)
UNION ALL SELECT redis_key, value_type, NULL, NULL, list_value FROM l JOIN t USING (redis_key)
UNION ALL SELECT redis_key, value_type, NULL, NULL, list_value FROM st JOIN t USING (redis_key))
"""

KV_CHANGELOG_APPLY_SQL = _STORE + "SELECT * FROM store"

KV_LOOKUP_ENRICH_SQL = _STORE + """
SELECT o.order_uid, o.user_id, s1.str_value AS last_item, coalesce(s2.list_value, []) AS recent
FROM order_events o
LEFT JOIN store s1 ON s1.redis_key = 'u:' || CAST(o.user_id AS VARCHAR) || ':last_item'
LEFT JOIN store s2 ON s2.redis_key = 'u:' || CAST(o.user_id AS VARCHAR) || ':recent'
"""
