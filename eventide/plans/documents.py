"""Click events shaped for external stores: search documents and wide-column cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.encoding import long_bytes, utf8_bytes
from eventide.functions.time import iso_millis
from eventide.plans.clickstream import category_buys
from eventide.sources.tables import ARRIVAL_ORDER, distinct_messages, read_table


def search_docs_append(spark: SparkSession, base: str) -> DataFrame:
    """One search document per distinct message, id '<partition>-<offset>', nulls kept
    as JSON null."""
    msgs = distinct_messages(read_table(spark, base, "behavior_log"), "user_id", "item_id", "category_id", "behavior", "ts")
    body = F.struct("user_id", "item_id", "category_id", "behavior", iso_millis("ts").alias("ts"))
    return msgs.select(
        F.concat_ws("-", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("doc_id"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"),
    )


def search_docs_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One current document per category name holding its purchase count."""
    counts = category_buys(spark, base)
    return counts.select(F.col("category_name").alias("doc_id"), "category_name", "buy_cnt")


def wide_column_cells(log: DataFrame, separator: str = "") -> DataFrame:
    """Cells of family 'cf' keyed by user and item; per row key and qualifier the value of
    the row last in arrival order wins. Numbers are 8-byte big-endian, text UTF-8, and a
    null field writes no cell."""
    key = F.concat_ws(separator, F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    cells = F.array(
        F.struct(F.lit("user_id").alias("q"), long_bytes("user_id").alias("v")),
        F.struct(F.lit("item_id").alias("q"), long_bytes("item_id").alias("v")),
        F.struct(F.lit("category_id").alias("q"), long_bytes("category_id").alias("v")),
        F.struct(F.lit("behavior").alias("q"), utf8_bytes("behavior").alias("v")),
    )
    exploded = log.select(
        key.alias("row_key"), F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("arrival"), F.explode(cells).alias("c")
    ).where(F.col("c.v").isNotNull())
    return exploded.groupBy("row_key", F.col("c.q").alias("qualifier")).agg(F.max_by("c.v", "arrival").alias("value")).select(
        "row_key", F.lit("cf").alias("family"), "qualifier", "value"
    )


def wide_column_rows(spark: SparkSession, base: str) -> DataFrame:
    """Click events as wide-column cells: row key user id then item id, family 'cf'."""
    return wide_column_cells(read_table(spark, base, "behavior_log"))


# ---------------------------------------------------------------------------- reference SQL

WIDE_COLUMN_ROWS_SQL = """
WITH c AS (
  SELECT CAST(user_id AS VARCHAR) || CAST(item_id AS VARCHAR) AS row_key, 'user_id' AS qualifier,
         unhex(printf('%016X', user_id)) AS value, proc_ts, kafka_partition, kafka_offset FROM behavior_log
  UNION ALL SELECT CAST(user_id AS VARCHAR) || CAST(item_id AS VARCHAR), 'item_id', unhex(printf('%016X', item_id)),
         proc_ts, kafka_partition, kafka_offset FROM behavior_log
  UNION ALL SELECT CAST(user_id AS VARCHAR) || CAST(item_id AS VARCHAR), 'category_id', unhex(printf('%016X', category_id)),
         proc_ts, kafka_partition, kafka_offset FROM behavior_log WHERE category_id IS NOT NULL
  UNION ALL SELECT CAST(user_id AS VARCHAR) || CAST(item_id AS VARCHAR), 'behavior', encode(behavior),
         proc_ts, kafka_partition, kafka_offset FROM behavior_log WHERE behavior IS NOT NULL)
SELECT row_key, 'cf' AS family, qualifier, arg_max(value, (proc_ts, kafka_partition, kafka_offset)) AS value
FROM c GROUP BY row_key, qualifier
"""

SEARCH_DOCS_UPSERT_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, category_id FROM behavior_log WHERE behavior = 'buy'),
n AS (SELECT CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
            WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
            WHEN 8 THEN '食品' ELSE '其他' END AS category_name
      FROM m LEFT JOIN category_dim d ON m.category_id = d.sub_category_id)
SELECT category_name AS doc_id, category_name, count(*) AS buy_cnt FROM n GROUP BY 1, 2
"""
