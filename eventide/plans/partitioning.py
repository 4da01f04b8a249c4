"""Task placement of the click stream and the rule broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import partitioning as place
from eventide.sources.tables import read_table

SEED = 42


def partition_by_user(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Each user's clicks co-located on one of ``n`` tasks, all rows kept."""
    log = read_table(spark, base, "behavior_log").select("user_id", "item_id", "behavior", "kafka_partition", "kafka_offset")
    return place.by_key(log, n, "user_id")


def partition_custom_target(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Each click on the task ``user_id mod n``."""
    log = read_table(spark, base, "behavior_log").select("user_id", "kafka_partition", "kafka_offset")
    return place.custom(log, n, F.col("user_id"))


def broadcast_copies(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Every rule update copied to each of ``n`` tasks."""
    return place.copy_to_all(read_table(spark, base, "rule_updates"), n)


def rebalance_rows(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Clicks spread round robin over ``n`` tasks to even out the skewed input."""
    log = read_table(spark, base, "behavior_log").select("kafka_partition", "kafka_offset", "user_id")
    return place.round_robin(log, n)


def random_spread(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Each click on a random task that stays the same when a task is retried."""
    log = read_table(spark, base, "behavior_log").select("kafka_partition", "kafka_offset", "user_id")
    return place.stable_random(log, n, SEED, "kafka_partition", "kafka_offset", "user_id")


def rescale_rows(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Clicks on ``n`` tasks made by merging neighbouring input partitions."""
    log = read_table(spark, base, "behavior_log").select("kafka_partition", "kafka_offset", "user_id")
    return place.rescale(log, n)


# ---------------------------------------------------------------------------- reference SQL

PARTITION_CUSTOM_TARGET_SQL = """
SELECT user_id, kafka_partition, kafka_offset, CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS task FROM behavior_log
"""

BROADCAST_COPIES_SQL = """
SELECT seq, category_id, payload, received_at, CAST(t AS INTEGER) AS task FROM rule_updates, range(0, 4) r(t)
"""
