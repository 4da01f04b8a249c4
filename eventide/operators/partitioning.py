"""Placing rows on tasks: by key, round robin, at random, by a user rule, by merging
neighbouring partitions, and copying to every task. Each adds the task as a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _task() -> Column:
    return F.spark_partition_id().alias("task")


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Co-locate equal keys on one of ``n`` tasks (hash partitioning)."""
    return df.repartition(n, *keys).withColumn("task", F.spark_partition_id())


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round robin over ``n`` tasks; task sizes differ by at most one row per
    source partition, whatever the key skew."""
    return df.repartition(n).withColumn("task", F.spark_partition_id())


def stable_random(df: DataFrame, n: int, seed: int, *identity: str) -> DataFrame:
    """A random-looking task per row from a seeded hash of its identity columns, so a
    retried task sends every row to the same place again."""
    target = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(n)).cast("int")
    return df.withColumn("task", target).repartitionById(n, F.col("task"))


def custom(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Place each row on a user-chosen task, ``pmod(target, n)``."""
    task = F.pmod(target, F.lit(n)).cast("int")
    return df.withColumn("task", task).repartitionById(n, F.col("task"))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Shrink to ``n`` tasks by merging neighbouring partitions, without a shuffle."""
    return df.coalesce(n).withColumn("task", F.spark_partition_id())


def copy_to_all(df: DataFrame, n: int) -> DataFrame:
    """Copy every row to each of ``n`` tasks."""
    copies = df.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    copies = copies.withColumn("task", F.col("task").cast("int"))
    return copies.repartitionById(n, F.col("task"))
