"""Rewriting a partitioned catalog table's small files into files of a target size.

Per partition, the stored bytes decide the file count ``ceil(bytes / target)`` (at least
one). Every row gets a file number inside its partition from a hash, the rows are placed
with one task per output file, and the new files go to a new folder. Row counts are then
compared partition by partition, and only after that does each catalog partition point at
its new folder, so readers see either the old files or the new ones. Old files are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 * 1024 * 1024


def partition_sizes(spark: SparkSession, table: str, partitions: list[str]) -> DataFrame:
    """Bytes, file count and row count per partition, from the files' metadata."""
    files = spark.table(table).select(*partitions, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
    per_file = files.groupBy(*partitions, "f").agg(F.max("s").alias("s"), F.count(F.lit(1)).alias("r"))
    return per_file.groupBy(*partitions).agg(
        F.sum("s").alias("bytes"), F.count(F.lit(1)).alias("files"), F.sum("r").alias("rows")
    )


def plan_files(sizes: DataFrame, partitions: list[str], target_bytes: int) -> DataFrame:
    """Output file count and first global file number per partition (one row per
    partition, so it is as small as the partition list)."""
    from pyspark.sql import Window

    counted = sizes.withColumn("n", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int"))
    w = Window.orderBy(*partitions).rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("first", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("int"))


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, location: str | None = None
) -> list[tuple]:
    """Compact every partition of ``table``; returns the partitions switched."""
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    plan = plan_files(partition_sizes(spark, table, partitions), partitions, target_bytes).collect()
    total = sum(r["n"] for r in plan)
    plan_df = spark.createDataFrame(plan).select(*partitions, "n", "first")
    data = spark.table(table)
    cols = data.columns
    placed = data.join(F.broadcast(plan_df), partitions).withColumn(
        "__file", (F.col("first") + F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("n"))).cast("int")
    )
    root = (location or spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()[1]).rstrip("/")
    target = f"{root}/_compacted/{uuid.uuid4().hex}"
    placed.repartitionById(total, F.col("__file")).select(*cols).write.partitionBy(*partitions).option(
        "compression", "snappy"
    ).parquet(target)

    before = {tuple(r[c] for c in partitions): r["rows"] for r in plan}
    fresh = spark.read.schema(data.schema).option("basePath", target).parquet(target)
    after = {tuple(r[:-1]): r[-1] for r in fresh.groupBy(*partitions).count().collect()}
    if before != after:
        raise RuntimeError(f"compacted row counts differ from the table; old files kept, nothing switched ({target})")
    switched = []
    for key in before:
        spec = ", ".join(f"{c}='{v}'" for c, v in zip(partitions, key))
        folder = "/".join(f"{c}={v}" for c, v in zip(partitions, key))
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{target}/{folder}'")
        switched.append(key)
    spark.catalog.refreshTable(table)
    return switched
