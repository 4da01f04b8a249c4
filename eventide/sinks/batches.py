"""A micro-batch output log: each batch writes a new folder and then adds an entry named by
its batch id. A replayed batch finds its entry and writes nothing; a failed attempt leaves
a folder that no entry names, which readers never see. Nothing is replaced or deleted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks import fs


class BatchLog:
    """Create-only log of micro-batch outputs under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if fs.exists(spark, f"{self.root}/_batches/{batch_id:020d}"):
            return
        target = f"{self.root}/data/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(target)
        fs.add_entry(spark, f"{self.root}/_batches", batch_id, target)

    def all(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """Every logged batch's rows, or those of the batches with an id under ``before``."""
        paths = [text for n, text in fs.entries(spark, f"{self.root}/_batches") if before is None or n < before]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows of the highest logged batch."""
        top = fs.latest_entry(spark, f"{self.root}/_batches")
        return spark.read.schema(schema).parquet(top[1]) if top else spark.createDataFrame([], schema)
