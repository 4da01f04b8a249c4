"""Search documents per category name kept current by a stream: each micro-batch looks
purchases up in the category dimension (reloaded once it is older than a time-to-live),
adds the batch's counts to the documents, and logs the new document set as a version."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lookup import lookup_join
from eventide.plans.clickstream import category_name
from eventide.session import work_dir
from eventide.sinks import fs
from eventide.sources.tables import MESSAGE_ID, read_stream, read_table

DOC_SCHEMA = "doc_id string, category_name string, buy_cnt long"


class CachedDimension:
    """A dimension table read at most once per ``ttl_seconds`` (like a lookup cache)."""

    def __init__(self, load, ttl_seconds: float = 600.0):
        self.load, self.ttl = load, ttl_seconds
        self.df, self.loaded_at = None, 0.0

    def get(self) -> DataFrame:
        if self.df is None or time.monotonic() - self.loaded_at > self.ttl:
            if self.df is not None:
                self.df.unpersist()
            self.df = self.load().persist()
            self.loaded_at = time.monotonic()
        return self.df


class DocumentUpserts:
    """``foreachBatch`` step: add a batch's purchases per category name to the documents."""

    def __init__(self, location: str, dimension: CachedDimension):
        self.location, self.dimension = location.rstrip("/"), dimension

    def _log(self) -> str:
        return f"{self.location}/_versions"

    def current(self, spark: SparkSession) -> DataFrame:
        latest = fs.latest_entry(spark, self._log())
        if not latest:
            return spark.createDataFrame([], DOC_SCHEMA)
        return spark.read.schema(DOC_SCHEMA).parquet(json.loads(latest[1])["path"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = fs.latest_entry(spark, self._log())
        if latest and latest[0] >= batch_id:
            return
        dim = self.dimension.get()
        buys = batch.where(F.col("behavior") == F.lit("buy")).select(*MESSAGE_ID, "category_id")
        named = lookup_join(buys, dim, buys["category_id"] == dim["sub_category_id"], "left")
        counts = named.groupBy(category_name("parent_category_id").alias("category_name")).agg(F.count(F.lit(1)).alias("n"))
        docs = self.current(spark).join(counts, "category_name", "full_outer").select(
            F.col("category_name").alias("doc_id"), "category_name",
            (F.coalesce("buy_cnt", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("buy_cnt"),
        )
        target = f"{self.location}/v{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        docs.coalesce(1).write.parquet(target)
        fs.add_entry(spark, self._log(), batch_id, json.dumps({"path": target}))


def search_docs_upsert_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Category purchase documents maintained by a checkpointed stream over the click
    table; the documents present at the end are returned."""
    root = work_dir(spark, "documents")
    step = DocumentUpserts(f"{root}/docs", CachedDimension(lambda: read_table(spark, base, "category_dim")))
    clicks = (
        read_stream(spark, base, "behavior_log", max_files_per_trigger)
        .dropDuplicates(MESSAGE_ID)
    )
    query = clicks.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    return step.current(spark)
