"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns the documents that go on. The last one returns where every document lies in the
training sequences. ``run`` writes each stage's result to the shared work folder, so a stage
reads what the one before has finished and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontaminate import clean
from eventide.llm.line_dedup import deduped_texts
from eventide.llm.near_dup import one_per_class
from eventide.llm.packing import packed_documents
from eventide.llm.quality import accepted
from eventide.session import work_dir
from eventide.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    return accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without lines that others repeat."""
    return deduped_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages."""
    return clean(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
