"""Removal of lines that repeat across documents.

Two Bloom filters hold the lines seen in at least one and in at least two documents. Only lines
that the second filter suspects are shuffled; exact counts then confirm them and choose the
document that keeps the line. The filters have a fixed size. They hold some tens of millions of
lines apart; beyond that they pass more lines on to the exact count, and results stay the same.

A line's key is the line without white space at both ends and with A-Z lower-cased. Keys of at
least ``min_chars`` characters found in at least ``min_docs`` documents lose all their lines
except in the document with the largest id that holds them.

Defined cases: a null or empty text is one empty line. Rows that repeat an id each count as a
document; if theirs is the largest id, all of them keep the line. Lines of a row without an id
count as well but are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.columns import free_name
from eventide.llm.sketches import SEGMENTS, Filter, summarize
from eventide.session import work_dir
from eventide.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
# Bits of each filter: 16 MiB, which every Python worker holds once while looking lines up.
FILTER_BITS = 1 << 27


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line. Bytes methods change and strip ASCII characters only."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def is_long(key: bytes, min_chars: int) -> bool:
    """Whether the key has at least ``min_chars`` characters."""
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def digest(key: bytes) -> bytes:
    """The 128-bit digest by which lines are compared exactly."""
    return blake2b(key, digest_size=16).digest()


def document_keys(batch: pa.RecordBatch, min_chars: int) -> Iterator[tuple[int, list[bytes]]]:
    """Per row its number and its distinct long keys."""
    for row, text in enumerate(batch["text"]):
        keys = {key for key in set(line_keys(text.as_py())) if is_long(key, min_chars)}
        if keys:
            yield row, list(keys)


def hashed(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def seen_twice(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray | None:
    """The words of a Bloom filter over all keys that at least two rows of ``docs`` hold."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        once, twice = Filter(np.zeros(bits // 32, np.uint32)), Filter(np.zeros(bits // 32, np.uint32))
        for batch in batches:
            keys = [key for _, found in document_keys(batch, min_chars) for key in found]
            hashes, counts = np.unique(hashed(keys), return_counts=True)
            twice.add(hashes[(counts > 1) | once.has(hashes)])
            once.add(hashes)
        # Joined piece by piece, so that a worker never holds a second copy of both.
        yield from map(np.concatenate, zip(once.words.reshape(SEGMENTS, -1), twice.words.reshape(SEGMENTS, -1), strict=True))

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        half = len(a) // 2
        a[half:] |= b[half:] | (a[:half] & b[:half])
        a[:half] |= b[:half]
        return a

    merged = summarize(docs.select("text"), build, merge)
    return None if merged is None else merged[:, merged.shape[1] // 2 :].ravel()


def suspected(docs: DataFrame, twice: Broadcast, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines (doc_id, line) that the filter has seen twice, each once per row."""
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.binary())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filter(twice.value)
        for batch in batches:
            rows, keys = [], []
            for row, found in document_keys(batch, min_chars):
                rows += [row] * len(found)
                keys += found
            hits = np.flatnonzero(known.has(hashed(keys)))
            ids = batch["doc_id"].take(pa.array([rows[i] for i in hits], pa.int64()))
            lines = pa.array([digest(keys[i]) for i in hits], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, lines], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(look_up, "doc_id bigint, line binary")


def _without(min_chars: int):
    """A function on texts and the digests of the lines to drop from them."""

    def drop(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, totals, losses = [], [], []
        for text, lines in zip(texts, dropped, strict=True):
            text, lines = text.as_py() or "", lines.as_py()
            total, loss = text.count("\n") + 1, 0
            if lines:
                gone = set(lines)
                keys = line_keys(text)
                stay = [
                    line
                    for line, key in zip(text.split("\n"), keys, strict=True)
                    if not (is_long(key, min_chars) and digest(key) in gone)
                ]
                text, loss = "\n".join(stay), total - len(stay)
            kept.append(text)
            totals.append(total)
            losses.append(loss)
        columns = [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_dropped"])

    return drop


def drop_repeated_lines(
    docs: DataFrame, into: str = "deduped", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``docs`` with a struct column ``into``: the remaining text, ``n_lines`` before dropping
    and ``n_dropped``."""
    spark = docs.sparkSession
    twice = seen_twice(docs, min_chars)
    lines = spark.createDataFrame([], "doc_id bigint, line binary")
    repeated = spark.createDataFrame([], "line binary, docs bigint, keeper bigint")
    if twice is not None:
        path = work_dir(spark, "repeated-lines")
        shared = spark.sparkContext.broadcast(twice)
        suspected(docs, shared, min_chars).write.parquet(f"{path}/lines")
        shared.destroy()
        lines = spark.read.parquet(f"{path}/lines")
        counted = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        # Written before the join, so that Spark can split the rows of a very common line.
        counted.where(F.col("docs") >= min_docs).write.parquet(f"{path}/repeated")
        repeated = spark.read.parquet(f"{path}/repeated")
    key, gone = free_name(docs, "loser_id"), free_name(docs, "gone")
    drops = (
        lines.join(repeated, "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set("line").alias(gone))
    )
    types = "text string, n_lines bigint, n_dropped bigint"
    without = F.arrow_udf(_without(min_chars), types, F.ArrowUDFType.SCALAR).asNondeterministic()
    joined = docs.join(drops, docs["doc_id"] == drops[key], "left")
    return joined.withColumn(into, without(F.col("text"), F.col(gone))).drop(key, gone)


def deduped_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and ``n_chars`` brought up to date."""
    into = free_name(docs, "deduped")
    rows = drop_repeated_lines(docs, into)
    return rows.withColumns({"text": F.col(f"{into}.text"), "n_chars": F.length(f"{into}.text").cast("bigint")}).drop(into)


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its lines before and after the removal and the digest of what stays."""
    docs = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.text", 256).alias("kept_sha256")
    )
