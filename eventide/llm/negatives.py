"""Hard negatives for contrastive training, by exact inner products from lookup tables.

Vectors are whole numbers here. The products of an anchor with eight dimensions at a time are
looked up: a table holds the sum of the anchor's components for each of the 256 subsets of the
eight. A candidate is stored as bit planes, one byte per eight dimensions and bit; each byte is
an index into a table, and doubling the running sum from plane to plane gives the whole product
(the method of the Four Russians). Anchors are tabled side by side, so one lookup serves many.

Two searches run over all rows for each block of anchors. The first finds every anchor's
positives: the rows of its own label that score highest. The second finds the hard negatives of
each positive: the highest rows of other labels whose score lies between a half and 95 % of the
positive's. Every task keeps the best rows it saw for each anchor, and Spark merges these lists.
A block of anchors has a bounded size, and only one at a time is held by the driver.

Defined cases: rows without an id or label take no part, nor do vectors that are null or have a
null or non-finite component. Components missing from a shorter vector count as zero. Rows that
repeat an id compete as rows of their own, but are never each other's positives; as an anchor
such an id counts once, with its smallest label and vector. Of equal scores the smaller id comes
first. Scores beyond 64 bits wrap around. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.tables import read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score in hundredths of the positive's.
EASIEST, HARDEST = 50, 95
# Anchors whose vectors the driver and every Python worker hold at once.
ANCHORS = 8192
# Rows and anchors that are scored at once; their tables and sums fit a core's cache.
ROW_TILE, ANCHOR_TILE = 512, 256
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor bigint, positive int, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """A vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint"))


def usable(vector: str) -> Column:
    """Whether a vector and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled up with zeros or cut to ``width`` components."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    at = np.arange(len(flat)) - np.repeat(sizes.cumsum() - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    rows[row[at < width], at[at < width]] = flat[at < width]
    return rows


def planes(rows: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of every component, as bytes of eight dimensions: (bit, group, row)."""
    shifted = rows[None] >> np.arange(bits)[:, None, None]
    return np.packbits((shifted & 1).astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions, the sum of each anchor's components over every subset:
    (group, subset, anchor), in the narrowest type that holds a sum over all dimensions."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), np.int64)
    parts[: anchors.shape[1]] = anchors.T
    bound = int(np.abs(parts).sum(0).max(initial=0))
    table = np.zeros((groups, 256, len(anchors)), np.min_scalar_type(-bound - 1))
    for i in range(8):
        # Subsets with dimension i follow those of the dimensions before it.
        table[:, 1 << i : 2 << i] = table[:, : 1 << i] + parts[i::8, None].astype(table.dtype)
    return table


def scores(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Inner products of rows, given as ``planes``, with the anchors of ``table``: (row, anchor)."""
    wide = np.int64 if len(index) + 8 * table.itemsize > 31 else np.int32
    total = np.zeros((index.shape[2], table.shape[2]), wide)
    plane, part = np.empty(total.shape, table.dtype), np.empty(total.shape, table.dtype)
    for bit in reversed(range(len(index))):
        plane[:] = 0
        for sums, subsets in zip(table, index[bit], strict=False):
            plane += sums.take(subsets, 0, part, "clip")
        # The highest bit is the sign: it counts negative.
        total = total * 2 + plane if bit < len(index) - 1 else -plane.astype(total.dtype)
    return total


class Best:
    """The rows with the highest scores for each of many questions, smaller ids first."""

    def __init__(self, questions: int, size: int):
        self.scores = np.full((questions, size), LEAST)
        self.ids = np.full((questions, size), MOST)

    def offer(self, question: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
        last = self.scores[question, -1]
        better = (found > last) | ((found == last) & (ids < self.ids[question, -1]))
        question, ids, found = question[better], ids[better], found[better]
        if not len(question):
            return
        size = self.scores.shape[1]
        touched = np.unique(question)
        question = np.concatenate([question, np.repeat(touched, size)])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        found = np.concatenate([found, self.scores[touched].ravel()])
        order = np.lexsort((ids, ~found, question))
        starts = np.searchsorted(question[order], touched)
        first = order[starts[:, None] + np.arange(size)]
        self.scores[touched], self.ids[touched] = found[first], ids[first]


class Anchors(NamedTuple):
    """A block of anchors in the order of their labels, and the positives found for them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None


def same_label(block: Anchors, rows: Iterator[tuple]) -> Iterator[tuple[int, Best]]:
    """Each anchor's best rows of its own label."""
    best = Best(len(block.ids), POSITIVES)
    names, starts = np.unique(block.labels, return_index=True)
    ends = [*starts[1:], len(block.ids)]
    tables: dict[tuple[int, int], np.ndarray] = {}
    for ids, labels, index in rows:
        for i in np.flatnonzero(np.isin(names, labels)):
            mine = np.flatnonzero(labels == names[i])
            for at in range(starts[i], ends[i], ANCHOR_TILE):
                tile = at, min(at + ANCHOR_TILE, ends[i])
                if tile not in tables:
                    tables[tile] = subset_sums(block.vectors[slice(*tile)])
                found = scores(tables[tile], index[:, :, mine])
                row, anchor = np.nonzero((found >= best.scores[slice(*tile), -1]) & (ids[mine, None] != block.ids[slice(*tile)]))
                best.offer(anchor + at, ids[mine[row]], found[row, anchor].astype(np.int64))
    yield 0, best


def other_labels(block: Anchors, rows: Iterator[tuple]) -> Iterator[tuple[int, Best]]:
    """For each positive of each anchor, the best rows of other labels in its range of scores."""
    low, high = -(-EASIEST * block.positives // 100), HARDEST * block.positives // 100
    low, high = np.where(block.positives == LEAST, 1, low), np.where(block.positives == LEAST, 0, high)
    kept = [Best(len(block.ids), NEGATIVES) for _ in range(POSITIVES)]
    tiles = [slice(at, at + ANCHOR_TILE) for at in range(0, len(block.ids), ANCHOR_TILE)]
    tables = [subset_sums(block.vectors[tile]) for tile in tiles]
    for ids, labels, index in rows:
        for tile, table in zip(tiles, tables, strict=True):
            # Each row scores once for a tile of anchors, whatever the number of positives.
            found = scores(table, index)
            other = labels[:, None] != block.labels[tile]
            for i, best in enumerate(kept):
                least = np.maximum(low[tile, i], best.scores[tile, -1])
                row, anchor = np.nonzero((found >= least) & (found <= high[tile, i]) & other)
                best.offer(anchor + tile.start, ids[row], found[row, anchor].astype(np.int64))
    yield from enumerate(kept)


def search(rows: DataFrame, block: Anchors, how, size: int, bits: int) -> DataFrame:
    """The best ``size`` rows for each question that ``how`` asks: anchor, number of the positive,
    id, score and rank."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(block))
    schema = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), ROW_TILE):
                part = batch.slice(at, ROW_TILE)
                yield part["vec_id"].to_numpy(), part["label"].to_numpy(), planes(matrix(part["vector"], width), bits)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(*shared.value)
        for positive, best in how(anchors, tiles(batches, anchors.vectors.shape[1])):
            anchor, at = np.nonzero(best.ids != MOST)
            columns = anchors.ids[anchor], np.full(len(anchor), positive, np.int32), best.ids[anchor, at], best.scores[anchor, at]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=schema)

    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(look, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchor: Column, block_size: int = ANCHORS) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, label, vector of whole numbers) for the rows that
    ``anchor`` holds for: anchor_id, positive_id, rank, negative_id, positive_score, negative_score."""
    spark = vectors.sparkSession
    path = work_dir(spark, "negatives")
    vectors.where("vec_id is not null and label is not null").write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    least, most = rows.select(F.array_min("vector").alias("a"), F.array_max("vector").alias("b")).agg(F.min("a"), F.max("b")).first()
    bits = 1 + max((~least if least < 0 else least).bit_length(), most.bit_length()) if most is not None else 1
    first = F.min(F.struct("label", "vector")).alias("first")
    rows.where(anchor).groupBy("vec_id").agg(first).select("vec_id", "first.*").write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    blocks = -(-anchors.count() // block_size)
    spark.createDataFrame([], RESULT).write.parquet(f"{path}/found")
    for number in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("label", "vec_id").toArrow()
        block = Anchors(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), matrix(chosen["vector"].combine_chunks()))
        search(rows, block, same_label, POSITIVES, bits).write.parquet(f"{path}/positives-{number}")
        positives = spark.read.parquet(f"{path}/positives-{number}")
        best = positives.toArrow()
        place = np.argsort(block.ids)
        place = place[np.searchsorted(block.ids, best["anchor"].to_numpy(), sorter=place)]
        known = np.full((len(block.ids), POSITIVES), LEAST)
        known[place, best["rank"].to_numpy() - 1] = best["score"].to_numpy()
        negatives = search(rows, block._replace(positives=known), other_labels, NEGATIVES, bits)
        negatives = negatives.select("anchor", F.col("positive") + 1, "rank", F.col("id"), F.col("score"))
        negatives = negatives.toDF("anchor_id", "place", "rank", "negative_id", "negative_score")
        named = positives.selectExpr("anchor as anchor_id", "rank as place", "id as positive_id", "score as positive_score")
        pairs = named.join(negatives, ["anchor_id", "place"])
        columns = [part.split()[0] for part in RESULT.split(", ")]
        pairs.select(columns).write.mode("append").parquet(f"{path}/found")
    return spark.read.parquet(f"{path}/found")


def embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    A seventh of the rows move on to the next of the ten labels first, as a stand-in for the noise
    of labels given by hand.
    """
    rows = read_table(spark, base, "embeddings").where(usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select(F.col("vec_id").cast("bigint"), label.cast("bigint").alias("label"), whole_numbers("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
