"""Benchmark decontamination by greedy string tiling.

Documents that share a run of words with a test item are compared with it: the longest common
run of words is marked in both texts, then the longest among what is left, and so on down to
``MIN_WORDS`` words. The share of the item's words under marks is its coverage. Since marks may
come in any order, a passage with its sentences reordered is found as well.

Runs are found by rolling Karp-Rabin hashes. Test items are few and travel to the documents, in
blocks of a set size, so a large benchmark makes more passes and not a larger broadcast.

Defined cases: words are compared in lower case and without ASCII punctuation. Items with fewer
than ``MIN_WORDS`` words, null ones among them, match nothing; so do null and empty documents.
Repeated items and repeated documents give a row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.sources.tables import read_table

MIN_WORDS = 5
COVERAGE = 0.5
# Characters of test items that are broadcast at once.
BLOCK_CHARS = 32_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
PLAIN = bytes(ord(" ") if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
MATCHES = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<item_start: int, doc_start: int, words: int>>>>"
TILE = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
MATCH = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(TILE))])


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode().translate(PLAIN).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class Rolling:
    """Karp-Rabin hashes of every run of words of a text, from running sums."""

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        """``powers`` of the base, from the zeroth on, for at least as many words."""
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers[: len(words)], out=self.sums[1:])
        self.level = powers[::-1]
        self.marked = np.zeros(len(words) + 1, np.int64)

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words, in order of their start. Raising each to the
        same power makes them independent of where the run stands."""
        sums = self.sums[length:] - self.sums[:-length]
        return sums * self.level[: len(sums)]

    def free(self, length: int) -> np.ndarray:
        """The starts of all runs of ``length`` words without a mark."""
        return np.flatnonzero(self.marked[length:] == self.marked[:-length])

    def mark(self, start: int, length: int) -> None:
        self.marked[start + 1 :] += np.minimum(np.arange(1, len(self.marked) - start), length)


def tiles(item: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: non-overlapping common runs ``(item_start, doc_start, words)``,
    longest first; among equally long ones, the first in the item and then in the document."""
    powers = np.full(max(len(item), len(doc)) + 1, BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    a, b = Rolling(item, powers), Rolling(doc, powers)

    def common(length: int) -> tuple[int, int] | None:
        i, j = a.free(length), b.free(length)
        x, y = a.runs(length)[i], b.runs(length)[j]
        hits = np.flatnonzero(np.isin(x, y))
        if not len(hits):
            return None
        return int(i[hits[0]]), int(j[np.flatnonzero(y == x[hits[0]])[0]])

    found, most = [], min(len(item), len(doc))
    while most >= min_words:
        low, high, best = min_words, most, None
        while low <= high:  # a common run has common parts, so lengths can be bisected
            middle = (low + high) // 2
            at = common(middle)
            if at:
                best, low = (*at, middle), middle + 1
            else:
                high = middle - 1
        if not best:
            break
        found.append(best)
        most = best[2]
        a.mark(best[0], most)
        b.mark(best[1], most)
    return found


class Items(NamedTuple):
    """Test items with an index of their runs of ``MIN_WORDS`` words."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray


def seeds_of(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs of ``MIN_WORDS`` words, wherever they stand."""
    n = len(words) - MIN_WORDS + 1
    if n < 1:
        return words[:0]
    found = np.zeros(n, np.uint64)
    for i in range(MIN_WORDS):
        found = found * BASE + words[i : i + n]
    return found


def index(rows: list[tuple[int | None, str | None]]) -> Items:
    words = [word_hashes(text) for _, text in rows]
    seeds = [seeds_of(w) for w in words]
    owners = np.repeat(np.arange(len(rows)), [len(s) for s in seeds])
    flat = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    return Items([item_id for item_id, _ in rows], words, flat[order], owners[order])


def matches(text: str | None, items: Items, coverage: float) -> list[dict]:
    """The items that ``text`` covers far enough, with their tiles."""
    doc = word_hashes(text)
    seeds = seeds_of(doc)
    at = np.searchsorted(items.seeds, seeds)
    seeds = np.unique(seeds[(at < len(items.seeds)) & (items.seeds[np.minimum(at, len(items.seeds) - 1)] == seeds)])
    if not len(seeds):
        return []
    first, last = np.searchsorted(items.seeds, seeds), np.searchsorted(items.seeds, seeds, "right")
    found = []
    for owner in np.unique(np.concatenate([items.owners[i:j] for i, j in zip(first, last, strict=True)])):
        item = items.words[owner]
        # No tiling covers more than all shared seeds together.
        reach = np.zeros(len(item) + 1, np.int64)
        starts = np.flatnonzero(np.isin(seeds_of(item), seeds))
        np.add.at(reach, starts, 1)
        np.add.at(reach, starts + MIN_WORDS, -1)
        if (reach.cumsum() > 0).sum() < coverage * len(item):
            continue
        tiling = tiles(item, doc)
        share = sum(words for _, _, words in tiling) / len(item)
        if share >= coverage:
            parts = [{"item_start": i, "doc_start": j, "words": n} for i, j, n in tiling]
            found.append({"item_id": items.ids[owner], "coverage": share, "tiles": parts})
    return found


def matchers(benchmark: DataFrame, coverage: float = COVERAGE) -> Iterator[Callable]:
    """For each block of ``benchmark`` (item_id, text), a function from a text column to the
    items of the block that the text covers."""
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        cache: list[Items] = []

        def match(texts: pa.Array, items=items, cache=cache) -> pa.Array:
            if not cache:
                cache.append(index(items.value))
            if not len(cache[0].seeds):
                return pa.array([[] for _ in texts], pa.list_(MATCH))
            return pa.array([matches(t.as_py(), cache[0], coverage) for t in texts], pa.list_(MATCH))

        yield F.arrow_udf(match, MATCHES, F.ArrowUDFType.SCALAR).asNondeterministic()


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Each document that covers a test item: doc_id, item_id, coverage and the tiles."""
    found = None
    for match in matchers(benchmark, coverage):
        rows = docs.select("doc_id", F.explode(match(F.col("text"))).alias("m")).select("doc_id", "m.*")
        found = rows if found is None else found.union(rows)
    return found


def clean(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that cover a test item."""
    for match in matchers(benchmark, coverage):
        docs = docs.where(F.size(match(F.col("text"))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they cover."""
    return leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
