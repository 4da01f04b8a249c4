"""Near-duplicate documents by weighted min-hashing.

A document is a weighted set of its five-word shingles: how often each occurs, times how rare it
is across documents. Improved consistent weighted sampling draws samples that agree between two
documents with the probability of their weighted Jaccard similarity. Samples are grouped into
bands; documents that share a band are candidates, and their exact similarity decides.

Rarity weights differ by three hundredths at most. In a group so large that all it shares counts as common,
edited copies thus stay about as similar as in a small one.

Comparisons grow in proportion to the documents, also in hot groups. Texts with the same words are
collapsed first. In each band every document is compared with one leader, not with all others;
documents still apart from their leader get others in the next rounds, until few new links are
found. Bands that then still hold several classes are split by the rarest shingles of their
documents, of which two similar texts share at least one. All documents of different classes that
share such a shingle are then compared, unless the weight left behind it rules out that they are
similar. So no link between two classes is lost, however many documents share a band or a shingle.

Document frequencies are counted for all documents in a table of fixed size by shingle hash. A
common shingle stands out in it at any corpus size; rare ones share about the same weight.

Defined cases: texts compare by their words in lower case; with fewer than five words the whole
text is one shingle. Documents without words (null, empty or blank texts) are each a class of
their own. Rows that repeat an id share its class, the first of those of their texts. A row without
an id has a null class, but counts as a member where one document of each class is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.columns import free_name
from eventide.llm.components import components
from eventide.llm.sketches import SEGMENTS, Filter, summarize
from eventide.session import work_dir
from eventide.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 shares none of the bands with a probability of 0.0002.
BANDS, ROWS = 12, 3
SAMPLES = BANDS * ROWS
# The least rarity weight, as a share of the largest.
LEAST_RARE = 0.97
FREQUENCIES = 1 << 20
DRAWS = 1 << 14
CHUNK = 1 << 14
# The table that orders shingles is larger, so that fewer rare ones share a place with others.
ORDER = 1 << 22
# Bits of a parity sketch, in 64-bit words.
PARITIES = 8
# Bits of the filter of wanted nodes: 8 MiB. It keeps some ten million nodes apart.
FILTER_BITS = 1 << 26
# Rounds with leaders go on while more than one in so many comparisons finds a link.
WORTH = 100
# So many pairs are compared at once, which bounds the texts on their way. Links found among them
# spare later pairs.
PORTION = 500_000
# Bounds on sums of weights give way by this much, more than their rounding errors.
ROUNDING = 1 - 1e-5

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def node_of(words: list[bytes]) -> int:
    """The name of all texts with these words: 64 bits of their digest."""
    return int.from_bytes(blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True)


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text as sorted hashes, and how often each occurs."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return hashes, np.zeros(0, np.int64)
    runs = sum(hashes[i : len(hashes) - n + 1 + i] * _ODD[i] for i in range(n))
    return np.unique(mixed(runs), return_counts=True)


def frequencies(texts: DataFrame, size: int) -> tuple[int, np.ndarray] | None:
    """The number of rows of ``texts`` and in how many of them each shingle occurs, in a table of
    ``size`` by shingle hash; None for no rows."""

    def build(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size + SEGMENTS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                found = shingles(words_of(text.as_py()))[0]
                np.add.at(counts, (found % np.uint64(size)).astype(np.int64), np.uint32(1))
            counts[size] += len(batch)
        # Each segment ends with one more entry; the first one holds the number of rows.
        return np.hstack([counts[:size].reshape(SEGMENTS, -1), counts[size:, None]])

    merged = summarize(texts.select("text"), build, np.add)
    return None if merged is None else (int(merged[0, -1]), merged[:, :-1].ravel())


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency by shingle hash, from all rows of ``docs``."""
    counted = frequencies(docs, FREQUENCIES)
    if counted is None:
        return np.ones(FREQUENCIES, np.float32)
    total, counts = counted
    found = np.log1p(max(1, total) / np.maximum(counts, 1)).astype(np.float32)
    return np.maximum(found, LEAST_RARE * found.max())


def weighted(words: list[bytes], rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes with their weights: frequency in the text times rarity."""
    found, counts = shingles(words)
    return found, counts * rare[(found % np.uint64(FREQUENCIES)).astype(np.int64)]


@lru_cache(1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers of the sampling scheme, the same in every task. Shingles whose hashes
    agree in some bits share a row."""
    random = np.random.Generator(np.random.PCG64(20_111))
    shape = DRAWS, SAMPLES
    r, c = random.gamma(2, 1, shape), random.gamma(2, 1, shape)
    return r.astype(np.float32), np.log(c).astype(np.float32), random.random(shape).astype(np.float32)


def sample(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling: one hash of (shingle, weight level) per sample."""
    r, log_c, beta = draws()
    columns = np.arange(SAMPLES)
    best, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(found), CHUNK):
        part = found[at : at + CHUNK]
        row = (part >> np.uint64(40)).astype(np.int64) % DRAWS
        rate, shift = r[row], beta[row]
        level = np.floor(np.log(weights[at : at + CHUNK]).astype(np.float32)[:, None] / rate + shift)
        score = log_c[row] - rate * (level - shift + 1)
        least = score.argmin(0)
        value = score[least, columns]
        picked = part[least] + level[least, columns].astype(np.int64).astype(np.uint64) * _ODD[0]
        chosen = np.where(value < best, picked, chosen)
        best = np.minimum(value, best)
    return mixed(chosen)


def bands(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band of a weighted set, from the band's samples and its number."""
    rows = sample(found, weights).reshape(BANDS, ROWS)
    return mixed((rows * _ODD[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def signatures(docs: DataFrame, rare: Broadcast) -> DataFrame:
    """Per row with words: doc_id, the node of its text and its band keys."""
    names = ["doc_id", "node", *[f"band{i}" for i in range(BANDS)]]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes, keys = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = words_of(text.as_py())
                if words:
                    ids.append(doc_id)
                    nodes.append(node_of(words))
                    keys.append(bands(*weighted(words, rare.value)))
            table = np.array(keys, np.int64).reshape(-1, BANDS).T
            columns = [pa.array(ids, pa.int64()), pa.array(nodes, pa.int64()), *map(pa.array, table)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, ", ".join(f"{name} bigint" for name in names))


def nodes_of(texts: pa.Array) -> pa.Array:
    """The node of each text; null for a text without words."""
    return pa.array([node_of(words) if (words := words_of(t.as_py())) else None for t in texts], pa.int64())


def with_node(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with the node of each text in a column ``into``; null for a text without words."""

    def name(texts: pa.Array) -> pa.Array:
        return nodes_of(texts)

    return docs.withColumn(into, F.arrow_udf(name, "bigint", F.ArrowUDFType.SCALAR).asNondeterministic()(F.col("text")))


def similar(pairs: DataFrame, texts: DataFrame, rare: Broadcast, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b and other columns) whose texts are similar enough."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        @lru_cache(16)
        def known(text: str) -> tuple[np.ndarray, np.ndarray]:
            return weighted(words_of(text), rare.value)

        return pa.array([similarity(known(x.as_py()), known(y.as_py())) for x, y in zip(left, right, strict=True)], pa.float64())

    score = F.arrow_udf(compare, "double", F.ArrowUDFType.SCALAR).asNondeterministic()
    # Each side meets the short pairs first, so only texts of pairs are shuffled.
    left = pairs.join(texts.toDF("a", "text_a"), "a")
    right = pairs.select("a", "b").join(texts.toDF("b", "text_b"), "b")
    both = left.join(right, ["a", "b"])
    return both.withColumn("score", score("text_a", "text_b")).where(F.col("score") >= least).drop("text_a", "text_b")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row (node, text) for each node of ``wanted`` (node), with a text of ``docs``.

    A Bloom filter of the wanted nodes keeps nearly all other texts out of the shuffle; the join
    removes the few that it lets through.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        nodes = Filter(np.zeros(FILTER_BITS // 32, np.uint32))
        for batch in batches:
            nodes.add(mixed(batch["node"].to_numpy().astype(np.uint64)))
        return nodes.words.reshape(SEGMENTS, -1)

    merged = summarize(wanted, build, np.bitwise_or)
    if merged is None:
        return docs.sparkSession.createDataFrame([], "node bigint, text string")
    shared = docs.sparkSession.sparkContext.broadcast(merged.ravel())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = nodes_of(batch["text"])
            hashes = mixed(nodes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            named = pa.RecordBatch.from_arrays([nodes, batch["text"]], names=["node", "text"])
            yield named.filter(pa.array(Filter(shared.value).has(hashes)))

    maybe = docs.select("text").mapInArrow(pick, "node bigint, text string")
    found = written(maybe.dropDuplicates(["node"]).join(wanted, "node"), "texts")
    shared.destroy()
    return found


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_keys(rows: DataFrame, name: str) -> DataFrame:
    """Those ``rows`` (key, node and others) whose key several nodes have, with their number ``n``."""
    # Written before the join, so that Spark can split the rows of a very common key.
    several = written(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    return written(rows.join(several, "key"), name)


def grouped(docs: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that have words (doc_id, node), and their distinct texts: node, root
    of its class, smallest doc_id if any and number of rows."""
    rare = docs.sparkSession.sparkContext.broadcast(rarity(docs))
    signed = written(signatures(docs, rare), "signatures")
    # One node per distinct text; equal texts have equal bands.
    facts = F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    nodes = signed.groupBy("node").agg(*facts, *[F.max(f"band{i}").alias(f"band{i}") for i in range(BANDS)])
    nodes = written(nodes, "nodes")
    keys = nodes.select("node", F.explode(F.array(*[f"band{i}" for i in range(BANDS)])).alias("key"))
    members = shared_keys(keys, "members")
    texts = texts_of(docs, members.select("node").distinct())
    roots = link(members, texts, rare, least)
    nodes = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_id", "n_rows")
    nodes = written(nodes, "classes")
    rare.destroy()
    return signed.select("doc_id", "node"), nodes


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text): rows (doc_id, class_id),
    where a class is named by its smallest doc_id."""
    rows, nodes = grouped(docs, least)
    names = nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = rows.where("doc_id is not null").join(nodes.join(names, "root").select("node", "class_id"), "node")
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select(F.col("doc_id").cast("bigint")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def link(members: DataFrame, texts: DataFrame, rare: Broadcast, least: float) -> DataFrame:
    """Link similar nodes among the ``members`` (key, node, n) of the same bands; the root of every
    node as rows (node, root)."""
    spark = members.sparkSession
    # Pairs that were compared in vain; each comparison appends its own, so plans stay short.
    failed = work_dir(spark, "apart")
    spark.createDataFrame([], "a bigint, b bigint").write.parquet(failed)

    def compare(pairs: DataFrame, roots: DataFrame) -> tuple[DataFrame, bool]:
        """The roots after similar ``pairs`` are linked, and whether the links were worth it."""
        pairs = written(pairs.distinct().join(spark.read.parquet(failed), ["a", "b"], "left_anti"), "pairs")
        links = written(similar(pairs, texts, rare, least), "similar")
        pairs.join(links, ["a", "b"], "left_anti").write.mode("append").parquet(failed)
        found = links.count()
        return joined(roots, links) if found else roots, found * WORTH > pairs.count()

    def follow(members: DataFrame, roots: DataFrame) -> DataFrame:
        # The text that others were copied from shares more keys with them than they do among each other.
        central = members.groupBy("node").agg(F.sum("n").alias("shared"))
        members = written(members.select("key", "node").join(central, "node"), "central")
        # When leaders find few more links, all pairs that are left in mixed bands are compared below.
        for turn in count():
            roots, worth = compare(led(members, roots, turn), roots)
            if not worth:
                return roots

    roots = follow(members, written(members.select("node", F.col("node").alias("root")).distinct(), "roots"))
    lightest = float(rare.value.min())
    pairs = written(close_pairs(*split_bands(members, roots, texts, rare, least), lightest, least), "close")
    portions = -(-pairs.count() // PORTION)
    for portion in range(portions):
        chosen = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == portion)
        ends = chosen.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
        roots, _ = compare(ends.where("root_a != root_b").select("a", "b"), roots)
    return roots


def led(members: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """The pairs (a, b) of each of the ``members`` (key, node, shared) with the leaders of its key,
    unless they are linked.

    At first the leader is the node that shares most with others, usually the original of a group of
    copies, which links nearly all of the group. Later every key has two leaders by chance.
    """
    rows = members.join(roots, "node")
    order = (F.xxhash64("node", F.lit(turn)) if turn else -F.col("shared")).alias("order")
    candidate = F.struct(order, "node", "root")
    leaders = F.array_distinct(F.array(F.min(candidate), F.max(candidate)) if turn else F.array(F.min(candidate)))
    leader = rows.groupBy("key").agg(leaders.alias("leaders")).select("key", F.explode("leaders").alias("leader"))
    apart = rows.join(written(leader, "leaders"), "key").where("root != leader.root")
    return apart.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after the classes of linked nodes (a, b) have become one."""
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    moved = components(ends, "root_a", "root_b").toDF("root", "new_root")
    roots = roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
    return written(roots, "roots")


def heads(texts: DataFrame, common: Broadcast, rare: Broadcast, least: float) -> DataFrame:
    """The rarest shingles (key) of each text (node, text), as many as a similar text may lack, with
    the weight ``rest`` of this and all commoner shingles and the weight ``total`` of all.

    All texts order their shingles alike, by how many of the texts have them (``common``, by hash).
    If the first one that two texts share comes later than this in either, too little is left behind
    it for a similarity of ``least``. The weights can't give this order: most of them are equal.
    """
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("rest", pa.float32()), ("total", pa.float32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch["node"].to_pylist(), batch["text"], strict=True):
                found, weights = weighted(words_of(text.as_py()), rare.value)
                order = np.lexsort((found, common.value[(found % np.uint64(ORDER)).astype(np.int64)]))
                rest = weights[order][::-1].cumsum()[::-1]
                size = int((rest >= least * ROUNDING * rest[0]).sum())
                columns = found[order[:size]].view(np.int64), np.full(size, node), rest[:size].astype(np.float32), np.full(size, rest[0], np.float32)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=schema)

    return texts.select("node", "text").mapInArrow(cut, "key bigint, node bigint, rest float, total float")


def parity(words: list[bytes]) -> np.ndarray:
    """For each of some groups of shingles, whether the text has an odd number of them.

    Every bit in which two texts differ stands for a shingle at least that only one of them has.
    """
    found, counts = shingles(words)
    nth = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    group = mixed(np.repeat(found, counts) + nth.astype(np.uint64) * _ODD[2]) % np.uint64(64 * PARITIES)
    odd = np.bincount(group.astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def parities(texts: DataFrame) -> DataFrame:
    """The parity sketch of each text (node, text): rows (node, odd0, odd1, ...)."""
    names = ["node", *[f"odd{i}" for i in range(PARITIES)]]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([parity(words_of(text.as_py())) for text in batch["text"]], np.int64).reshape(-1, PARITIES).T
            yield pa.RecordBatch.from_arrays([batch["node"], *map(pa.array, table)], names=names)

    return texts.select("node", "text").mapInArrow(sketch, ", ".join(f"{name} bigint" for name in names))


def split_bands(
    members: DataFrame, roots: DataFrame, texts: DataFrame, rare: Broadcast, least: float
) -> tuple[DataFrame, DataFrame]:
    """The nodes of bands that hold several classes by their rarest shingles: key, node, root, rest
    and total; and the parity sketches of these nodes. In a band of two the leader has met the other."""
    rows = members.where("n > 2").select("key", "node").join(roots, "node")
    several = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    nodes = rows.join(written(several.select("key"), "mixed-bands"), "key").select("node", "root").distinct()
    nodes = written(nodes, "apart-nodes")
    texts = written(texts.join(nodes, "node").select("node", "text"), "apart-texts")
    counted = frequencies(texts, ORDER)
    common = texts.sparkSession.sparkContext.broadcast(np.zeros(ORDER, np.uint32) if counted is None else counted[1])
    rows = written(heads(texts, common, rare, least), "heads")
    common.destroy()
    return shared_keys(rows, "split").join(nodes, "node"), written(parities(texts), "parities")


def close_pairs(split: DataFrame, sketches: DataFrame, lightest: float, least: float) -> DataFrame:
    """All pairs (a, b) of nodes in different classes that share a key of ``split`` (key, node, root,
    rest, total) and may be similar.

    At the first key that two texts share, the lesser ``rest`` bounds the weight they have in common.
    The lighter text must thus have nearly all its weight left there, which few texts have at a
    common shingle. One side of each pair lies outside the largest class of the key, so a large group
    of copies is not paired with itself. The parity ``sketches`` rule out pairs that differ in too many
    shingles, each of which weighs ``lightest`` or more: most of those of a large group of copies with
    texts that are a little too far from it.
    """
    sizes = split.groupBy("key", "root").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "root")).alias("largest")
    several = sizes.groupBy("key").agg(largest, F.count("*").alias("classes")).where("classes > 1")
    several = written(several.select("key", F.col("largest.root").alias("main")), "several-classes")
    rows = written(split.join(several, "key").join(sketches, "node"), "apart-classes")
    share = least / (1 + least) * ROUNDING
    light, inside = F.col("rest") >= 2 * share * F.col("total"), F.col("root") == F.col("main")

    def pairs(lighter: DataFrame, heavier: DataFrame) -> DataFrame:
        columns = ["node", "root", "rest", "total", *[f"odd{i}" for i in range(PARITIES)]]
        x, y = (df.select("key", F.struct(*columns).alias(n)) for df, n in ((lighter, "x"), (heavier, "y")))
        order = "(x.total < y.total or x.total = y.total and x.node < y.node)"
        bound = f"least(x.rest, y.rest) >= {share} * (x.total + y.total)"
        differ = " + ".join(f"bit_count(x.odd{i} ^ y.odd{i})" for i in range(PARITIES))
        few = f"({differ}) * {lightest * ROUNDING} <= {(1 - least) / (1 + least)} * (x.total + y.total)"
        return x.join(y, "key").where(f"x.root != y.root and {order} and {bound} and {few}").select(
            F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
        )

    return pairs(rows.where(light & ~inside), rows).union(pairs(rows.where(light & inside), rows.where(~inside))).distinct()


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest doc_id; rows without an id
    come last. Rows without words all stay."""
    nodes = grouped(docs)[1]
    first = F.min(F.struct(F.isnull("first_id").alias("no_id"), "first_id", "node")).alias("first")
    several = nodes.groupBy("root").agg(first, F.sum("n_rows").alias("n")).where("n > 1")
    node, first_id = free_name(docs, "node"), free_name(docs, "first_id")
    shared = written(nodes.join(several.select("root"), "root").select(F.col("node").alias(node)), "near-duplicates")
    chosen = written(several.select(F.col("first.node").alias(node), F.col("first.first_id").alias(first_id)), "chosen")
    rows = with_node(docs, node)
    alone = rows.join(shared, node, "left_anti")
    same_id = F.col("doc_id").cast("bigint").eqNullSafe(F.col(first_id))
    kept = rows.join(chosen, node).where(same_id).dropDuplicates([node])
    return alone.select(docs.columns).union(kept.select(docs.columns))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(read_table(spark, base, "documents"))
