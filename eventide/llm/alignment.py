"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

Both tokenizers cut the same bytes. All token lists of a batch are flattened into columns beside
the number of their text, running sums of token lengths give each token's end, and one hash join
on text and end finds where both tokenizers end a token. Such common ends cut a text into groups,
the smallest passages that both write in whole tokens. In the joined ends, in order, the next end
of either tokenizer belongs to the token that covers the place, so every row is one pair of
overlapping tokens.

Batches count in how many texts each pair of ids is linked, and Spark adds the counts up. They are
then looked up for every text in blocks of bounded size, so texts are tokenized once and neither
they nor their links are shuffled.

Defined cases: a text is compared with a space in front, which the second tokenizer adds itself.
A text that is null or empty, or that either tokenizer changes, has no tokens and zeros
throughout. Rows that repeat an id count as texts of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.tables import read_table

# The byte-level tokenizer comes as .json and as .tiktoken. Both give the same ids, the second one faster.
BYTE_FILES, PIECE_FILE = "byte_bpe_50k", "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster one can't take longer runs of white space than about a million characters.
BLANKS = 100_000
BLANK = re.compile(rf"\s{{{BLANKS}}}")
# Bytes of text that are aligned at once; a longer text is aligned alone.
BATCH_BYTES = 1 << 21
# Linked id pairs whose counts the driver and every Python worker hold at once, 17 bytes each.
PAIRS = 1 << 22
LINKS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"
NO_BYTES = b""


class Tokenizer:
    """Token ids of texts, and the bytes and decimal id of every token."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = pc.binary_length(self.tokens).cast(pa.int64())
        self.names = pa.array(map(str, range(len(tokens))), pa.string())


@cache
def byte_level(path: str) -> Tokenizer:
    """The tokenizer of the files ``path`` names without their endings, one per Python worker."""
    import tiktoken
    import tokenizers

    def encode(text: str) -> list[int]:
        if len(text) < BLANKS or not BLANK.search(text):
            return encoding.encode_ordinary(text)
        slow = tokenizers.Tokenizer.from_file(f"{path}.json")
        slow.encode_special_tokens = True
        return slow.encode(text, add_special_tokens=False).ids

    with open(f"{path}.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [NO_BYTES] * (1 + max(ranks.values()))
    for token, rank in ranks.items():
        tokens[rank] = token
    return Tokenizer(lambda texts: [encode(f" {text}") for text in texts], tokens)


@cache
def pieces(path: str) -> Tokenizer:
    """The tokenizer of a SentencePiece model, one per Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)


def tokenized(texts: pa.Array, *tokenizers: Tokenizer) -> list[pa.ListArray]:
    """The ids of every text by each tokenizer; empty lists for texts that one of them changes."""
    plain = [text or "" for text in texts.to_pylist()]
    expected = pa.array([f" {text}".encode() if text else None for text in plain], pa.large_binary())
    same, found = expected.is_valid(), []
    for tokenizer in tokenizers:
        ids = pa.array(tokenizer.encode(plain), pa.large_list(pa.int32()))
        found.append(ids)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, tokenizer.tokens.take(ids.values)), NO_BYTES)
        same = pc.and_(same, pc.fill_null(pc.equal(joined.cast(pa.large_binary()), expected), False))
    return [pc.if_else(same, ids, pa.scalar([], ids.type)) for ids in found]


def ends(ids: pa.ListArray, tokenizer: Tokenizer, name: str) -> pa.Table:
    """One row per token: its text, where it ends there, and its id in a column ``name``."""
    text, flat = pc.list_parent_indices(ids), pc.list_flatten(ids)
    total = pc.cumulative_sum(tokenizer.lengths.take(flat)).to_numpy()
    # The sum starts anew with every text.
    before = np.concatenate([[0], total])[pc.subtract(ids.offsets, ids.offsets[0]).to_numpy()[:-1]]
    return pa.table({"text": text, "end": total - before[text.to_numpy()], name: flat})


def links(a: pa.Table, b: pa.Table) -> pa.Table:
    """All pairs of overlapping tokens: text, a, b, and whether both end there (``common``)."""
    both = a.join(b, ["text", "end"], join_type="full outer", use_threads=False).sort_by([("text", "ascending"), ("end", "ascending")])
    common = pc.and_(both["a"].is_valid(), both["b"].is_valid())
    filled = {name: pc.fill_null_backward(both[name].combine_chunks()) for name in "ab"}
    return pa.table({"text": both["text"], **filled, "common": common, "ends_a": both["a"].is_valid(), "ends_b": both["b"].is_valid()})


def written_groups(ids: pa.ListArray, tokenizer: Tokenizer, ended: pa.Array, common: np.ndarray) -> pa.Array:
    """The decimal ids of each group's tokens of one tokenizer, joined by commas."""
    borders = np.concatenate([[0], ended.to_numpy().cumsum()[common]])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(borders), tokenizer.names.take(pc.list_flatten(ids))), ",")


def aligned(texts: pa.Array, first: Tokenizer, second: Tokenizer) -> list[pa.Array]:
    """Per text the columns of ``LINKS`` after the id."""
    ids_a, ids_b = tokenized(texts, first, second)
    found = links(ends(ids_a, first, "a"), ends(ids_b, second, "b"))
    text, common = found["text"].to_numpy(), np.flatnonzero(found["common"].to_numpy())
    parts = [written_groups(ids, t, found[f"ends_{n}"], common) for ids, t, n in ((ids_a, first, "a"), (ids_b, second, "b"))]
    groups = pc.binary_join_element_wise(*parts, "|")
    borders = np.searchsorted(text[common], np.arange(len(texts) + 1))
    lines = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(borders), groups), ";")
    digests = [sha256(line.as_buffer()).hexdigest() if line.as_buffer().size else "" for line in lines]
    # Distinct pairs of every text, and how often each is linked there.
    pair = pc.bit_wise_or(pc.shift_left(found["a"].cast(pa.int64()), 32), found["b"].cast(pa.int64()))
    counted = pa.table({"text": text, "pair": pair}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
    counted = counted.sort_by("text")
    starts = pa.array(np.searchsorted(counted["text"].to_numpy(), np.arange(len(texts) + 1)), pa.int32())
    lists = [counted["pair"], counted["count_all"].cast(pa.int32())]
    per_text = np.diff(borders), np.bincount(text, minlength=len(texts))
    return [
        *[pc.list_value_length(ids).cast(pa.int64()) for ids in (ids_a, ids_b)],
        *[pa.array(numbers, pa.int64()) for numbers in per_text],
        pa.array(digests, pa.string()),
        *[pa.ListArray.from_arrays(starts, column.combine_chunks()) for column in lists],
    ]


def portions(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that the texts of a part have about ``size`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = lengths.cumsum() // size
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(start, end - start)


def token_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The alignment of every text of ``docs`` (doc_id, text), with the id pairs it links."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in LINKS.split(", ")]
        for batch in batches:
            for part in portions(batch):
                columns = aligned(part["text"], byte_level(byte_path), pieces(piece_path))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, LINKS)


def pair_counts(found: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked: a, pair, texts and whether no other pair of
    the same ``a`` has more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
            counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["pair", "texts"]).to_batches()

    counts = found.select("pairs").mapInArrow(count, "pair bigint, texts bigint")
    counts = counts.groupBy("pair").agg(F.sum("texts").alias("texts")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    return counts.join(most, "a").select("a", "pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def with_counts(found: DataFrame, counts: DataFrame) -> DataFrame:
    """``found`` with the sums of a block of pair ``counts`` over each text's links added to
    ``n_best`` and ``count_sum``."""
    block = counts.select("pair", "texts", "best").orderBy("pair").toArrow()
    shared = found.sparkSession.sparkContext.broadcast([block[name].to_numpy() for name in ("pair", "texts", "best")])

    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, texts, best = shared.value
        wanted, n = pc.list_flatten(pairs).to_numpy(), pc.list_flatten(times).to_numpy()
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        n = np.where(known[at] == wanted, n, 0).astype(np.int64)
        borders = pc.subtract(pairs.offsets, pairs.offsets[0]).to_numpy()
        sums = [np.diff(np.concatenate([[0], x.cumsum()])[borders]) for x in (n * best[at], n * texts[at])]
        return pa.StructArray.from_arrays(list(map(pa.array, sums)), names=["n_best", "count_sum"])

    call = F.arrow_udf(look_up, "n_best bigint, count_sum bigint", F.ArrowUDFType.SCALAR).asNondeterministic()
    rows = found.withColumn("sums", call("pairs", "times"))
    return rows.withColumns({name: F.col(name) + F.col(f"sums.{name}") for name in ("n_best", "count_sum")}).drop("sums")


def align(docs: DataFrame, byte_path: str, piece_path: str, block_pairs: int = PAIRS) -> DataFrame:
    """Per text of ``docs`` (doc_id, text): its tokens, groups and links, how many links are the
    most usual ones of their first token, and the counts of all its links added up."""
    spark = docs.sparkSession
    path = work_dir(spark, "alignment")
    token_links(docs, byte_path, piece_path).write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")
    pair_counts(found).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    found = found.withColumns({name: F.lit(0).cast("bigint") for name in ("n_best", "count_sum")})
    blocks = -(-counts.count() // block_pairs)
    for number in range(blocks):
        found = with_counts(found, counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == number))
        if number < blocks - 1:
            # Written, so that no task ever holds more than one block.
            found.write.parquet(f"{path}/links-{number}")
            found = spark.read.parquet(f"{path}/links-{number}")
    return found.drop("pairs", "times")


def document_alignment(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer align in every document. ``tokenizers`` is the
    folder of their files, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_FILES), os.path.join(folder, PIECE_FILE)
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    return align(read_table(spark, base, "documents").select("doc_id", "text"), *paths).select(*columns)
