"""Packing of tokenized documents into training sequences by best-fit decreasing.

Best-fit decreasing looks only at lengths, and there are no more different lengths than a
sequence has tokens. So the plan is made on the histogram of piece lengths, which stays that
small for any corpus, and covers runs of equal pieces at once; Spark then numbers the pieces of
each length and computes every piece's place from its number. Neither texts nor tokens move.

Defined cases: a null or empty text is a document of one end token. Rows with equal or null ids
are packed as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventide.session import work_dir
from eventide.sources.tables import read_table

END_TOKEN = 1
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words whose tokens a Python worker keeps (about 200 bytes each).
WORDS_KEPT = 1_000_000
# A comma or full stop that ends a word is a token of its own in any case.
WORD_END = re.compile(rb"(?<=[a-z])[,.](?=\s|$)")


class Encoder:
    """Token ids of whole texts, remembering the ids of each word.

    The tokenizer lower-cases, treats white space only as a border and never merges across it,
    so a text's ids are those of its words in a row. Texts that may hold a special token are
    encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if "<|" in text:
            return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = WORD_END.sub(rb" \g<0>", text.encode().lower()).split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set(words).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoded = self.tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, _pack(e.ids)) for w, e in zip(part, encoded, strict=True))
        return b"".join(map(self.known.__getitem__, words))


def _pack(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than ``length`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids
    themselves as little-endian 32-bit numbers.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    fields += [("ids_crc32", pa.int64())] + ([("ids", pa.binary())] if with_ids else [])
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).ids
        end = END_TOKEN.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    row = (doc_id, piece, at // 4, len(part) // 4, crc32(part), part)
                    rows.append(row[: len(fields)])
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )

    types = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, types + (", ids binary" if with_ids else ""))


class Placement(NamedTuple):
    """Pieces ``first_rank <= rank < end_rank`` of one length fill sequences from
    ``first_sequence`` on, ``each`` to a sequence, starting at ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class OpenRoom:
    """Sequences by the room left in them, with a segment tree over the amounts of room.

    A leaf tells whether sequences with just that room are open, so the tightest one that still
    takes a piece is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on with this room left."""
        if count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        """Remove one run of sequences with this room."""
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` among open sequences."""
        node = length + self.size
        while not self.used[node]:
            while node & 1:  # a right child: nothing wider in its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.size


def plan(counts: Iterable[tuple[int, int]], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Best-fit decreasing over ``(length, count)`` pairs.

    Placing equal pieces one by one would fill the tightest sequence as often as it takes them
    and then turn to the next equally full one, so whole runs are placed at once.
    """
    rooms, placed, sequences = OpenRoom(capacity), [], 0
    for length, count in sorted(counts, reverse=True):
        rank = 0
        while rank < count:
            room = rooms.tightest(length)
            if room is None:
                room = capacity
                run = sequences, -(-(count - rank) // (capacity // length))
                sequences += run[1]
            else:
                run = rooms.take(room)
            first, n = run
            each = room // length
            full = min(n, (count - rank) // each)
            rest = count - rank - full * each if full < n else 0
            end = rank + full * each + rest
            placed.append(Placement(length, rank, end, first, each, capacity - room))
            rooms.add(room - each * length, first, full)
            if rest:
                rooms.add(room - rest * length, first + full, 1)
            rooms.add(room, first + full + bool(rest), n - full - bool(rest))
            rank = end
    return placed


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_group: int = 100_000) -> DataFrame:
    """Give each piece its ``sequence_id`` and gapless ``offset``.

    ``cut`` is read more than once and must return the same rows each time, as a written table
    does. Pieces of one length are numbered in groups of about ``rows_per_group``, so a length
    that a large share of all pieces have is spread over many tasks.
    """
    spark = cut.sparkSession
    counts = [(r["length"], r["count"]) for r in cut.groupBy("length").count().collect()]
    placements = plan(counts, capacity)
    groups = 1 + sum(n for _, n in counts) // rows_per_group
    order = ["doc_id", "piece", "start", "ids_crc32"]
    cut = cut.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    before = (
        cut.groupBy("length", "part")
        .count()
        .select(
            "length",
            "part",
            (
                F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
                - F.col("count")
            ).alias("before"),
        )
    )
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = cut.withColumn("number", number).join(before, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("number") + F.col("before"))
    fields = [T.StructField(f, T.LongType()) for f in Placement._fields]
    # At most two runs of sequences per length, each with fewer than a hundred different lengths.
    placed = F.broadcast(spark.createDataFrame(placements, T.StructType(fields))).alias("p")
    inside = F.col("rank") - F.col("first_rank")
    same = (F.col("c.length") == F.col("p.length")) & (F.col("rank") >= F.col("first_rank"))
    return ranked.alias("c").join(placed, same & (F.col("rank") < F.col("end_rank"))).select(
        *[f"c.{c}" for c in cut.columns if c != "part"],
        (F.col("first_sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + inside % F.col("each") * F.col("c.length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: per sequence, the joined ids of its pieces.

    ``packed`` is the result of ``pack`` on pieces cut with their ids.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize, cut and pack ``docs``. The pieces' lengths are written to the shared work
    folder first, so that the texts are tokenized once."""
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces(docs, tokenizer_path).write.parquet(path)
    return pack(spark.read.parquet(path))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return packed_documents(read_table(spark, base, "documents"))
