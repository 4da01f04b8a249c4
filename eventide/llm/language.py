"""Language identification with a string kernel.

Two texts are alike to the kernel by the character n-grams present in both, of one to three
characters, normalised by how many either has. A few landmark texts per language span the model
(Nyström approximation), and kernel ridge regression fits one scorer per language against the
rest. Since the kernel is linear in n-gram presence, landmarks and coefficients multiply into one
weight per n-gram and language; a batch of texts is scored by one matrix product with them.

Training takes at most ``SAMPLE`` documents per language, chosen by a hash of their id and text;
equal rows count once. What travels to the driver is their n-gram presence, eight kilobytes whatever their length.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as is every text if
there was nothing to learn from. Of equal scores the language first in the alphabet wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

SIZES = (1, 2, 3)
NGRAMS = 1 << 16
SAMPLE = 500
LANDMARKS = 60
RIDGE = 1e-2
# Texts whose presences are unpacked at once, a quarter of a megabyte each.
BLOCK = 64
UNKNOWN = "und"
_ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def presence(text: str) -> np.ndarray:
    """Which n-gram buckets a text fills. Letters are lower-cased; all else is a border."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes < 128) & ~((codes >= 97) & (codes <= 122)), np.uint32(32), codes)
    found = np.zeros(NGRAMS, bool)
    for n in SIZES:
        if len(codes) >= n:
            run = np.full(len(codes) - n + 1, n, np.uint32)
            for i in range(n):
                run = (run ^ codes[i : len(codes) - n + 1 + i]) * _ODD[i]
                run ^= run >> np.uint32(15)
            found[run & np.uint32(NGRAMS - 1)] = True
    return found


def packed(text: str) -> bytes:
    """``presence`` as bits."""
    return np.packbits(presence(text)).tobytes()


def unit_rows(present: list[bytes]) -> np.ndarray:
    """Packed presences as rows of length one."""
    bits = np.unpackbits(np.frombuffer(b"".join(present), np.uint8)).reshape(-1, NGRAMS)
    return bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class Model(NamedTuple):
    """Languages in alphabetical order, and one weight per n-gram and language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def fit(present: list[bytes], languages: list[str]) -> Model:
    """Kernel ridge regression on the ``packed`` presences of texts in ``languages``. Only the
    landmarks are unpacked as a whole, the other texts in blocks."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((NGRAMS, 0), np.float32), np.zeros(0))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == i)[:LANDMARKS] for i in range(len(names))])
    marks = unit_rows([present[i] for i in chosen])
    kernels = np.vstack([unit_rows(present[at : at + BLOCK]) @ marks.T for at in range(0, len(present), BLOCK)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])  # landmark kernels to Nyström features
    features = kernels @ project
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language weighs the same against the rest, however many texts it has.
    share = np.where(targets > 0, 0.5 / (targets > 0).sum(0), 0.5 / np.maximum((targets < 0).sum(0), 1))
    features = np.hstack([features, np.ones((len(features), 1))])
    solved = []
    for i in range(len(names)):
        scaled = features * share[:, i : i + 1]
        gram = scaled.T @ features + RIDGE * np.eye(features.shape[1]) / len(features)
        solved.append(np.linalg.solve(gram, scaled.T @ targets[:, i]))
    solved = np.array(solved).T
    return Model(names, marks.T @ (project @ solved[:-1]).astype(np.float32), solved[-1])


def score(texts: list[str], model: Model) -> np.ndarray:
    """The score of every text (rows) for every language (columns), by one matrix product."""
    rows = np.stack([presence(t) for t in texts])
    return (rows.astype(np.float32) @ model.weights) / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1)) + model.bias


def train(labelled: DataFrame) -> Model:
    """Fit a model to ``labelled`` (doc_id, text, lang); rows without a language are left out."""
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("row"))
    counts = {r["lang"]: r["count"] for r in known.select("lang", "row").distinct().groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    # Twice the sample passes by its hash, so that few rows per language are left to be ranked.
    rank = F.pmod("row", F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, min(1.0, 2 * SAMPLE / n))]), F.col("lang"))

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([packed(t.as_py()) for t in texts], pa.binary())

    present = F.arrow_udf(pack, "binary", F.ArrowUDFType.SCALAR)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("row"))
    chosen = known.where(rank < share).dropDuplicates(["lang", "row"]).withColumn("place", place).where(F.col("place") <= SAMPLE)
    rows = sorted((r["lang"], bytes(r["present"])) for r in chosen.select("lang", present("text").alias("present")).collect())
    return fit([bits for _, bits in rows], [lang for lang, _ in rows])


def identify(docs: DataFrame, model: Model, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and its ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        known = Model(*shared.value)
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        usable = [i for i, t in enumerate(texts) if known.languages and has_letter(t.as_py())]
        for at in range(0, len(usable), 64):
            part = usable[at : at + 64]
            found = score([texts[i].as_py() for i in part], known)
            best = found.argmax(1)
            scores[part] = np.clip((found[np.arange(len(part)), best] + 1) / 2, 0, 1)
            for i, name in zip(part, best, strict=True):
                langs[i] = known.languages[name]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    call = F.arrow_udf(predict, "lang string, score double", F.ArrowUDFType.SCALAR).asNondeterministic()
    return docs.withColumn(into, call(F.col("text")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them. A quarter, by the
    checksum of the id, is held out of training to measure accuracy on."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
