"""Quality scores learned from judged documents by Naive Bayes support vectors.

A text is described by which n-grams it holds: runs of one and two words, and runs of one to three
word forms. A form shows how a word is written rather than which word it is, and marks a word that
repeats the one before. Each n-gram is scaled by its log-count ratio, that is how much more usual
it is in good texts than in bad ones. On texts scaled this way and brought to length one, a linear
model with hinge loss is fitted by dual coordinate descent. A fifth of the sample is kept back to
turn its output into a probability.

The ratios are counted on at most ``COUNTED`` judged documents of each label, and the linear model
is fitted on at most ``SAMPLE`` of these. They are chosen by a hash of their ids before any text is
read, so texts are never shuffled. What travels to the driver is eight kilobytes for each document
that the model is fitted on, whatever its length.

Defined cases: null and empty texts have no n-gram and get the score of a text about which nothing
is known. Judgements other than 0 and 1 or without an id are left out, and repeated ones count once.
Where all judged documents have one label, every text scores as that label; without any judgement
every text scores 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.sketches import SEGMENTS, summarize
from eventide.sources.tables import read_table

NGRAMS = 1 << 16
COUNTED, SAMPLE = 10_000, 2000
GOOD = 0.7
COST, SWEEPS = 1.0, 30
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# Bytes by kind: small letters (with all bytes of letters beyond ASCII), capitals and digits.
SMALL, CAPITAL, DIGIT = b"aA0"
KINDS = bytes(
    SMALL if chr(b).islower() or b > 127 else CAPITAL if chr(b).isupper() else DIGIT if chr(b).isdigit() else b
    for b in range(256)
)


RUNS = np.isin(np.arange(256), [SMALL, CAPITAL, DIGIT])


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def forms(text: bytes) -> list[bytes]:
    """The words of a text with runs of small letters, capitals and digits as one sign each."""
    signs = np.frombuffer(text.translate(KINDS), np.uint8)
    again = np.zeros(len(signs), bool)
    again[1:] = (signs[1:] == signs[:-1]) & RUNS[signs[1:]]
    return signs[~again].tobytes().split()


def ngrams(text: str | None) -> np.ndarray:
    """The sorted buckets of a text's n-grams, each once."""
    plain = (text or "").encode()
    words, shapes = hashed(plain.split()), hashed(forms(plain))
    shapes[1:][words[1:] == words[:-1]] = _ODD[0]
    found = np.zeros(NGRAMS, bool)
    for kind, (column, longest) in enumerate([(words, 2), (shapes, 3)]):
        run = np.full(len(column), kind, np.uint64)
        for n in range(min(longest, len(column))):
            run = (run[: len(column) - n] ^ column[n:]) * _ODD[n]
            run ^= run >> np.uint64(29)
            found[(run >> np.uint64(32)).astype(np.int64) % NGRAMS] = True
    return np.flatnonzero(found)


class Model(NamedTuple):
    """A weight per n-gram, the scale of n-grams by which texts are brought to length one, and the
    steepness and height of the curve from outputs to probabilities."""

    weights: np.ndarray
    ratios: np.ndarray
    steep: float
    height: float


def log_count_ratios(judged: DataFrame) -> np.ndarray:
    """How much more usual each n-gram is in the texts with label 1 of ``judged`` (text, label)."""

    def build(batches) -> np.ndarray:
        counts = np.zeros((2, NGRAMS), np.uint32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                counts[label, ngrams(text.as_py())] += np.uint32(1)
        return np.hstack(counts.reshape(2, SEGMENTS, -1))

    merged = summarize(judged.select("text", "label"), build, np.add)
    if merged is None:
        return np.zeros(NGRAMS)
    bad, good = (half.ravel() + 1.0 for half in np.split(merged, 2, axis=1))
    return np.log((good / good.sum()) / (bad / bad.sum()))


def scaled(found: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[found]
    return values / max(np.sqrt((values**2).sum()), 1e-9)


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The weights of a linear model with hinge loss, by coordinate descent on its dual: each step
    solves for the multiplier of one text, which lies between 0 and ``COST``."""
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [scaled(row, ratios) for row in rows]
    weights, multipliers = np.zeros(NGRAMS), np.zeros(len(rows))
    random = np.random.Generator(np.random.PCG64(7))
    for _ in range(SWEEPS):
        moved = 0.0
        for i in random.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            new = min(max(multipliers[i] + slack, 0.0), COST)
            step, multipliers[i] = new - multipliers[i], new
            if step:
                weights[rows[i]] += step * signs[i] * values[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def curve(outputs: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """Steepness and height of the logistic curve that fits labels to outputs, by Newton's method.
    Each label weighs as much as its share of all judged texts."""
    counts = np.bincount(labels, minlength=2)
    # Targets just inside 0 and 1 keep the curve finite where the labels are well apart.
    targets = np.where(labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    weights = (shares / np.maximum(counts, 1))[labels]
    x, fit = np.stack([outputs, np.ones(len(outputs))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (weights * (targets - p)) - 1e-6 * fit
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit = fit + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def packed(texts: pa.Array) -> pa.Array:
    """Which n-grams each text holds, as bits."""
    rows = []
    for text in texts:
        found = np.zeros(NGRAMS, bool)
        found[ngrams(text.as_py())] = True
        rows.append(np.packbits(found).tobytes())
    return pa.array(rows, pa.binary())


def chosen(labels: DataFrame, counts: dict[int, int], size: int) -> DataFrame:
    """At most ``size`` of the judgements of each label: doc_id, label and ``place`` from 1."""
    # Twice as many pass by their hash, so that few are left to be ranked.
    row = F.xxhash64("doc_id", "label")
    share = F.when(F.col("label") == 1, min(1.0, 2 * size / counts[1])).otherwise(min(1.0, 2 * size / counts[0]))
    near = labels.where(F.pmod(row, F.lit(1 << 30)) / F.lit(1 << 30) < share).distinct()
    return near.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(row))).where(F.col("place") <= size)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to those of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) judges."""
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not all(counts.values()):
        height = 50.0 * ((counts[1] > 0) - (counts[0] > 0))
        return Model(np.zeros(NGRAMS), np.zeros(NGRAMS), 0.0, height)
    # Broadcast, since these are ``COUNTED`` ids of either label at most.
    judged = docs.select("doc_id", "text").join(F.broadcast(chosen(labels, counts, COUNTED)), "doc_id")
    ratios = log_count_ratios(judged)
    bits = F.arrow_udf(packed, "binary", F.ArrowUDFType.SCALAR)
    fitted = judged.where(F.col("place") <= SAMPLE).select("place", "label", bits("text").alias("bits"))
    # One text for each id, however many rows repeat it.
    fitted = fitted.groupBy("place", "label").agg(F.min("bits").alias("bits"))
    found = fitted.toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    labels = found["label"].to_numpy()
    rows = [np.flatnonzero(np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8))) for b in found["bits"]]
    kept_back = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    weights = descend([r for r, back in zip(rows, kept_back, strict=True) if not back], labels[~kept_back], ratios)
    outputs = np.array([weights[row] @ scaled(row, ratios) for row in rows])
    tried = kept_back if kept_back.any() else ~kept_back
    return Model(weights, ratios, *curve(outputs[tried], labels[tried], np.array([counts[0], counts[1]]) / sum(counts.values())))


def judge(docs: DataFrame, model: Model, into: str = "quality") -> DataFrame:
    """``docs`` with a column ``into``: how likely a text is good, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        known = Model(*shared.value)
        found = (ngrams(text.as_py()) for text in texts)
        outputs = np.array([known.weights[row] @ scaled(row, known.ratios) for row in found])
        return pa.array(1 / (1 + np.exp(-(known.steep * outputs + known.height))), pa.float64())

    return docs.withColumn(into, F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR).asNondeterministic()(F.col("text")))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learned from the judged ones among three quarters of
    them. A quarter, by the checksum of the id, is held out of training to measure accuracy on."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs, labels.where(~held_out))
    found = judge(docs, model, "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
