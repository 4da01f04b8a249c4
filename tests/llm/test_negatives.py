"""Hard negatives against a plain search over all pairs of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(rows):
    """The expected result for rows with distinct ids."""
    rows = [(i, v, (x + 1) % 10 if i % 7 == 0 else x) for i, v, x in rows if x is not None and v is not None]
    rows = [(i, np.floor(np.array(v, float) * 256), x) for i, v, x in rows if None not in v and np.isfinite(np.array(v, float)).all()]
    for anchor, vector, label in rows:
        if anchor % 50:
            continue
        scored = sorted((-int(v @ vector), i, x) for i, v, x in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, i) for s, i, x in scored if x != label and 50 * -p <= 100 * -s <= 95 * -p]
            yield from ((anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:3], 1))


def rows(seed, n, size, scale=1.0):
    """Made-up vectors around a few centres, many of them equal."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, size))
    vectors = np.round((centres[random.integers(0, 4, n)] + 0.6 * random.normal(size=(n, size))) * scale, 1)
    vectors[: n // 5] = vectors[0]
    return [(i, [float(np.float32(x)) for x in v], int(x)) for i, v, x in zip(range(n), vectors, random.integers(0, 3, n), strict=True)]


@pytest.mark.parametrize(("size", "scale"), [(12, 0.3), (64, 0.2), (3, 3000.0)])
def test_job_equals_a_plain_search(spark, tmp_path, size, scale):
    table = rows(size, 600, size, scale)
    table += [(650, None, 1), (700, [None] * size, 1), (750, [float("nan")] * size, 1), (800, [float("inf")] * size, 1), (850, [1.0] * size, None)]
    spark.createDataFrame(table, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = list(map(tuple, negatives.embedding_negatives(spark, str(tmp_path)).collect()))
    assert len(found) > 50 and sorted(found) == sorted(plain(table))


def test_blocks_and_odd_rows(spark):
    """Small blocks give the same rows; repeated ids, short vectors and an empty table have a defined result."""
    table = rows(1, 300, 8) + [(50, [1.0] * 8, 1), (50, [1.0] * 8, 1), (401, [2.0], 2), (403, [], 0)]
    data = spark.createDataFrame([(*r, "x") for r in table], SCHEMA + ", anchor string")
    vectors = data.select("vec_id", F.col("label").cast("bigint"), negatives.whole_numbers("embedding").alias("vector"), "anchor")
    whole, parts = (negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, size).collect() for size in (1000, 2))
    assert whole and sorted(whole) == sorted(parts)
    assert all(r.anchor_id != r.positive_id for r in whole)
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_scores_are_inner_products():
    random = np.random.default_rng(3)
    for top, bits in ((5, 4), (30_000, 16), (2**40, 42)):
        anchors, vectors = random.integers(-top, top, (7, 20)), random.integers(-top, top, (9, 20))
        table, index = negatives.subset_sums(anchors), negatives.planes(vectors, bits)
        assert (negatives.scores(table, index) == vectors @ anchors.T).all()
