"""Quality scores: accuracy on held-out texts and defined results on odd rows."""

import random

import numpy as np
import pytest

from eventide.llm import judged

WORDS = "tree house river walks quickly under old bridge while rain falls on green hills near town".split()


def text(good: bool, seed: int) -> str:
    """Made-up prose, or the same words shouted, repeated or with signs between them."""
    pick = random.Random(seed)
    words = pick.choices(WORDS, k=pick.randint(20, 200))
    if good:
        return " ".join(words).capitalize() + "."
    spoil = seed % 3
    return " ".join(f"{w.upper()}!!" if spoil == 0 else f"{w} {w} {w}" if spoil == 1 else f"{w}$$%" for w in words)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("judged"))
    docs = [(i, text(i % 4 != 1, i)) for i in range(1200)] + [(5000, None), (5001, ""), (5002, text(True, 1) * 2000)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 1), 0) for i in range(1200)] + [(5000, 1, 0), (5001, None, 0), (9999, 0, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_accuracy_on_held_out_texts(spark, tables):
    rows = {r.doc_id: r for r in judged.document_scores(spark, tables).collect()}
    assert len(rows) == 1203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    held_out = [r for r in rows.values() if r.held_out and r.doc_id < 1200]
    assert len(held_out) > 200
    assert np.mean([r.predicted == (r.doc_id % 4 != 1) for r in held_out]) > 0.97
    assert rows[5000].score == rows[5001].score and rows[5002].predicted == 1


def test_one_label_or_none(spark):
    schema = "doc_id bigint, text string, label int, score string"
    rows = spark.createDataFrame([(1, "good words", 1, "x"), (1, "good words", 1, "x"), (None, None, 1, None), (2, "odd", 7, "x")], schema)
    scores = [r.found for r in judged.judge(rows, judged.train(rows, rows), "found").collect()]
    assert len(scores) == 4 and min(scores) > 0.99
    assert {r.found for r in judged.judge(rows, judged.train(rows, rows.limit(0)), "found").collect()} == {0.5}
    assert judged.judge(rows.limit(0), judged.train(rows, rows)).count() == 0


def test_dual_descent_separates_and_keeps_its_bounds():
    rows = [np.array([0, 2]), np.array([0, 3]), np.array([1, 2]), np.array([1, 3])]
    labels, ratios = np.array([1, 1, 0, 0]), np.zeros(judged.NGRAMS)
    ratios[:4] = 1, -1, 0.1, 0.1
    weights = judged.descend(rows, labels, ratios)
    outputs = np.array([weights[r] @ judged.scaled(r, ratios) for r in rows])
    assert ((outputs > 0) == (labels == 1)).all() and np.abs(outputs).max() <= 4 * judged.COST
