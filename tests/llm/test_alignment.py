"""Tokenizer alignment against a plain walk along both token lists."""

import hashlib
import os
from collections import Counter

import pytest

from eventide.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
LONG = "ordinary words, again and again; " * 3000
TEXTS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "The quick brown fox jumps over the lazy dog."),
    (4, "The quick brown fox jumps over the lazy dog."),
    (5, "naïve café 漢字 \U0001f600\U0001f600 \u0000 \t\n tabs"),
    (6, "<|endoftext|> and <s> are plain here</s>"),
    (7, "a real ▁ is changed by the piece tokenizer"),
    (8, LONG),
    (None, "unnamed   text with   gaps"),
]


def walk(a, b):
    """Linked ids and groups of two token lists [(id, bytes)] over the same bytes."""
    links, groups, group = [], [], ([], [])
    i = j = end_a = end_b = 0
    while i < len(a):
        for side, (token, _), end, other in ((0, a[i], end_a, end_b), (1, b[j], end_b, end_a)):
            if not group[side] or end >= other:
                group[side].append(token)
        links.append((a[i][0], b[j][0]))
        stop_a, stop_b = end_a + len(a[i][1]), end_b + len(b[j][1])
        if stop_a <= stop_b:
            i, end_a = i + 1, stop_a
        if stop_b <= stop_a:
            j, end_b = j + 1, stop_b
        if stop_a == stop_b:
            groups.append(group)
            group = ([], [])
    return links, groups


def expected(texts):
    first = alignment.byte_level(os.path.join(FOLDER, alignment.BYTE_FILES))
    second = alignment.pieces(os.path.join(FOLDER, alignment.PIECE_FILE))
    rows = []
    for doc_id, text in texts:
        a, b = ([(i, t.tokens[i].as_py()) for i in t.encode([text or ""])[0]] for t in (first, second))
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        rows.append((doc_id, len(a), len(b), *walk(a, b)))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for doc_id, n_a, n_b, links, groups in rows:
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if line else ""
        sums = sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links)
        yield doc_id, n_a, n_b, len(groups), len(links), *sums, digest


@pytest.mark.parametrize("block_pairs", [alignment.PAIRS, 50])
def test_equals_a_plain_walk(spark, block_pairs):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id bigint, text string, pairs int").repartition(3)
    paths = os.path.join(FOLDER, alignment.BYTE_FILES), os.path.join(FOLDER, alignment.PIECE_FILE)
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    found = alignment.align(docs, *paths, block_pairs).select(*columns).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(TEXTS), key=repr)


def test_job_on_tables(spark, tmp_path):
    spark.createDataFrame(TEXTS[:6], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignment(spark, str(tmp_path), FOLDER)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(TEXTS[:6]), key=repr)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    empty.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.document_alignment(spark, f"{tmp_path}/none", FOLDER).count() == 0


def test_very_long_blanks():
    """The fast tokenizer can't take them; ids stay those of the slow one."""
    encode = alignment.byte_level(os.path.join(FOLDER, alignment.BYTE_FILES)).encode
    assert len(encode(["x" + "\n" * 1_500_000 + "y"])[0]) > 700_000
