"""Whole jobs against plain versions of what they return, row by row."""

import base64
import hashlib
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventide.llm import line_dedup, quality, secret_scan, urls, warc
from tests.compare import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def rows_of(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def same(found, wanted):
    assert Counter(map(tuple, found.collect())) == Counter(wanted)


def test_quality(spark, base):
    wanted = []
    for row in rows_of(base, "documents"):
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        measures = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        wanted.append((row["doc_id"], *measures, len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    result = quality.document_quality(spark, base).cache()
    same(result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), wanted)
    rows = result.collect()
    assert not any(r.kept and r.base_failed for r in rows)
    failed = Counter(e.rule for r in rows for e in r.failed_rules)
    alone = Counter(r.failed_rules[0].rule for r in rows if len(r.failed_rules) == 1)
    assert failed and all((e.n_failed, e.n_failed_alone) == (failed[e.rule], alone[e.rule]) for r in rows for e in r.failed_rules)
    assert all(r.kept == (not r.failed_rules) for r in rows)


def test_repeated_lines(spark):
    docs = rows_of(data_dir("sf0.001"), "documents")
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = {}
    for row in docs:
        for line in set(map(key, (row["text"] or "").split("\n"))):
            holders.setdefault(line, set()).add(row["doc_id"])
    wanted = []
    for row in docs:
        lines = (row["text"] or "").split("\n")
        stays = [x for x in lines if len(key(x)) < 20 or len(h := holders[key(x)]) < 3 or row["doc_id"] == max(h)]
        wanted.append((row["doc_id"], len(lines), len(lines) - len(stays), hashlib.sha256("\n".join(stays).encode()).hexdigest()))
    same(line_dedup.document_lines(spark, data_dir("sf0.001")).select("doc_id", "n_lines", "n_dropped", "kept_sha256"), wanted)


def test_archive(spark, base):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in rows_of(base, "pages")]
    first = {}
    for page_id, body in pages:
        if page_id is not None:
            first[body] = min(first.get(body, page_id), page_id)
    wanted = []
    for page_id, body in pages:
        origin = first.get(body)
        revisit = origin is not None and page_id != origin
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        wanted.append((page_id, len(body), digest, "revisit" if revisit else "response", origin if revisit else None))
    same(warc.page_archive(spark, base), wanted)


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_page_rules(spark, base):
    found = {}
    for row in urls.page_verdicts(spark, base).collect():
        found.setdefault(row.page_id, []).append(row)
    for row in rows_of(base, "pages"):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host = re.sub(r"[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
        path = m[2] if m else ""
        fits = [r for r in RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        mine = [(r.host, r.path, r.rule, r.verdict if best else None) for r in found[row["page_id"]]]
        assert (host, path, best and best[0] + best[1], best and best[2]) in mine


PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def test_plain_secrets(spark, base):
    wanted = []
    for row in rows_of(base, "documents"):
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
            spans += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, row["text"] or "") if len(m[group]) >= least]
        text = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = Counter(kind for *_, kind in spans)
        wanted.append((row["doc_id"], *(counts[k] for k in PLAIN), hashlib.sha256(text.encode()).hexdigest()))
    same(secret_scan.document_secrets(spark, base).drop("spans"), wanted)
