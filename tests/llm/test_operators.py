"""Small made-up texts with known results for each operation on text corpora."""

import base64
import hashlib
import json
import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm import decontaminate, language, licenses, line_dedup, near_dup, packing, quality, secret_scan, urls, warc
from eventide.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ledger string, gone int"


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(3, 9))) for _ in range(words))


def documents(spark, texts):
    """Rows with two more columns, whose names clash with some that the operations use."""
    return spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """A null text, an empty one, a long one, a repeated row, ties and a row without an id."""
    same = prose(1, 80)
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, same), (4, same), (5, same), (None, same), (6, prose(2, 60_000)), (7, "a")]
    return documents(spark, texts)


def test_measures():
    assert quality.measure_text(None) == (0, 0, 0, 0, 0, 0, 0)
    text = "a b c a b c x\nsame line\nsame line\n#$ OK\u00a0no"
    #             words, chars, symbols, lines, repeated lines, words in repeated windows, capitals
    assert quality.measure_text(text) == (13, 30, 2, 4, 1, 6, 0)


def test_ledger_and_ablation(spark):
    rows = quality.ledger(documents(spark, [(1, "A"), (2, prose(3, 70)), (3, "x " * 60)]), into="found")
    bits = {r.doc_id: r.found.fail_bits for r in rows.collect()}
    few, repeated = quality.mask_of("few_words"), quality.mask_of("repeated_words")
    assert bits[2] == 0 and bits[1] & few and bits[3] & repeated
    lost = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(rows.select("found.fail_bits"), "base").collect()}
    assert lost == {"few_words": (1, 1), "repeated_words": (1, 1)}


def test_line_dedup(spark):
    long = "This line is long enough to count"
    texts = [(1, f"{long}\nown one"), (2, f" {long.upper()} \nx\n{long}"), (3, f"{long}\n{long}"), (4, None), (None, long)]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts), "out").collect()
    found = {r.doc_id: (r.out.text, r.out.n_lines, r.out.n_dropped) for r in rows}
    assert found == {1: ("own one", 2, 1), 2: ("x", 3, 2), 3: (f"{long}\n{long}", 2, 0), 4: ("", 1, 0), None: (long, 1, 0)}


def test_archive_round_trip(spark):
    pages = [(3, "http://a/\r\nX: y", "same"), (1, "http://b/", "same"), (2, None, None), (4, "u", "caf\u00e9\r\n\r\nWARC/1.1\r\n")]
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    warc.store(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, "2025-01-01T00:00:00Z")
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for page_id, _, html in pages:
        record = warc.restore(spark, path).where(f"page_id = {page_id}").first().record.encode()
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) + 4 == len(block)
        body = (html or "").encode()
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert fields["WARC-Type"] == ("revisit" if page_id == 3 else "response")
        if page_id != 3:
            assert block.partition(b"\r\n\r\n")[2] == body + b"\r\n\r\n"
    warc.export(warc.restore(spark, path), f"{path}-files")
    whole = b"".join(r.content for r in spark.read.format("binaryFile").load(f"{path}-files/*.gz").select("content").collect())
    assert whole.startswith(b"\x1f\x8b")


def test_language():
    texts = [("en", f"the thing with the {prose(i, 5)} that") for i in range(30)]
    texts += [("de", f"und der sch\u00f6ne {prose(i, 5)} f\u00fcr") for i in range(30)]
    model = language.fit([language.packed(t) for _, t in texts], [x for x, _ in texts])
    found = language.score(["with the that thing", "f\u00fcr und der sch\u00f6n"], model).argmax(1)
    assert [model.languages[i] for i in found] == ["en", "de"]


def test_language_without_letters(spark, odd):
    found = language.identify(odd, language.fit([], []), "out").collect()
    assert {(r.out.lang, r.out.score) for r in found} == {("und", 0.0)}


def test_language_sample_is_bounded(spark, monkeypatch):
    """Rows without an id, rows that share one, and equal rows."""
    rows = [(None, f"the {i}", "en") for i in range(700)] + [(1, f"und {i}", "de") for i in range(700)] + [(2, "le", "fr")] * 700
    monkeypatch.setattr(language, "fit", lambda present, languages: languages)
    taken = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {x: taken.count(x) for x in taken} == {"en": language.SAMPLE, "de": language.SAMPLE, "fr": 1}


def test_language_held_out(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert all(crc32(str(r.doc_id).encode()) % 4 == 2 for r in held)
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) >= 0.95 * len(held)


def test_licences(spark):
    mit, apache = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["Apache-2.0"]
    files = [(1, "a/LICENSE", mit), (2, "a/b/c/x.txt", "no word"), (3, "a/b/y.txt", f"z\n{apache}."), (4, "q/x", None), (5, None, mit)]
    rows = licenses.detect(spark.createDataFrame(files, "doc_id bigint, path string, text string"), licenses.builtin_templates(spark))
    found = {r.doc_id: (r.licence, r.origin) for r in rows.collect()}
    assert found == {1: ("MIT", "notice"), 2: ("MIT", "a"), 3: ("Apache-2.0", "notice"), 4: (None, None), 5: ("MIT", "notice")}


MIT_LICENSE = """MIT License

Copyright (c) 2024 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
COPYING = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works."""
HEADER = """/* Reads files.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful.
 */
int main() {{ return 0; }}"""


def test_usual_licence_texts(spark):
    """Licence files, headers in comments and tags, among them files with no licence of their own."""
    files = {
        "a/LICENSE": (MIT_LICENSE, "MIT", "notice"), "a/src/x.py": ("x = 1", "MIT", "a"), "b/COPYING": (COPYING, "GPL-3.0", "notice"),
        "b/y.c": ("int y;", "GPL-3.0", "b"), "c/two.c": (HEADER.format(2), "GPL-2.0", "notice"), "c/three.c": (HEADER.format(3), "GPL-3.0", "notice"),
        "c/tag.rs": ("// SPDX-License-Identifier: MIT\nfn main() {}", "MIT", "notice"), "c/LICENSE-APACHE": ("Licensed under the Apache License, Version 2.0", "Apache-2.0", "notice"),
        "c/tag.c": ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0", "notice"), "d/talk.txt": ("They had a license to drive and a permit to fish.", None, None),
        "d/long.txt": (f"{prose(4, 20_000)} license", None, None),
    }
    rows = [(n, path, text) for n, (path, (text, *_)) in enumerate(files.items())]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, path string, text string")
    found = licenses.detect(table, licenses.builtin_templates(spark)).collect()
    assert sorted((r.path, r.licence, r.origin) for r in found) == sorted((path, *want) for path, (_, *want) in files.items())
    assert licenses.detect(table.limit(0), licenses.builtin_templates(spark)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://X.Example.org/es/1?q": ("x.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/#x://y/": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://casino-bonus.example.net/slots": ("casino-bonus.example.net", "/slots", None, "block"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    found = urls.judge(rows, urls.train(urls.labelled_urls(spark))).orderBy("page_id").collect()
    for row, want in zip(found, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == want[:3]
        assert row.verdict == want[3] or want[3] is None


def test_secrets():
    """The credentials are made up."""
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.c2ln"
    number = lambda n: b"\x02" + bytes([len(n)]) + n
    inner = number(b"\0") + b"".join(number(bytes([i]) * 16) for i in range(1, 6))
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    broken = base64.b64encode(b"\x30" + bytes([len(inner) - 1]) + inner).decode()
    kinds = lambda text: [k for _, _, k in secret_scan.spans_of(text)]
    assert kinds(None) == kinds("") == kinds("token: abc") == kinds(f"see {broken}") == []
    assert kinds(f"see {token}") == ["token"] and kinds(f"see {key}") == ["key"]
    assert secret_scan.spans_of('\u00e9 Password = "hunter22" AKIA' + "A" * 16) == [(2, 22, "assign"), (24, 44, "access")]
    assert kinds("0" * 23) == [] and kinds("0" * 24) == ["hex"]


def test_wrapped_keys():
    """The keys are made up."""
    number = lambda n: b"\x02\x40" + n * 64
    inner = b"\x02\x01\0" + b"".join(number(bytes([i])) for i in range(1, 8))
    key = base64.b64encode(b"\x30\x82" + len(inner).to_bytes(2, "big") + inner).decode()
    lines = [key[at : at + 64] for at in range(0, len(key), 64)]
    frame = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n"):
        whole = gap.join([frame[0], *lines, frame[1]])
        assert secret_scan.spans_of(f'{{"k": "{whole}{gap}"}}') == [(7, 7 + len(whole), "key")]
        bare = gap.join(lines)
        assert secret_scan.spans_of(f"k: {bare}{gap}end") == [(3, 3 + len(bare), "key")]
    escaped = json.dumps("\n".join([frame[0], *lines, frame[1]])).replace("/", "\\/")
    assert [k for _, _, k in secret_scan.spans_of(escaped)] == ["key"]
    assert secret_scan.spans_of("\n".join(lines[:-1])) == []


def test_keys_among_other_base64():
    """The keys are made up. Each is found whatever base64 of the same width follows it."""
    number = lambda n, size: b"\x02\x40" + bytes([n]) * 64 if size == 64 else b"\x02" + bytes([size]) + bytes([n]) * size
    for size in range(30, 61):  # so that keys end at every place of a line
        inner = b"\x02\x01\0" + b"".join(number(i, 64) for i in range(1, 7)) + number(9, size)
        rsa = b"\x30\x82" + len(inner).to_bytes(2, "big") + inner
        part = lambda data: len(data).to_bytes(4, "big") + data
        ssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(b"p" * 51) + part(b"s" * (100 + size))
        for key in rsa, ssh:
            coded = base64.b64encode(key).decode()
            wrapped = "\n".join(coded[at : at + 64] for at in range(0, len(coded), 64))
            more = "\n".join(["Q" * 64] * 5)
            assert secret_scan.spans_of(f"{more}\n{wrapped}\n{more}") == [(325, 325 + len(wrapped), "key")]
            assert secret_scan.spans_of(f"{wrapped}\n{wrapped}") == [(0, len(wrapped), "key"), (len(wrapped) + 1, 2 * len(wrapped) + 1, "key")]
            assert secret_scan.spans_of(wrapped.rstrip("=") + "QQQQ") == []


def test_time_for_long_base64_grows_with_its_length():
    """Counts the characters decoded, which is what takes the time."""
    def decoded(n_bytes: int) -> int:
        coded, total = base64.b64encode(random.Random(3).randbytes(n_bytes)).decode(), 0
        decode = secret_scan.from_base64

        def counting(text):
            nonlocal total
            total += len(text)
            return decode(text)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(secret_scan, "from_base64", counting)
            assert secret_scan.spans_of("\n".join(coded[at : at + 76] for at in range(0, len(coded), 76))) == []
        return total

    assert decoded(4_000_000) < 4_000_000


def test_near_duplicates(spark, odd):
    base = prose(9, 200).split()
    near, far = [*base[:100], "new", *base[101:]], [*base[:60], *prose(10, 140).split()]
    more = documents(spark, [(20, " ".join(base)), (21, " ".join(near)), (22, " ".join(far)), (23, " ".join(base).upper())])
    found = {r.doc_id: r.class_id for r in near_dup.classes(odd.union(more)).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, None: None, 6: 6, 7: 7, 20: 20, 21: 20, 22: 22, 23: 20}


def test_near_duplicates_around_one_boilerplate(spark):
    """Pages that share most of their words, and pairs among them that share more."""
    frame, texts = prose(100, 330), []
    for i in range(600):
        twin = i < 150
        own = prose(1000 + (i // 2 if twin else i), 70).split()
        texts.append((i, f"{frame} {' '.join(own[:40] if twin else own)} {prose(5000 + i, 30) if twin else ''}"))
    found = {r.doc_id: r.class_id for r in near_dup.classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 if i < 150 else i for i in range(600)}


def test_edited_copies_in_a_large_group(spark):
    """What all copies share is common, and still makes an edited copy similar to the original."""
    original = prose(200, 304).split()
    texts = [(i, " ".join(original)) for i in range(100)] + [(i, prose(i, 50)) for i in range(200, 360)]
    texts += [(i, " ".join([*original[:272], *prose(i, 32).split()])) for i in range(100, 140)]
    found = {r.doc_id: r.class_id for r in near_dup.classes(documents(spark, texts)).collect()}
    assert found == {i: 0 if i < 140 else i for i, _ in texts}


def test_pairs_that_share_only_common_passages(spark):
    """Each passage is in a hundred texts, and only pairs of texts have nearly all of theirs in common."""
    frame, passages, gap = prose(400, 130), [prose(500 + i, 12) for i in range(40)], prose(401, 4)
    texts = []
    for i in range(400):
        chosen = random.Random(i // 2).sample(range(40), 11)
        own = sorted(chosen[:10] if i % 2 else chosen[1:])
        texts.append((i, f" {gap} ".join([frame, *(passages[k] for k in own)])))
    found = {r.doc_id: r.class_id for r in near_dup.classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(400)}


def test_only_close_pairs_of_a_crowded_band_are_compared(spark):
    """Texts around one frame, and copies of a text that are edited a little or a little too much."""
    frame, original = prose(600, 120), prose(601, 150).split()
    texts = {i: f"{frame} {prose(700 + i, 60)}" for i in range(200)}
    for i in range(200, 300):
        words, pick = list(original), random.Random(i)
        for at in pick.sample(range(0, 150, 6), 1 if i < 280 else 5 if i < 299 else 2):
            words[at] = f"new{i}"
        texts[i] = " ".join(words)
    rare = spark.sparkContext.broadcast(near_dup.rarity(documents(spark, texts.items())))
    members = spark.createDataFrame([(0, i, 300) for i in texts], "key bigint, node bigint, n bigint")
    roots = spark.createDataFrame([(i, 200 if 200 <= i < 280 else i) for i in texts], "node bigint, root bigint")
    rows = spark.createDataFrame(list(texts.items()), "node bigint, text string")
    split = near_dup.split_bands(members, roots, rows, rare, 0.8)
    found = {(r.a, r.b) for r in near_dup.close_pairs(*split, float(rare.value.min()), 0.8).collect()}
    sets = {i: near_dup.weighted(near_dup.words_of(text), rare.value) for i, text in texts.items()}
    apart = [(a, b) for a in texts for b in range(max(a + 1, 280), 300)]
    similar = {(a, b) for a, b in apart if near_dup.similarity(sets[a], sets[b]) >= 0.8}
    assert similar and similar <= found
    assert len(found) < 200


def test_one_row_of_each_class_stays(spark):
    """Rows repeated with their id or without one, and an id with two texts."""
    a, b, c, d = (prose(i, 100) for i in range(300, 304))
    texts = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (4, f"{d} more"), (5, "")]
    kept = near_dup.one_per_class(documents(spark, texts)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (0, b), (3, c), (3, d), (5, "")])


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(31, 30), (30, 31), (40, 40)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(2, 21)} | {31: 30}


def test_string_tiling(spark, odd):
    item = prose(5, 12).split()
    moved = " ".join(["x", *item[6:], "y", "z", *item[:6]])
    words = decontaminate.word_hashes
    assert decontaminate.tiles(words(" ".join(item)), words(moved)) == [(0, 9, 6), (6, 1, 6)]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    docs = odd.union(documents(spark, [(50, moved), (51, " ".join(item[:5]))]))
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontaminate.leaks(docs, tests).collect()] == [(50, 7, 1.0)]
    assert decontaminate.clean(docs, tests).count() == docs.count() - 1


def test_best_fit_plan():
    pick = random.Random(4)
    lengths = [pick.choice([pick.randint(1, 100), 100, 37]) for _ in range(3000)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):  # best-fit decreasing, one piece at a time
        fits = [(r, i) for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(100 - n)
    placed = packing.plan([(n, lengths.count(n)) for n in set(lengths)], 100)
    fills: dict[int, list] = {}
    for p in placed:
        for k in range(p.end_rank - p.first_rank):
            fills.setdefault(p.first_sequence + k // p.each, []).append((p.offset + k % p.each * p.length, p.length))
    for parts in fills.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(fills) == len(rooms) and sum(map(len, fills.values())) == 3000


def test_packing_keeps_every_token(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["It's, e.g., caf\u00e9.\u00a0OK ,. x.", "<|endoftext|> A\u03a3 \u03a3", "", "a,b. c, 12,5."]
    direct = Tokenizer.from_file(path)
    for text in texts:
        assert packing.encoder(path).ids(text) == np.array(direct.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    cut = packing.pieces(odd, path, with_ids=True).persist()
    packed = packing.pack(cut)
    assert packed.count() == cut.count()
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * cut.agg({"length": "sum"}).first()[0]
    assert max(len(r.ids) for r in whole) <= 4 * packing.SEQUENCE_TOKENS


def test_pipeline_stages_on_odd_and_empty_tables(spark, sf001, odd):
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf001)
            assert name == "pack" or set(out.columns) == set(docs.columns)
            out.collect()
