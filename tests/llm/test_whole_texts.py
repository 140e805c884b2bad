"""Operators on long, edited and odd texts, and their reports against plain versions.

All texts and credentials that a test builds are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from faresight.llm import decontamination, language, queries, secrets, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def _edited(rng, words, share):
    """The words with this share of them replaced, deleted or followed by another."""
    out = list(words)
    for at in sorted(rng.sample(range(len(words)), int(share * len(words))), reverse=True):
        out[at : at + 1] = rng.choice([_words(rng, 1), [], [out[at], *_words(rng, 1)]])
    return out


@pytest.mark.parametrize(("low", "high"), [(15, 60), (100, 200), (200, 300), (400, 800)])
def test_leaks_with_as_many_edits_as_allowed(spark, low, high):
    rng = random.Random(low)
    items = [_words(rng, rng.randint(low, high)) for _ in range(60)]
    texts = [" ".join(_words(rng, 80) + _edited(rng, item, 0.2) + _words(rng, 80)) for item in items]
    clean = [(1000 + i, " ".join(_words(rng, 500)), "en", "s") for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)] + clean, DOCUMENT)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 0.9 * len(items)
    kept = {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()}
    assert kept == {r[0] for r in docs.select("doc_id").collect()} - {doc for doc, _ in found}


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    rng = random.Random(4)
    items = [_words(rng, 30) for _ in range(12)]
    rows = [(None, " ".join(x), "en", "s") for x in items[:3]] + [(i, " ".join(x), "en", "s") for i, x in enumerate(items)]
    docs = spark.createDataFrame([*rows, (99, None, None, None), (98, "", None, None)], DOCUMENT)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items[:8])], "item_id long, text string")
    want = sorted(map(str, decontamination.benchmark_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 3)
    assert sorted(map(str, decontamination.benchmark_leaks(docs, benchmark).collect())) == want and len(want) == 11
    kept = [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()]
    assert sorted(kept) == [8, 9, 10, 11, 98, 99]  # rows without an id are judged too


def test_a_language_whose_texts_open_with_numbers_is_learned(spark):
    rng = random.Random(2)
    # Languages repeat their words; random letters alone would compress best without any dictionary.
    vocabulary = {lang: _words(rng, 300) for lang in ("aa", "bb")}
    text = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    rows = [(i, ("7 " * 1000 if lang == "bb" else "") + text(lang, 300), lang, "s") for i in range(20) for lang in vocabulary]
    model = language.fit_language(spark.createDataFrame(rows, DOCUMENT))
    assert min(map(len, model.dictionaries.values())) > 20_000  # more than a short excerpt of each
    asked = spark.createDataFrame([(i, text(lang, 40), lang, "s") for i, lang in enumerate([*vocabulary] * 10)], DOCUMENT)
    found = model.identify(asked).join(asked, "doc_id")
    assert found.where("language = lang").count() == 20


def test_toxic_rows_are_dropped_whatever_their_id(spark):
    weights = np.zeros(1 << toxicity.BUCKET_BITS, dtype=np.float32)
    for _, buckets in toxicity._grams(np.frombuffer(b"zzzzz", dtype=np.uint8), np.array([0, 5])):
        weights[buckets] = 10
    docs = spark.createDataFrame([(1, "zzzzz", "en", "s"), (1, "fine", "en", "s"), (None, "zzzzz", "en", "s"), (2, None, "en", "s")], DOCUMENT)
    kept = toxicity.ToxicityModel(weights, -5.0).without_toxic(docs)
    assert kept.schema == docs.schema and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "fine"), (2, None)]


def test_secrets_take_time_in_line_with_the_text():
    part = "user: someone\nkey Ab3dEf6hIj9kLmN0pQ\nhost: db.example\npassword = hunter2222\n"
    seconds = []
    for n in (2000, 8000):
        began = time.process_time()
        assert len(secrets.find_secrets(part * n)) == 4 * n
        seconds.append(time.process_time() - began)
    assert seconds[1] < 9 * seconds[0]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_secret_report_equals_a_plain_version(spark, folder, request):
    base = f"{request.getfixturevalue('tiny_dir')}/../{folder}"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 6), ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24)]
    rows = queries.run_secret_scan(spark, base).collect()
    assert {r.doc_id for r in rows} == docs.keys()
    for r in rows:
        found = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern, least) in enumerate(kinds)
            for m in pattern.finditer(docs[r.doc_id])
            if len(m[m.lastindex]) >= least
        ]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == x for _, k, _ in found) for x in range(3)]
        spans = [text for *_, text in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) if spans else True


def test_class_report_of_near_duplicates(spark, tiny_dir):
    rows = queries.run_simhash_classes(spark, tiny_dir).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], dtype=np.uint64)
    label = {r.doc_id: r.doc_id for r in rows}
    close = [(a, b) for a in range(len(rows)) for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 2)]
    for _ in rows:  # labels spread until nothing changes
        before = dict(label)
        for a, b in close:
            label[rows[b].doc_id] = min(label[rows[a].doc_id], label[rows[b].doc_id])
        if before == label:
            break
    assert {r.doc_id: r.component_id for r in rows} == label
