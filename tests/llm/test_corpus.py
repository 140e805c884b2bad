"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.llm import (
    decontamination,
    passages,
    quality,
    secrets,
    simhash,
)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, label string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, very short, very long, repeated and multi-byte texts."""
    rng = random.Random(3)
    long = " ".join(_words(rng, 30_000))
    return [None, "", " \n\t ", "one", "Ünï çödé  two\x0bthree", "same text here", "same text here", long, "x " * 3000, "7 + 7 = 14"]


def _docs(spark, texts, lang="en"):
    """Documents with extra columns whose names clash with those that operators add."""
    rows = [(i, t, lang, "s", len(t or ""), "?", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def test_secrets_and_their_parts():
    find = secrets.find_secrets
    assert find('token: "abcdef" password=abc') == [(0, 14, "assign")]
    assert find("token: token:abcdef") == []  # the first match is too short but still takes its text
    assert find("AKIA" + "A1" * 8 + " AKIA12") == [(0, 20, "access")]
    assert find("ſecret=abcdefg") == []
    weak = "user=robin host: db.example.com"
    assert find(weak) == []
    assert [k for *_, k in find(weak + " Ab3dEf6hIj9kLm2nOp")] == ["identifier", "endpoint", "value"]
    assert find(weak + "\n\nAb3dEf6hIj9kLm2nOp") == []
    assert find(weak + " " * 300 + "Ab3dEf6hIj9kLm2nOp") == []


def test_masked_texts_hold_no_secret(spark):
    docs = _docs(spark, ["a password=abcdef123 b", "plain", None])
    got = {r.doc_id: (r.text, r.n_chars) for r in secrets.redact_secrets(docs).collect()}
    assert got == {0: ("a [REDACTED] b", 14), 1: ("plain", 5), 2: (None, None)}


@pytest.mark.parametrize("limit", [1000, 3])
def test_fingerprint_classes_match_all_pairs(spark, limit, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", limit)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(15)}
    values = sorted(values)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first long"), 2).collect()
    for near, pairs in ((False, links), (True, None)):
        parent = list(range(len(values)))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        if near:
            pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2]
        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        classes = [root(i) for i in range(len(values))]
        if not near:
            got = classes
    assert got == classes


def test_shared_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    passage = _words(rng, 80)
    edited = [*passage[:40], "changed", *passage[41:]]
    texts = [_words(rng, 150) for _ in range(30)]
    for i, part in ((3, passage), (7, passage), (20, edited)):
        texts[i] = texts[i][:60] + part + texts[i][60:]
    texts[9] = texts[9] + passage[:30]
    found = passages.repeated_passages(_docs(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(3, 3), (7, 3), (20, 3)}
    assert all(r.start_word == 60 and r.end_word == 140 for r in found)


def test_every_passage_of_a_template_is_found(spark):
    rng = random.Random(7)
    header, footer = _words(rng, 100), _words(rng, 100)
    texts = [" ".join(header + _words(rng, 200) + footer) for _ in range(2)]
    found = passages.repeated_passages(_docs(spark, texts)).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in found} == {(i, a, a + 100) for i in (0, 1) for a in (0, 300)}
    assert len(found) == 4


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [_words(rng, rng.randint(15, 60)) for _ in range(60)]
    texts = []
    for item in items:
        leaked = list(item)
        for _ in range(len(item) // 6):
            at = rng.randrange(len(leaked))
            leaked[at : at + rng.randint(0, 1)] = rng.choice([[], _words(rng, 1)])
        texts.append(" ".join(_words(rng, 50) + leaked + _words(rng, 50)))
    clean = [" ".join(_words(rng, 200)) for _ in range(60)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(_docs(spark, texts + clean), table).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len({r.doc_id for r in found}) >= 54


def test_quality_is_learned_from_all_labelled_documents(spark):
    rows = [(i, "x " * (i % 50 + 1) if i % 2 else f"number {i} of some texts", i % 2) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = [text.encode() for _, text, _ in rows]
    measures = quality.text_measures(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert quality.fit_quality(docs, docs).centre == pytest.approx(measures.mean(axis=0), rel=1e-9)


@pytest.mark.parametrize(
    ("run", "label", "least"), [("run_quality_ranking", "quality", 0.95), ("run_toxicity", "toxic", 0.94)]
)
def test_classifiers_on_held_out_labels(spark, run, label, least):
    from faresight.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    held_out = getattr(queries, run)(spark, folder).where("held_out").join(labels, "doc_id")
    assert held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_languages_of_held_out_documents(spark):
    from faresight.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = queries.run_language_identification(spark, folder).where("held_out").join(docs, "doc_id")
    assert held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95
