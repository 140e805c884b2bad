"""Passages shared by documents, against plain comparisons. All built texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faresight.llm import passages
from faresight.llm.queries import run_repeated_passages
from faresight.sources.storage import BATCH_BYTES, small_batches


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _edited(rng, words, edits):
    """The words with ``edits`` of them replaced, spread over the passage."""
    out = list(words)
    for k in range(edits):
        out[rng.randrange(len(out) * k // edits, len(out) * (k + 1) // edits)] = _words(rng, 1)[0]
    return out


def _similarity(a, b):
    a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a, b))
    return len(a & b) / len(a | b)


def _classes(found):
    """The smallest document that each one is linked to, over any number of links."""
    parent = {}

    def root(i):
        while parent.setdefault(i, i) != i:
            i = parent[i]
        return i

    for r in found:
        a, b = sorted((root(r.doc_id), root(r.source_id)))
        parent[b] = a
    return {i: root(i) for i in parent}


def _found(spark, texts):
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()


def test_versions_of_a_passage_are_linked_past_earlier_unlike_ones(spark):
    rng = random.Random(11)
    texts, wanted = [], []
    for length, edits in ((60, 1), (100, 2), (150, 3)) * 25:
        base = _words(rng, length)
        unlike = [_edited(rng, base, length // 12) for _ in range(4)]
        pair = [base, _edited(rng, base, edits)]
        if _similarity(*pair) >= 0.8:
            wanted.append((len(texts) + 4, len(texts) + 5))
        texts += [_words(rng, 20) + t + _words(rng, 30) for t in (*unlike, *pair)]
    classes = _classes(_found(spark, texts))
    linked = [a in classes and classes.get(b) == classes[a] for a, b in wanted]
    assert len(wanted) >= 60 and sum(linked) >= 0.95 * len(wanted)


def test_no_short_edited_passage_is_missed_behind_unlike_texts(spark):
    rng = random.Random(14)
    texts, wanted = [], []
    for at in range(1, 51):
        base = _words(rng, 52)
        edited = [*base[:at], *_words(rng, 1), *base[at + 1 :]]
        assert _similarity(base, edited) >= 0.8
        wanted.append((len(texts) + 4, len(texts) + 5))
        unlike = [base[:26], base[26:], base[:30], base[22:]]
        texts += [_words(rng, 30) + t + _words(rng, 30) for t in (*unlike, base, edited)]
    found = {(r.doc_id, r.source_id) for r in _found(spark, texts)}
    assert found == {pair for a, b in wanted for pair in ((a, a), (b, a))}


def test_a_frequent_phrase_hides_no_longer_passage(spark):
    rng = random.Random(12)
    phrase, texts = _words(rng, 30), []
    for _ in range(60):
        passage = _words(rng, 20) + phrase + _words(rng, 20)
        texts += [_words(rng, 30) + passage + _words(rng, 30) for _ in range(2)]
    found = {(r.doc_id, r.source_id) for r in _found(spark, texts)}
    assert found == {(i, i - i % 2) for i in range(120)}


def test_every_place_of_a_passage_in_a_text_is_reported(spark):
    rng = random.Random(13)
    notice = _words(rng, 70)
    chapters = [w for _ in range(4) for w in (*_words(rng, 100), *notice)]
    found = _found(spark, [notice, chapters])
    assert {(r.start_word, r.end_word) for r in found if r.doc_id == 1} == {(a, a + 70) for a in (100, 270, 440, 610)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_all_exact_passages_of_a_table_are_reported(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    holders = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = [w.lower() for w in re.split(r"[\x20\x09-\x0d]+", r.text or "") if w]
        for i in range(len(words) - 49):
            holders[hash(tuple(words[i : i + 50]))].add(r.doc_id)
    shared = {frozenset(ids) for ids in holders.values() if len(ids) > 1}
    classes = _classes(run_repeated_passages(spark, folder).collect())
    assert shared and all(len({classes.get(i) for i in ids}) == 1 and min(ids) in classes for ids in shared)


def _compared_regions(monkeypatch):
    """The number of region pairs of each comparison from now on."""
    counts, compare = [], passages._same_passages

    def counted(docs, regions):
        counts.append(regions.count())
        return compare(docs, regions)

    monkeypatch.setattr(passages, "_same_passages", counted)
    return counts


def test_a_word_repeated_less_than_a_passage_brings_no_texts_together(spark, monkeypatch):
    rng = random.Random(17)
    texts = [_words(rng, 30) + ["the"] * rng.randint(25, 45) + _words(rng, 30) for _ in range(40)]
    counts = _compared_regions(monkeypatch)
    assert _found(spark, texts) == [] and sum(counts) == 0


def test_texts_that_repeat_a_word_for_a_whole_passage_are_linked_to_the_first(spark, monkeypatch):
    rng = random.Random(18)
    texts = [_words(rng, 30) + ["the"] * rng.choice((30, 50, 60)) + _words(rng, 30) for _ in range(40)]
    long = [i for i, t in enumerate(texts) if t.count("the") >= 50]
    counts = _compared_regions(monkeypatch)
    assert {(r.doc_id, r.source_id) for r in _found(spark, texts)} == {(i, long[0]) for i in long}
    assert 0 < sum(counts) <= 4 * len(long)


def test_long_arrays_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    with small_batches(spark):
        rows = spark.range(0, 1000, 1, 1).select(F.sequence(F.lit(1), F.lit(10_000)).alias("grams"))
        found = [r.size for r in rows.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 40_000_000 and max(found) <= 2 * BATCH_BYTES


def _shuffle_files(spark):
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    return {str(f) for d in folders.split(",") for f in Path(d).glob("**/blockmgr-*/*/shuffle_*.data")}


def test_the_search_leaves_no_shuffle_files_of_its_steps(spark):
    rng = random.Random(15)
    passage = _words(rng, 60)
    texts = [(i, " ".join(_words(rng, 30) + passage)) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting), _shuffle_files(spark)
    found = passages.repeated_passages(docs)
    assert _shuffle_files(spark) <= files
    assert spark.conf.get(setting) == before
    assert found.count() == 20 and found.count() == 20


def test_regions_compared_together_give_what_each_pair_gives(monkeypatch):
    rng = random.Random(16)
    own, source = [], []
    for i in range(200):
        shared = [rng.getrandbits(31) for _ in range(rng.choice((20, 45, 46, 60, 300)))]
        edited = [x if rng.random() > 0.02 * (i % 4) else rng.getrandbits(31) for x in shared]
        for side, middle in ((own, shared), (source, edited)):
            margins = [[rng.getrandbits(31) for _ in range(rng.choice((0, 50)))] for _ in range(2)]
            side.append(margins[0] + middle + margins[1])
    own[7], source[8] = [], []
    single = [(i, *f[1:]) for i in range(200) for f in passages.compare_all(*(_lists([side[i]]) for side in (own, source)))]
    assert {i for i, *_ in single} >= {i for i in range(0, 200, 4) if len(set(own[i]) & set(source[i])) >= 46}
    assert list(passages.compare_all(_lists(own), _lists(source))) == single
    monkeypatch.setattr(passages, "COMPARED_SHINGLES", 1000)
    assert list(passages.compare_all(_lists([[1], *own])[1:], _lists([[1], *source])[1:])) == single


def _lists(rows):
    return pa.array(rows, pa.list_(pa.int32()))
