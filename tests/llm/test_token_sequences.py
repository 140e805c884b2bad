"""Token ids, token files and packed sequences against the tokenizers library. All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faresight.llm import packing, queries, shortest_first, tokens
from faresight.llm.queries import tokenizer_file

FILES = [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 1)]


def _texts():
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(20_000))
    odd = [None, "", " \n\t ", "one", "Ünï çödé  two\x0bthree", "same text", "same text", long, "x " * 3000]
    odd += ["  a  b\n \n c\t d ", "it's <|endoftext|> x\x1c y", "x\r\ny. 'Tis", "日本語。 テスト", "İstanbul ×÷", "a…b —c «d»"]
    letters = [*" \n\t'.,!abCé ßàİ1½² \u3000\u0301—_st"]
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]


def _expected(texts, file, end):
    plain = Tokenizer.from_file(tokenizer_file(file))
    plain.encode_special_tokens = True
    return [[*e.ids, end] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize(("file", "end"), FILES)
def test_ids_are_those_of_the_library(monkeypatch, file, end):
    texts = _texts()
    data = pa.array([(t or "").encode() for t in texts], pa.binary())
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int32).astype(np.int64)
    encoder = tokens.DocumentEncoder(tokenizer_file(file), end)
    monkeypatch.setattr(tokens, "CACHE_SEGMENTS", 1000)
    want = _expected(texts, file, end)
    for _ in range(3):  # the second time most segments are known, the third time some are forgotten
        ids, bounds = encoder.encode(np.frombuffer(data.buffers()[2], dtype=np.uint8), offsets)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def _docs(spark, texts):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, count int").repartition(3)


def test_token_files_give_ids_and_places_back(spark, tmp_path):
    texts = _texts()
    want = _expected(texts, *FILES[0])
    tokens.write_tokens(_docs(spark, texts), str(tmp_path / "t"), tokenizer_file())
    found = tokens.read_tokens(spark, str(tmp_path / "t"))
    starts = np.cumsum([0, *map(len, want)])
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all((r.start, r.n_tokens, r.ids) == (starts[r.doc_id], len(want[r.doc_id]), want[r.doc_id]) for r in rows)
    plan = found.where("doc_id = 7")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,7)" in plan.partition("PushedFilters")[2]


def test_repeated_document_ids_fill_the_file_without_overlap(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a b c"[: k + 1]) for i in (None, 1, 1, 2) for k in range(5)], "doc_id long, text string")
    tokens.write_tokens(docs, str(tmp_path / "t"), tokenizer_file())
    rows = sorted((r.start, r.n_tokens) for r in tokens.read_tokens(spark, str(tmp_path / "t")).collect())
    assert [start for start, _ in rows] == np.cumsum([0, *(n for _, n in rows)])[:-1].tolist()


@pytest.mark.parametrize(
    ("pack", "file", "end"),
    [(packing.pack_documents, *FILES[0]), (shortest_first.pack_shortest_first, *FILES[1])],
)
def test_every_id_lies_in_one_piece(spark, monkeypatch, pack, file, end):
    from faresight.llm import blocks

    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 700)  # several blocks
    texts = _texts()
    want = _expected(texts, file, end)
    sequences, covered = defaultdict(list), defaultdict(list)
    for r in pack(_docs(spark, texts), tokenizer_file(file)).collect():
        assert r.ids == want[r.doc_id][r.start : r.start + r.length] and r.doc_tokens == len(want[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id].append((r.start, r.length))
    for parts, size in [*((covered[i], len(x)) for i, x in enumerate(want)), *((x, None) for x in sequences.values())]:
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] == (size or ends[-1])
    sizes = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(sizes) == 2048
    if pack is shortest_first.pack_shortest_first:
        assert all(size & (size - 1) == 0 for size in sizes)


@pytest.mark.parametrize("plan", [packing.plan_packing, shortest_first.plan_shortest_first])
def test_plans_place_every_piece_in_few_sequences(plan):
    draw = np.random.default_rng(0)
    assert plan({}, 2048) == []
    for size in (1, 30, 5000):
        lengths = np.minimum(np.exp(draw.normal(6, 1, size)).astype(int) + 1, 2048)
        counts = Counter(lengths.tolist())
        placed, used = Counter(), Counter()
        for length, _, n, _, part, sequence, offset in plan(counts, 2048):
            placed[length] += n * part
            for s in range(sequence, sequence + n):
                assert used[s] == offset
                used[s] += part
        assert placed == Counter({x: x * n for x, n in counts.items()}) and max(used.values()) <= 2048
        extra = sum(0 < x < 2048 for x in used.values())
        assert len(used) <= -(-lengths.sum() // 2048) * 1.01 + (1 if plan is packing.plan_packing else extra)


def test_reports_of_packing_and_token_files(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    for run, (file, end) in (
        (queries.run_packing, FILES[0]),
        (queries.run_shortest_first_packing, FILES[1]),
        (queries.run_token_files, FILES[0]),
    ):
        want = dict(zip((d.doc_id for d in docs), _expected([d.text for d in docs], file, end)))
        before = dict(zip(want, np.cumsum([0, *map(len, want.values())])))
        for r in run(spark, tiny_dir).collect():
            ids = np.array(want[r.doc_id], dtype="<u4")
            if run is queries.run_token_files:
                assert (r.start, r.n_tokens, r.ids_crc32) == (before[r.doc_id], len(ids), zlib.crc32(ids))
            else:
                assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
