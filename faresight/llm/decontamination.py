"""Benchmark items that leaked into documents, whole or with some words changed.

An item has leaked if a passage of a document can be turned into it by inserting, deleting or
replacing at most a fifth of its words. Three steps find such passages in whole texts:

1. An item with so few edits keeps at least one run of words intact, so only item-sized windows that
   share such a run at the matching place are looked at.
2. A random walk over a window repeats each word once or more often, and two windows walk in step
   again soon after an edit. So a small edit distance becomes a small Hamming distance of the walks
   (the embedding of Chakraborty, Goldenberg and Koucky), and the walks of a window and its item agree
   at a few sampled steps in at least one of several repetitions.
3. The exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm import bytetext
from faresight.llm.labelled import text_bytes
from faresight.sources.storage import work_dir

MAX_EDITS = 0.2
#: Independent walks, and sampled steps in each that must all agree.
REPEATS = 16
SAMPLES = 2
#: Items searched for in one pass over the documents, and characters that these may have together.
ITEMS_PER_PASS = 20_000
CHARS_PER_PASS = 20_000_000
#: Longer items are searched for in parts of about so many words. Walks over long texts drift apart; and if an
#: item has few edits, so has one of its parts.
PART_WORDS = 40
_PAIRS = 4096

_RANDOM = np.random.default_rng(7)
_STEPS = np.sort(_RANDOM.random((SAMPLES, REPEATS)), axis=0)
_SALT = _RANDOM.integers(0, 1 << 63, (4096, REPEATS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class _Items:
    """Word hashes of all items in a row, their bounds, their parts, and the runs of words that seed a search."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    #: Item, first word in it and number of words of each part.
    part_item: np.ndarray
    part_start: np.ndarray
    part_size: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    signatures: np.ndarray

    @staticmethod
    def build(ids: list, texts: list[bytes]) -> _Items:
        offsets = np.cumsum([0, *map(len, texts)])
        data = bytetext.lower(np.frombuffer(b"".join(texts), dtype=np.uint8))
        starts, ends, first = bytetext.words(data, offsets)
        words = bytetext.span_hashes(data, starts, ends)
        sizes = np.diff(first)
        parts = np.maximum(1, np.round(sizes / PART_WORDS).astype(np.int64))
        item = np.repeat(np.arange(len(ids)), parts)
        start = _ranges(parts) * sizes[item] // parts[item]
        size = (_ranges(parts) + 1) * sizes[item] // parts[item] - start
        at_word = first[item] + start
        runs = np.minimum(size // (_edits(size) + 1), 4)
        owner = np.repeat(np.arange(len(item)), size)
        seeds = {}
        for run in sorted({int(r) for r in runs if r}):
            grams = bytetext.shingle_hashes(words, run)
            at = np.flatnonzero((owner[: len(grams)] == owner[run - 1 :]) & (runs[owner[: len(grams)]] == run))
            order = at[np.argsort(grams[at], kind="stable")]
            seeds[run] = (grams[order], owner[order], order - at_word[owner[order]])
        signatures = _signatures(words, at_word, first[item], first[item + 1], size)
        return _Items(ids, words, first, item, start, size, seeds, signatures)


def _edits(words):
    return np.floor(MAX_EDITS * words).astype(np.int64)


def _signatures(words: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sampled words of the random walks over windows ``[start, start + size)``, cut to ``[low, high)``."""
    if len(start) > _PAIRS:
        pieces = [slice(i, i + _PAIRS) for i in range(0, len(start), _PAIRS)]
        return np.concatenate([_signatures(words, start[p], low[p], high[p], size[p]) for p in pieces], axis=1)
    at = np.repeat(start[:, None], REPEATS, axis=1)
    end = np.minimum(high, start + size)[:, None]
    steps = (_STEPS[:, None, :] * 1.8 * size[None, :, None]).astype(np.int64)
    sampled = np.zeros(steps.shape, dtype=np.uint64)
    for step in range(int(steps.max(initial=-1)) + 1):
        inside = (at >= low[:, None]) & (at < end)
        word = np.where(inside, words[np.clip(at, 0, len(words) - 1)], 0)
        np.copyto(sampled, word, where=steps == step)
        at += ((word * _SALT[step % len(_SALT)]) >> np.uint64(63)).astype(np.int64) | ~inside
    return sampled


def _distance(item: np.ndarray, region: np.ndarray) -> int:
    """Least number of word edits between the item and any passage of the region."""
    columns = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, word in enumerate(item, start=1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (region != word), row[1:] + 1)
        row = np.minimum.accumulate(best - columns) + columns
    return int(row.min())


def _leaks(items: _Items, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(text, item, edits, start)`` for every item that leaked into one of the texts."""
    found = []
    for run, (grams, owner, place) in items.seeds.items():
        text = bytetext.shingle_hashes(words, run)
        known = np.zeros(1 << 20, dtype=bool)
        known[grams >> np.uint64(44)] = True
        at = np.flatnonzero(known[text >> np.uint64(44)])
        left, right = np.searchsorted(grams, text[at]), np.searchsorted(grams, text[at], side="right")
        seed = np.repeat(left, right - left) + _ranges(right - left)
        at = np.repeat(at, right - left)
        document = np.searchsorted(first, at, side="right") - 1
        found.append(np.column_stack([document, owner[seed], at - place[seed]]))
    pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), dtype=np.int64)
    agree = np.zeros(len(pairs), dtype=bool)
    sizes = np.diff(items.first)
    for i in range(0, len(pairs), _PAIRS):
        document, part, start = pairs[i : i + _PAIRS].T
        walks = _signatures(words, start, first[document], first[document + 1], items.part_size[part])
        agree[i : i + _PAIRS] = (walks == items.signatures[:, part]).all(axis=0).any(axis=1)
    pairs = pairs[agree]
    if not len(pairs):
        return
    # From parts to whole items, and where these would start.
    document, part, start = pairs.T
    pairs = np.unique(np.column_stack([document, items.part_item[part], start - items.part_start[part]]), axis=0)
    slack = _edits(sizes)[pairs[:, 1]] + 1
    apart = (np.diff(pairs[:, :2], axis=0) != 0).any(axis=1) | (np.diff(pairs[:, 2]) > slack[1:])
    for group in np.split(np.arange(len(pairs)), np.flatnonzero(apart) + 1):
        document, item, start = pairs[group[0]]
        low = max(first[document], start - slack[group[0]])
        high = min(first[document + 1], pairs[group[-1], 2] + sizes[item] + slack[group[0]])
        edits = _distance(items.words[items.first[item] : items.first[item + 1]], words[low:high])
        if edits <= _edits(sizes[item]):
            yield int(document), int(item), edits, int(max(start, first[document]) - first[document])


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, start_word)``: a row for each passage of a document that is an item.

    ``start_word`` counts the document's words before the passage. Null and empty texts on either
    side match nothing; repeated documents and items each have their own rows. Items are searched for
    in blocks, each with a pass over the documents, so the benchmark may have any size.
    """
    blocks = _blocks(benchmark)
    found = _search(docs, next(blocks), benchmark)
    path = None
    for items in blocks:  # one after another, so that the driver holds one block at a time
        path = path or work_dir(docs.sparkSession, "leaks")
        found.write.mode("append").parquet(path)
        found = _search(docs, items, benchmark)
    return found.unionByName(docs.sparkSession.read.parquet(path)) if path else found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, dropped in the pass that searches them.

    Every row is judged by its own text, also those without an id and repeated ones. Each block of items
    passes on only the rows without an item of the blocks before.
    """
    blocks = _blocks(benchmark)
    kept = _without(docs, next(blocks))
    for items in blocks:
        path = work_dir(docs.sparkSession, "without-leaks")
        kept.write.parquet(path)
        kept = _without(docs.sparkSession.read.parquet(path), items)
    return kept


def _blocks(benchmark: DataFrame) -> Iterator[_Items]:
    """The items in blocks of bounded size; one without items if there are none."""
    items = benchmark.where(F.length("text") > 0)
    n, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_PER_PASS), -(-chars // CHARS_PER_PASS))
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = block.select("item_id", F.col("text").cast("binary").alias("text")).collect()
        yield _Items.build([r[0] for r in rows], [bytes(r[1]) for r in rows])


def _leaks_in(items: _Items, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    if not len(items.ids):
        return []
    data = bytetext.lower(data)
    starts, ends, first = bytetext.words(data, offsets)
    return list(_leaks(items, bytetext.span_hashes(data, starts, ends), first))


def _without(docs: DataFrame, items: _Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # one block of items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in bytetext.slices(batches, column=bytetext.BYTES):
            clean = np.ones(rows.num_rows, dtype=bool)
            clean[[leak[0] for leak in _leaks_in(shared.value, data, offsets)]] = False
            yield rows.drop_columns([bytetext.BYTES]).filter(pa.array(clean))

    return bytetext.with_bytes(docs).mapInArrow(run, docs.schema)


def _search(docs: DataFrame, items: _Items, benchmark: DataFrame) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # one block of items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        ids = None
        for rows, data, offsets in bytetext.slices(batches):
            leaks = _leaks_in(items, data, offsets)
            if leaks:
                document, item, edits, start = zip(*leaks)
                ids = ids or pa.array(items.ids)
                columns = [
                    rows.column("doc_id").take(pa.array(document)),
                    ids.take(pa.array(item)),
                    pa.array(edits, pa.int32()),
                    pa.array(start, pa.int64()),
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "edits", "start_word"])

    docs = text_bytes(docs)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, start_word bigint")
