"""Token ids of whole documents, and their storage in Parquet files for selective reading."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faresight.llm.bytetext import slices

END_ID = 0
#: Segments whose ids a worker remembers before it drops those that did not come again.
CACHE_SEGMENTS = 300_000
ENCODE_BYTES = 1 << 20

_SPACE, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8
_CLASS = np.full(256, _VISIBLE, dtype=np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
# Characters that start with these bytes may be white space, which tokenizers treat as such.
_CLASS[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= _LETTER
_CLASS[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] |= _MARK

# Bytes of words of Latin letters, which no tokenizer splits before it merges their parts. In UTF-8 a
# byte from 0x80 on follows 0xC3 or one of the bytes left out; 0x97 and 0xB7 then are no letters.
_WORD = _CLASS & _LETTER > 0
_WORD[[0xC3, *range(0x80, 0xC0)]] = True
_WORD[[0x97, 0xB7]] = False


def segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments begin, with the end of the data last; no token crosses these places.

    A text is cut before the last white space in front of a word, and between a letter and a
    punctuation mark other than an apostrophe. The patterns of BPE tokenizers always split there.
    """
    kind = _CLASS[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    before = (kind[:-1] & _SPACE).view(bool) & (kind[1:] & _VISIBLE > 0)
    before[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # what follows is another text
    cut[: len(before)] = before
    cut[1 : len(before) + 1] |= before & (data[:-1] != 0x20)
    cut[1 : len(before) + 1] |= (kind[:-1] & _LETTER > 0) & (kind[1:] & _MARK > 0)
    cut[offsets] = True
    return np.flatnonzero(cut)


@functools.cache
def _byte_letters() -> np.ndarray:
    """How byte-level BPE writes bytes as letters: printable ones stay, the others follow from 256 on."""
    letters = np.arange(256, dtype="<u2")
    others = np.ones(256, dtype=bool)
    others[[*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]] = False
    letters[others] = 256 + np.arange(others.sum())
    letters[ord("\n")] = ord("\n")  # stands between words
    return letters


class DocumentEncoder:
    """Encodes texts with a BPE file of the tokenizers library, each distinct segment once.

    The ids of a text are those of its segments in a row, followed by ``end_id``.
    """

    def __init__(self, tokenizer_file: str, end_id: int = END_ID) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.normalizer, self.splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = self.normalizer is not None  # then white space is dropped and case ignored
        self.known: dict[bytes, int] = {}
        self.first = np.zeros(1, dtype=np.int64)  # of each known segment, and the end of the last
        self.values = np.zeros(0, dtype=np.uint32)
        self.uses = np.zeros(0, dtype=np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin, with the end last."""
        if len(self.known) > CACHE_SEGMENTS:
            self._forget()
        n = len(offsets) - 1
        if not len(data):
            return np.full(n, self.end_id, dtype=np.uint32), np.arange(n + 1)
        cuts = segments(data, offsets)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
        coded = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
        which = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.first[which + 1] - self.first[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.values[np.repeat(self.first[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(cuts, offsets)]
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(n + 1)

    def _look_up(self, segments: pa.BinaryArray) -> np.ndarray:
        """The number of each segment; new ones are encoded."""
        found = segments.to_pylist()
        unseen = np.array([i for i, x in enumerate(found) if x not in self.known], dtype=np.int64)
        bounds = np.frombuffer(segments.buffers()[1], dtype=np.int32)[: len(found) + 1]
        data = np.frombuffer(segments.buffers()[2], dtype=np.uint8)
        other = np.concatenate([[0], np.cumsum(~_WORD[data])])
        start = bounds[:-1] + (data[bounds[:-1]] == 0x20)
        is_word = (other[bounds[1:]] == other[start]) & (start < bounds[1:])
        words = [found[i] for i in unseen[is_word[unseen]]]
        rest = [found[i] for i in unseen[~is_word[unseen]]]
        encoded = []
        if words:  # only merged, as they need no search for words
            self.tokenizer.normalizer = self.tokenizer.pre_tokenizer = None
            encoded = self.tokenizer.encode_batch_fast(self._as_letters(words), add_special_tokens=False)
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.normalizer, self.splitter
        encoded += self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in rest], add_special_tokens=False)
        new = words + rest
        self.known.update(zip(new, itertools.count(len(self.known))))
        ends = self.first[-1] + np.cumsum(np.fromiter(map(len, encoded), dtype=np.int64, count=len(new)))
        self.first = np.concatenate([self.first, ends])
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in encoded), dtype=np.uint32)
        self.values = np.concatenate([self.values, ids])
        which = np.fromiter(map(self.known.__getitem__, found), dtype=np.int64, count=len(found))
        self.uses = np.concatenate([self.uses, np.zeros(len(new), dtype=np.int32)])
        self.uses[which] += 1
        return which

    def _as_letters(self, words: list[bytes]) -> list[str]:
        """Words as the tokenizer's merges see them."""
        joined = b"\n".join(words)
        if self.folds:
            joined = joined.replace(b" ", b"").decode().lower().encode()
        return _byte_letters()[np.frombuffer(joined, dtype=np.uint8)].tobytes().decode("utf-16-le").split("\n")

    def _forget(self) -> None:
        """Keep the segments that came again since the last time."""
        keep = self.uses > 1
        sizes = np.diff(self.first)
        self.values = self.values[np.repeat(keep, sizes)]
        self.first = np.concatenate([[0], np.cumsum(sizes[keep])])
        self.known = dict(zip(itertools.compress(self.known, keep), itertools.count()))
        self.uses = np.zeros(len(self.known), dtype=np.int32)


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_file: str, end_id: int) -> DocumentEncoder:
    """One encoder for all tasks of a worker process."""
    return DocumentEncoder(tokenizer_file, end_id)


def text_bytes(text: str = "text") -> Column:
    """Whole texts as bytes, null ones as empty, the form in which ``encoded_slices`` takes them."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")


def encoded_slices(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int = END_ID
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their texts and each text's bounds in them."""
    for rows, data, offsets in slices(batches, limit=ENCODE_BYTES):
        yield rows, *encoder(tokenizer_file, end_id).encode(data, offsets)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text and write ``(doc_id, start, n_tokens, ids, part)`` in ascending id order.

    File ``part`` holds a range of ids that follows that of the file before it, null ids first, and
    ``start`` counts the ids before a document in its file. Documents with the same id stand together.
    Token lists are dictionary-encoded, as a vocabulary fits one dictionary page, and ids and counts
    take delta encoding where no dictionary pays. Row groups of 32 MB and pages of at most 2,000
    rows, listed in the page index, let readers fetch single documents or only the counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows, ids, bounds in encoded_slices(batches, tokenizer_file):
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            counts = np.diff(bounds)
            parts = pa.array(np.full(len(counts), part, dtype=np.int32))
            columns = [rows.column("doc_id"), pa.array(before + bounds[:-1]), pa.array(counts), tokens, parts]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids", "part"])
            before += int(bounds[-1])

    ordered = docs.select("doc_id", text_bytes()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        ordered.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids array<int>, part int")
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", 32 << 20)
        .option("parquet.page.row.count.limit", 2000)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before it. Filters on ``doc_id`` reach the files, which
    skip row groups and pages without a match, and ``ids`` is read only where it is selected.
    """
    stored = spark.read.parquet(path)
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per file, so this ordering without a partition stays small.
    before = parts.select(F.col("part"), (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = stored.join(F.broadcast(before), "part")  # two numbers for each file, so that the ids stay in place
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
