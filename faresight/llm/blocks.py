"""Packing the token ids of documents into sequences, block by block.

Documents are encoded once and dealt evenly into blocks, in one shuffle. Each task also sends how many
pieces of each length it put into a block. These counts arrive first, so the length histogram of the
block is complete, and its packing planned, before the first piece is placed. Pieces then stream by: the
n-th piece of a length takes the n-th place that the plan has for this length. No plan, count or piece
passes through the driver, and a task keeps a few numbers for each piece, not its ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.bytetext import mix
from faresight.llm.tokens import encoded_slices, encoder, text_bytes

#: Documents in a block on average. Fewer would leave more sequences partly filled.
BLOCK_DOCUMENTS = 8192

#: Pieces that a task places at a time.
PLACED_ROWS = 500

#: Places for the pieces ``first`` to ``first + n`` of ``length``, counted from 0: their ids from ``start``
#: to ``start + size`` go to the sequences from ``sequence`` on, one each, at ``offset``.
Run = tuple[int, int, int, int, int, int, int]
RUN_FIELDS = ("length", "first", "n", "start", "size", "sequence", "offset")


def pack_in_blocks(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    plan: Callable[[dict[int, int], int], list[Run]],
) -> DataFrame:
    """``(doc_id, piece, start, length, ids, doc_tokens, sequence_id, offset)`` of every piece.

    A document of more than ``capacity`` ids is first cut so that only its first piece is shorter.
    ``plan`` gets the number of pieces of each length and the capacity, and may cut pieces further;
    ``piece`` counts the first cuts only. The rows of a sequence are neighbours in the order of offsets.
    """
    blocks = max(1, docs.count() // BLOCK_DOCUMENTS)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        counts: Counter[tuple[int, int]] = Counter()
        small = encoder(tokenizer_file, end_id).vocabulary <= 1 << 16
        for rows, ids, bounds in encoded_slices(batches, tokenizer_file, end_id):
            totals = np.diff(bounds)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = totals[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            # The block depends on the document and on how often the task has met it, not on the order of rows.
            keys = rows.column("key").to_pylist()
            again = np.zeros(len(keys), dtype=np.uint64)
            for i, key in enumerate(keys):
                again[i] = seen[key]
                seen[key] += 1
            spread = np.array(keys, dtype=np.int64).view(np.uint64) + again * np.uint64(0x9E3779B97F4A7C15)
            block = (mix(mix(spread)[row] + piece.astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)
            length = end - start
            counts.update(zip(block.tolist(), length.tolist()))
            # Two bytes an id where they do, as most vocabularies allow.
            stored = ids.astype("<u2" if small else "<u4")
            cuts = np.append(bounds[:-1][row] + start, bounds[-1]) * stored.itemsize
            data = pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(stored)]
            )
            yield pa.record_batch(
                [
                    pa.array(block),
                    pa.nulls(len(row), pa.int64()),
                    rows.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(totals[row]),
                    data,
                ],
                names,
            )
        if counts:
            found = np.array([(b, x, n) for (b, x), n in counts.items()], dtype=np.int64)
            nothing = [pa.nulls(len(found), t) for t in (rows.column("doc_id").type, pa.int32(), pa.int64())]
            columns = [pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 2]), *nothing, pa.array(found[:, 1])]
            yield pa.record_batch([*columns, pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.binary())], names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        counts: Counter[int] = Counter()
        places = None
        for batch in batches:
            n = batch.num_rows - batch.column("count").null_count  # rows with counts come first
            for length, more in zip(batch.column("length")[:n].to_pylist(), batch.column("count")[:n].to_pylist()):
                counts[length] += more
            for i in range(n, batch.num_rows, PLACED_ROWS):
                places = places or _Places(plan(dict(counts), capacity))
                yield put(batch.slice(i, PLACED_ROWS), places, base)

    names = ["block", "count", "doc_id", "piece", "start", "length", "doc_tokens", "ids"]
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), text_bytes())
    pieces = texts.mapInArrow(
        encode,
        f"block int, count bigint, doc_id {kind}, piece int, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    dealt = pieces.repartition(blocks, "block").sortWithinPartitions(F.col("count").isNull(), "doc_id", "start")
    placed = dealt.mapInArrow(
        place,
        f"doc_id {kind}, piece int, start bigint, length bigint, ids array<int>, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )
    return placed.sortWithinPartitions("sequence_id", "offset")


class _Places:
    """The places of a plan by length and piece number."""

    def __init__(self, runs: list[Run]) -> None:
        table = np.array(runs, dtype=np.int64).reshape(-1, len(RUN_FIELDS))
        each = dict(zip(RUN_FIELDS, np.repeat(table, table[:, 2], axis=0).T))
        nth = np.arange(len(each["n"])) - np.repeat(np.cumsum(table[:, 2]) - table[:, 2], table[:, 2])
        number = each["first"] + nth
        order = np.lexsort((each["start"], number, each["length"]))
        self.fields = {"start": each["start"], "size": each["size"], "sequence": each["sequence"] + nth, "offset": each["offset"]}
        self.fields = {k: v[order] for k, v in self.fields.items()}
        # Whole pieces in the order of length and number, and where the places of each begin.
        length, number = each["length"][order], number[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (length[1:] != length[:-1]) | (number[1:] != number[:-1])
        self.begin = np.append(np.flatnonzero(new), len(order))
        self.lengths, first = np.unique(length[new], return_index=True)
        self.next = first.astype(np.int64)

    def take(self, lengths: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """For each place of the next pieces of these lengths: the piece's row, and the place."""
        order = np.argsort(lengths, kind="stable")
        which = np.searchsorted(self.lengths, lengths[order])
        number = np.arange(len(order)) - np.searchsorted(which, which)
        piece = np.empty(len(order), dtype=np.int64)
        piece[order] = self.next[which] + number
        np.add.at(self.next, which, 1)
        parts = self.begin[piece + 1] - self.begin[piece]
        row = np.repeat(np.arange(len(order)), parts)
        at = np.repeat(self.begin[piece] - (np.cumsum(parts) - parts), parts) + np.arange(len(row))
        return row, {k: v[at] for k, v in self.fields.items()}


def put(batch: pa.RecordBatch, places: _Places, base: int) -> pa.RecordBatch:
    """The pieces of a batch at their places, cut where the plan cuts them; sequences count from ``base``."""
    row, at = places.take(batch.column("length").to_numpy())
    ids = batch.column("ids")
    cuts = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset : ids.offset + len(ids) + 1]
    width = int(cuts[1] - cuts[0]) // batch.column("length")[0].as_py()
    cuts, tokens = cuts // width, np.frombuffer(ids.buffers()[2], dtype=f"<u{width}")
    size = at["size"]
    bounds = np.concatenate([[0], np.cumsum(size)])
    from_ = np.repeat(cuts[row] + at["start"] - bounds[:-1], size) + np.arange(bounds[-1])
    values = pa.array(tokens[from_].astype(np.int32))
    taken = batch.select(["doc_id", "piece", "start", "doc_tokens"]).take(pa.array(row))
    return pa.record_batch(
        [
            taken.column("doc_id"),
            taken.column("piece"),
            pa.array(taken.column("start").to_numpy() + at["start"]),
            pa.array(size),
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values),
            taken.column("doc_tokens"),
            pa.array(base + at["sequence"]),
            pa.array(at["offset"]),
        ],
        ["doc_id", "piece", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
