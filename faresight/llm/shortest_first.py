"""Packing without padding: the longest pieces first, each into the shortest sequence so far.

The packing is planned on the number of pieces of each length. All sequences are open from the start,
and those with the same room left are handled together, so a step of the plan places many pieces. The
sequences stay about equally full, until the pieces left are longer than any room. These are cut: a
sequence takes what it has room for, and the rest of the piece goes back among the shorter lengths.

As many full sequences are opened as the ids fill. The remainder goes to sequences whose sizes are
powers of two, each at most once, which need no padding either.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame

from faresight.llm.blocks import Run, pack_in_blocks

CAPACITY = 2048
END_ID = 1


def plan_shortest_first(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of each length; sequences are numbered from 0."""
    runs: list[Run] = []
    total = sum(length * n for length, n in counts.items())
    full, rest = divmod(total, capacity)
    # Runs of sequences by their room: number of the first, how many, size.
    open_: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    if full:
        open_[capacity].append((0, full, capacity))
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            open_[1 << bit].append((full, 1, 1 << bit))
            full += 1
    # What is left of pieces by its length: whole length, number of the first piece, how many, ids placed before.
    left: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for length, n in counts.items():
        if n:
            left[length].append((length, 0, n, 0))
    lengths, rooms = [-x for x in left], [-x for x in open_]
    heapq.heapify(lengths)
    heapq.heapify(rooms)
    while lengths:
        length, room = -lengths[0], -rooms[0]
        whole, first, pieces, start = left[length].pop()
        sequence, n, size = open_[room].pop()
        n_placed, part = min(pieces, n), min(length, room)
        runs.append((whole, first, n_placed, start, part, sequence, size - room))
        if pieces > n_placed:
            left[length].append((whole, first + n_placed, pieces - n_placed, start))
        if n > n_placed:
            open_[room].append((sequence + n_placed, n - n_placed, size))
        if length > part:
            if length - part not in left:
                heapq.heappush(lengths, part - length)
            left[length - part].append((whole, first, n_placed, start + part))
        if room > part:
            if room - part not in open_:
                heapq.heappush(rooms, part - room)
            open_[room - part].append((sequence, n_placed, size))
        if not left[length]:
            del left[length]
            heapq.heappop(lengths)
        if not open_[room]:
            del open_[room]
            heapq.heappop(rooms)
    return runs


def pack_shortest_first(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The training sequences: ``(doc_id, piece, start, length, ids, doc_tokens, sequence_id, offset)`` for every piece.

    Every id of a document, closed by ``end_id``, lies in exactly one piece; ``start`` counts the ids before
    it. Documents that fit are cut only where a sequence would else stay partly empty. All sequences hold
    ``capacity`` ids, except for a few of each block that hold a smaller power of two. The pieces of a
    sequence are neighbouring rows in the order of their offsets, without gaps.
    A null or empty text is the end id alone. Repeated rows and null ids are packed like others.
    """
    return pack_in_blocks(docs, tokenizer_file, end_id, capacity, plan_shortest_first)
