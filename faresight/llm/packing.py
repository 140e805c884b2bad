"""Packing of documents into as few fixed-length training sequences as possible.

The packing is planned on the number of pieces of each length, at most one count per length, and
never on the pieces themselves. Long pieces are rounded up to a few sizes, each shared by an equal
number of pieces, and configurations of these sizes nearly fill the sequences. Then actual lengths
take the places of the rounded ones, except the last, and all other pieces, longest first, go where
they fit best. The plan says for each length which run of pieces goes to which sequences.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame

from faresight.llm.blocks import Run, pack_in_blocks
from faresight.llm.tokens import END_ID

CAPACITY = 2048
#: Pieces over this part of a sequence are placed by configuration.
LONG = 1 / 4
GROUPS = 40
#: Least part of a sequence that the rounded sizes of a configuration must fill.
TIGHT = 0.98


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of each length; sequences are numbered from 0."""
    runs: list[Run] = []
    placed: Counter[int] = Counter()
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, n: int, first: int, room: int) -> None:
        runs.append((length, placed[length], n, 0, length, first, capacity - room))
        placed[length] += n

    long = sorted((x for x in counts if x > capacity * LONG and counts[x]), reverse=True)
    groups = _equal_groups([(x, counts[x]) for x in long])
    for chosen, times in _configurations([(g[0][0], sum(n for _, n in g)) for g in groups], capacity):
        chosen = chosen[:-1] or chosen  # the last place is left for the piece that fits it best
        while times:
            # Sequences of one configuration whose actual lengths are the same are placed together.
            need = Counter(chosen)
            n = min(times, *(groups[g][0][1] // k if groups[g][0][1] >= k else times for g, k in need.items()))
            if any(groups[g][0][1] < k for g, k in need.items()):
                n = 1
            room = capacity
            for g in chosen:
                length, left = groups[g][0]
                put(length, n, sequences, room)
                room -= length
                groups[g][0] = (length, left - n)
                if left == n:
                    groups[g].pop(0)
            free[room].append((sequences, n))
            sequences += n
            times -= n
    rest = Counter({x: n for x, n in counts.items() if x <= capacity * LONG})
    for length, n in itertools.chain.from_iterable(groups):
        rest[length] += n
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                each = capacity // length
                n, k = (left // each, each) if left >= each else (1, left)
                for i in range(k):
                    put(length, n, sequences, capacity - i * length)
                free[capacity - k * length].append((sequences, n))
                sequences += n
                left -= n * k
                continue
            first, n = free[room].pop()
            if n > left:
                free[room].append((first + left, n - left))
                n = left
            if not free[room]:
                del free[room]
            put(length, n, first, room)
            free[room - length].append((first, n))
            left -= n
    return runs


def _equal_groups(lengths: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split pieces, longest first, into groups of equal number; each is a list of (length, count)."""
    total = sum(n for _, n in lengths)
    size = max(1, -(-total // GROUPS))
    groups, room = [], 0
    for length, n in lengths:
        while n:
            if not room:
                groups.append([])
                room = size
            k = min(n, room)
            groups[-1].append((length, k))
            n, room = n - k, room - k
    return groups


def _configurations(sizes: list[tuple[int, int]], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fill sequences with rounded sizes: the fullest choice around the longest piece left, repeated.

    Long pieces without a choice that nearly fills a sequence are left for the best fit.
    """
    left = [n for _, n in sizes]
    for g, (longest, _) in enumerate(sizes):
        while left[g]:
            best, fill = (g,), longest
            for k in range(1, int(1 / LONG)):
                for more in itertools.combinations_with_replacement(range(g, len(sizes)), k):
                    total = longest + sum(sizes[i][0] for i in more)
                    if fill < total <= capacity and all(left[i] >= n for i, n in Counter((g, *more)).items()):
                        best, fill = (g, *more), total
            if fill < TIGHT * capacity:
                break
            times = min(left[i] // n for i, n in Counter(best).items())
            for i in best:
                left[i] -= times
            yield best, times


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences: ``(doc_id, piece, start, length, ids, doc_tokens, sequence_id, offset)`` for every piece.

    The pieces of a sequence are neighbouring rows in the order of their offsets, so its tokens are their
    ``ids`` in a row. A document of more than ``capacity`` ids is cut so that only its first piece is shorter.
    A null or empty text is the end id alone. Repeated rows and null ids are packed like others.
    Sequences are filled from offset 0 without gaps and hold at most ``capacity`` ids.
    """
    return pack_in_blocks(docs, tokenizer_file, END_ID, capacity, plan_packing)
