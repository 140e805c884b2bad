"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then turns of user and assistant by turns, the last
by the assistant. Rows may be kept, given another role or deleted, and empty turns inserted, each at a cost;
the cheapest edits are found by dynamic programming over the rows.

After each row, one way of editing survives for every role that may come next. These ways form a tree of
backpointers, and a branch that no survivor uses any more is dropped. As soon as all survivors share their
first edits, these are final and leave the tree, so only the rows whose edits are still open stay in
memory, however long a conversation is. Of equally cheap ways, the one whose edits spell the smallest text
wins. Survivors carry the order of their complete open edits, which later edits never change.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a row that stays although its text is cut off.
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

START, SYSTEM, USER, ASSISTANT = range(4)  # the last role of the repaired conversation so far
#: Role that a new or changed turn takes after each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
#: A way that costs this much more than another cannot win: with one deletion and two insertions, the other
#: can follow any continuation of it.
HOPELESS = COSTS[DELETE] + 2 * COSTS[INSERT]
OUTPUT_ROWS = 2000


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within each partition, every conversation in one, with their first ``fault`` or null.

    Turns are ordered by ``turn``, nulls first, then role and text. A text without a visible character is
    blank, a role and text that came before is a duplicate, and a text that does not end in ``.``, ``!`` or
    ``?`` is truncated. All this takes one shuffle.
    """
    dealt = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    visible = F.regexp_extract(F.coalesce("text", F.lit("")), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(visible == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~visible.isin(".", "!", "?"), TRUNCATED)
    )
    numbered = dealt.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    return numbered.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")


@functools.cache
def _choices(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """All useful edits of a row, as (state before, state after, cost, edits); only the best for each two states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserts in range(3):
            after = {DELETE: state}
            if fault not in (BLANK, DUPLICATE):
                after[REROLE] = NEXT[state]
                if initial == "s" and state == START:
                    after[KEEP] = SYSTEM
                elif initial == ROLES[NEXT[state]][0]:
                    after[KEEP] = NEXT[state]
            for edit, end in after.items():
                cost = COSTS[edit] + COSTS[INSERT] * inserts + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                found = (cost, INSERT * inserts + edit)
                best[before, end] = min(found, best.get((before, end), found))
            state = NEXT[state]
    return [(before, end, *found) for (before, end), found in best.items()]


class _Way:
    """A node of the tree: the edits at one row. ``users`` are the ways that continue it."""

    __slots__ = ("parent", "users", "edits", "row")

    def __init__(self, parent: _Way | None, edits: str, row: tuple | None) -> None:
        self.parent, self.users, self.edits, self.row = parent, [], edits, row


class Repair:
    """Edits one conversation, row by row; final edits are returned as soon as they are known."""

    def __init__(self) -> None:
        self.root = _Way(None, "", None)
        self.ways = {START: (0, 0, self.root)}  # cost, place in the order of edits, last node

    def add(self, row: tuple, role: str | None, fault: str | None) -> list[tuple[str, tuple | None]]:
        """Take the next row; returns pairs of edits and row that have become final."""
        best: dict[int, tuple[int, int, str, _Way]] = {}
        for before, after, cost, edits in _choices((role or " ")[:1], fault):
            if before in self.ways:
                total, order, way = self.ways[before]
                found = (total + cost, order, edits)
                if after not in best or found < best[after][:3]:
                    best[after] = (*found, way)
        most = min(total for total, *_ in best.values()) + HOPELESS
        best = {after: found for after, found in best.items() if found[0] <= most}
        before = [way for _, _, way in self.ways.values()]
        self.ways = {}
        for place, (after, (total, _, edits, parent)) in enumerate(sorted(best.items(), key=lambda x: x[1][1:3])):
            way = _Way(parent, edits, row)
            parent.users.append(way)
            self.ways[after] = (total, place, way)
        for way in before:
            while not way.users and way.parent:
                way.parent.users.remove(way)
                way = way.parent
        final = []
        while len(self.root.users) == 1:
            self.root = self.root.users[0]
            self.root.parent = None
            final.append((self.root.edits, self.root.row))
        return final

    def end(self) -> tuple[int, list[tuple[str, tuple | None]]]:
        """The cost of the cheapest edits, and those that were still open."""
        ends = []
        for state, (total, order, way) in self.ways.items():
            inserts = 0
            while state not in COMPLETE:
                state, inserts = NEXT[state], inserts + 1
            ends.append((total + COSTS[INSERT] * inserts, order, inserts, way))
        total, _, inserts, way = min(ends, key=lambda x: x[:3])
        open_ = [(INSERT * inserts, None)] if inserts else []
        while way is not self.root:
            open_.append((way.edits, way.row))
            way = way.parent
        return total, open_[::-1]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted turns, in the order of each conversation.

    Columns: ``conv_id``, ``turn``, ``role`` and ``text`` as they were; ``fault``; ``edit``, one of K (keep), R
    (new role), D (delete) and I (insert); and ``new_role``, null for deleted turns. Inserted turns have an
    empty text and no ``turn`` or ``role``. A null role is none that may stay, and a null text is blank.
    Other columns are left out. The rows of a conversation are neighbours in one partition.
    """
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    kinds = {c: kind for c, kind in turns.dtypes if c in names[:4]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        repair, conversation, state, types = None, None, START, None

        def write(final: list[tuple[str, tuple | None]]) -> None:
            nonlocal state
            for edits, row in final:
                for edit in edits:
                    if edit != DELETE:
                        state = SYSTEM if edit == KEEP and (row[1] or " ")[0] == "s" else NEXT[state]
                    turn, role, text, fault = row if edit != INSERT else (None, None, "", None)
                    new = None if edit == DELETE else role if edit == KEEP else ROLES[state]
                    rows.append((conversation, turn, role, text, fault, edit, new))

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = types or [batch.schema.field(c).type for c in names[:5]] + [pa.string(), pa.string()]
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in names[:5])):
                if repair is None or conv_id != conversation:
                    if repair:
                        write(repair.end()[1])
                    repair, conversation, state = Repair(), conv_id, START
                write(repair.add(tuple(row), row[1], row[3]))
                if len(rows) >= OUTPUT_ROWS:
                    yield batch_of(rows)
                    rows.clear()
        if repair:
            write(repair.end()[1])
        if rows:
            yield batch_of(rows)

    fields = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names)
    return with_faults(turns).mapInArrow(run, fields)


def conversation_audits(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose rows must still be in its order.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count faults; ``illegal`` counts neighbouring rows whose roles may not follow each other.
    ``cost`` and ``audit`` give the edits, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text``, joined by newlines.
    """
    names = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, kind = None, [], None

        def finish() -> None:
            gaps = current["last"] - current["first"] + 1 - current["turns"] if current["turns"] else 0
            counts = [current[c] for c in names[1:]]
            rows.append((current["conv_id"], gaps, *counts, "".join(current["audit"]), current["digest"].hexdigest()))

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            return pa.record_batch(columns, ["conv_id", *names, "audit", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, turn, role, text, fault, edit, new_role in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current["conv_id"]:
                    if current:
                        finish()
                    current = dict.fromkeys(names, 0) | {"conv_id": conv_id, "turns": 0, "last": None, "before": None}
                    current |= {"audit": [], "digest": hashlib.sha256(), "any": False}
                current["audit"].append(edit)
                current["cost"] += COSTS[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                if edit != INSERT:
                    if fault:
                        current[fault] += 1
                    pair = (current["before"], (role or " ")[:1])
                    current["illegal"] += pair[0] is not None and pair not in (("s", "u"), ("u", "a"), ("a", "u"))
                    current["before"] = pair[1]
                    if turn is not None and turn != current["last"]:
                        current["first"] = turn if current["last"] is None else current["first"]
                        current["last"], current["turns"] = turn, current["turns"] + 1
                if new_role is not None:
                    current["digest"].update(("\n" * current["any"] + f"{new_role}:{text}").encode())
                    current["any"] = True
            if len(rows) >= OUTPUT_ROWS:
                yield batch_of(rows)
                rows.clear()
        if current:
            finish()
        if rows:
            yield batch_of(rows)

    kind = dict(repaired.dtypes)["conv_id"]
    counts = ", ".join(f"{c} bigint" for c in names)
    return repaired.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
