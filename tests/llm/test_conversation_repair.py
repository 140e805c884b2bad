"""Conversation repair against an exhaustive search. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from faresight.llm import conversation_repair as C


def cheapest_edits(rows):
    """All sequences of edits by cost and then by letters, until one gives legal roles."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if (edits, at) in seen:
            continue
        seen.add((edits, at))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [("I", 3, at, r) for r in "ua"]
        if at < len(rows):
            role, fault = rows[at]
            options.append(("D", 4, at + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options += [("R", 3 + more, at + 1, r) for r in "ua"] + [("K", more, at + 1, role)]
        for edit, price, to, role in options:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, to, roles + role))


def test_edits_are_the_cheapest_and_the_first_of_these():
    rng = random.Random(0)
    for _ in range(500):
        faults = [None, None, None, "blank", "duplicate", "truncated"]
        rows = [(rng.choice("suaua "), rng.choice(faults)) for _ in range(rng.randint(0, 6))]
        repair, final = C.Repair(), []
        for i, (role, fault) in enumerate(rows):
            final += repair.add((i,), role, fault)
        cost, rest = repair.end()
        assert (cost, "".join(edits for edits, _ in final + rest)) == cheapest_edits(rows)


def test_few_rows_stay_open_in_a_long_conversation():
    rng, repair, done = random.Random(1), C.Repair(), 0
    for i in range(20_000):
        done += len(repair.add((i,), rng.choice("uuaas"), rng.choice([None, None, "truncated", "blank"])))
        assert i + 1 - done < 60


def _plain(turns):
    """The audit of each conversation by lists alone."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role, text))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda r: [(x is not None, x) if x is not None else (False, 0 if x is r[0] else "") for x in r])
        seen, faults = set(), []
        for _, role, text in rows:
            visible = re.sub(r"[\x20\x09-\x0d]", "", text or "")
            fault = None if visible[-1:] in (".", "!", "?") and visible else "truncated"
            fault = "duplicate" if (role, text) in seen else fault
            faults.append(fault if visible else "blank")
            seen.add((role, text))
        initials = [(role or " ")[:1] for _, role, _ in rows]
        cost, edits = cheapest_edits(list(zip(initials, faults)))
        out, left, state = [], iter(rows), ""
        for e in edits:
            row = next(left) if e != "I" else (None, None, "")
            if e != "D":
                role = row[1] if e == "K" else "assistant" if state == "u" else "user"
                out.append(f"{role}:{row[2]}")
                state = role[0]
        known = {t for t, _, _ in rows if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (conv_id, gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_audits_equal_a_plain_version(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Hello there.", "Fine! ", "And you?\n", "cut off", "", " \t", None, "Long. " * 500, "x\x0b.", "é…"]
    turns = [
        (rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8]), rng.choice([None, 1, 2, 3, 5, 8]), rng.choice(roles), rng.choice(texts))
        for _ in range(50)
    ]
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame([(*t, "extra", 1) for t in turns], schema + ", fault string, edit int").repartition(3)
    repaired = C.repair_conversations(table)
    assert sorted(map(tuple, C.conversation_audits(repaired).collect()), key=str) == sorted(_plain(turns), key=str)
    kept = repaired.where("edit != 'I'").select("conv_id", "turn", "role", "text")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(turns, key=str)
    assert C.conversation_audits(C.repair_conversations(table.limit(0))).count() == 0
