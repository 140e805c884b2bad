"""Account histories against plain Python versions. Rows that a test builds are made up."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from faresight.plans import account_history as H
from faresight.schemas import TRANSACTION_SCHEMA
from faresight.sources.transactions import load_transactions
from tests.conftest import assert_rows_match, data_root


@pytest.fixture(params=["odd", "sf0.001", "built", "empty"])
def tx(request, spark):
    if request.param in ("odd", "sf0.001"):
        return load_transactions(spark, os.path.join(data_root(), request.param))
    rows = []
    if request.param == "built":
        row = lambda step, a, b, before=(0.0, 0.0), after=(0.0, 0.0), amount=5.0, fraud=0: rows.append(
            (step, "TRANSFER", amount, a, before[0], after[0], b, before[1], after[1], fraud, 0)
        )
        row(5, "C1", "C2", (9.0, 1.0), (4.0, 6.0), fraud=1)
        row(5, "C2", "C3", (6.0, 0.0), (1.0, 5.0))  # same step as the theft
        row(4, "C3", "C4", (1.005, 0.0), (7.0, 7.0))  # before the money came
        row(9, "C3", "C5", (5.0, 1.01), (0.0, 1.0))
        row(9, "C3", "C5", (5.0, 1.01), (0.0, 1.0))
        row(40, "C5", "C4", (1.0, 7.01), (0.0, 0.0))
        row(41, "C5", None, amount=0.052)
        row(70, "C4", "M9", amount=0.0)
        row(66, "C4", "C1", (0.0, 4.0), (0.0, 9.0), amount=1e8)
        row(66, "C7", "C7", (3.0, 3.0), (3.0, 3.0))
        row(68, "C7", "c7", (2.0, 3.0), (3.0, 3.0))
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_bursts(tx):
    by_sender = defaultdict(list)
    for r in tx.collect():
        by_sender[r.nameOrig].append((r.step, Decimal(repr(r.amount))))
    want = []
    for sender, rows in by_sender.items():
        rows.sort()
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][0] - rows[i - 1][0] > 24:
                burst = rows[start:i]
                want.append((sender, burst[0][0], burst[-1][0], len(burst), float(sum(x for _, x in burst))))
                start = i
    got = H.account_bursts(tx)
    assert got.columns == ["nameOrig", "start_step", "end_step", "tx_count", "total_amount"]
    assert_rows_match([tuple(r) for r in got.collect()], want)


def test_first_digits(tx):
    digits = defaultdict(list)
    for r in tx.collect():
        found = [c for c in format(Decimal(repr(r.amount)), "f") if c in "123456789"]
        if found:
            digits[r.type].append(int(found[0]))
    want = []
    for kind, found in digits.items():
        n, counts = len(found), [found.count(d) for d in range(1, 10)]
        chi = sum((c - n * math.log10(1 + 1 / d)) ** 2 / (n * math.log10(1 + 1 / d)) for d, c in enumerate(counts, 1))
        # The density of chi-square with 8 degrees of freedom, summed up numerically from chi on.
        width = 200 / 100_000
        tail = sum(x**3 * math.exp(-x / 2) for x in (chi + (i + 0.5) * width for i in range(100_000))) * width / 96
        want.append((kind, n, counts, chi, tail))
    got = [tuple(r) for r in H.amount_digit_test(tx).collect()]
    assert_rows_match([r[:4] for r in got], [r[:4] for r in want])
    assert_rows_match([(r[0], r[4]) for r in got], [(r[0], r[4]) for r in want], abs_=1e-6)


def _cents(x):
    return int((Decimal(repr(x)) * 100).to_integral_value(ROUND_HALF_UP))


def test_balances_that_do_not_continue(tx):
    postings = defaultdict(list)
    for r in tx.collect():
        for role, account, before, after in (
            ("sender", r.nameOrig, r.oldbalanceOrg, r.newbalanceOrig),
            ("recipient", r.nameDest, r.oldbalanceDest, r.newbalanceDest),
        ):
            if None not in (account, before, after) and not account.startswith("M"):
                postings[account].append((r.step, role, r.type, r.amount, before, after))
    want = []
    for account, rows in postings.items():
        for i, (step, role, kind, amount, before, _) in enumerate(rows):
            previous = max((r[0] for r in rows if r[0] < step), default=None)
            if previous is None:
                continue
            candidates = [r[5] for j, r in enumerate(rows) if r[0] == previous or r[0] == step and j != i]
            gap = min(abs(_cents(before) - _cents(c)) for c in candidates)
            if gap:
                want.append((account, role, step, kind, amount, before, previous, gap / 100))
    got = H.balance_continuity(tx)
    assert got.columns == ["account", "role", "step", "type", "amount", "opening_balance", "previous_step", "gap"]
    assert_rows_match([tuple(r) for r in got.collect()], want)


def test_trail_of_stolen_money(tx):
    rows = [r for r in tx.collect() if r.amount > 0 and r.nameDest is not None]
    # The earliest step at which a trail of exactly so many hops reaches an account.
    reached = {}
    for r in rows:
        if r.isFraud == 1:
            reached[r.nameDest] = min(r.step, reached.get(r.nameDest, r.step))
    first, hops, k = {}, {}, 1
    while reached and k < 300:
        for account, step in reached.items():
            first[account] = min(step, first.get(account, step))
            hops.setdefault(account, k)
        longer = {}
        for r in rows:
            if r.nameOrig in reached and r.step >= reached[r.nameOrig]:
                longer[r.nameDest] = min(r.step, longer.get(r.nameDest, r.step))
        reached, k = longer, k + 1
        if k > 2 * len(first) + 2:
            break
    got = H.stolen_money_trail(tx)
    assert got.columns == ["account", "first_step", "hops"]
    assert_rows_match([tuple(r) for r in got.collect()], [(a, first[a], hops[a]) for a in first])
