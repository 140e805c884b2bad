"""Approximate queries within their bounds, graph results against brute force, model quality."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.plans import fraud, model, trips
from faresight.schemas import TRANSACTION_SCHEMA
from faresight.sources.transactions import load_transactions
from faresight.sources.trips import load_trips
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_approx_distinct_accounts_within_5pct(spark, folder):
    tx = load_transactions(spark, folder)
    got = fraud.approx_distinct_accounts(tx).first()
    rows = tx.select("nameOrig", "nameDest").collect()
    senders = {r.nameOrig for r in rows if r.nameOrig is not None}
    recipients = {r.nameDest for r in rows if r.nameDest is not None}
    for est, exact in ((got.senders, senders), (got.recipients, recipients), (got.accounts, senders | recipients)):
        assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_approx_daily_active_senders_within_5pct(spark, folder):
    tx = load_transactions(spark, folder)
    exact = {
        r.day: r.n
        for r in tx.groupBy(R.log_day().alias("day")).agg(F.countDistinct("nameOrig").alias("n")).collect()
    }
    got = {r.day: r.active_senders for r in fraud.approx_daily_active_senders(tx).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_top_recipients_bounds(spark, folder):
    tx = load_transactions(spark, folder)
    n = tx.count()
    exact = {r.nameDest: r.c for r in tx.groupBy("nameDest").agg(F.count("*").alias("c")).collect() if r.nameDest}
    got = {r.nameDest: r.est_count for r in fraud.approx_top_recipients(tx).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0005 * n and abs(got[k] - exact[k]) <= 0.0005 * n for k in got)


def _rank_ok(values, v, q, n):
    values = sorted(values)
    lo = np.searchsorted(values, v, side="left")
    hi = np.searchsorted(values, v, side="right")
    target = q * n
    return v in set(values) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_fare_quantiles_rank_error(spark, folder):
    t = load_trips(spark, folder)
    got = trips.approx_fare_quantiles(t).collect()
    for row in got:
        vendor = t.where(F.col("VendorID") == row.VendorID)
        for col, prefix in (("fare_amount", "fare"), ("trip_distance", "dist")):
            vals = [r[0] for r in vendor.where(F.col(col).isNotNull() & ~F.isnan(col)).select(col).collect()]
            for q in (0.5, 0.9, 0.99):
                assert _rank_ok(vals, row[f"{prefix}_p{int(q * 100)}"], q, len(vals))


def test_approx_duration_quantiles_rank_error(spark, folder):
    cleaned = trips.clean_trips(load_trips(spark, folder)).select("pickup_hour", R.duration_seconds().alias("d"))
    per_hour = defaultdict(list)
    for r in cleaned.collect():
        per_hour[r.pickup_hour].append(r.d)
    for row in trips.approx_duration_quantiles_by_hour(load_trips(spark, folder)).collect():
        vals = per_hour[row.hour]
        assert _rank_ok(vals, row.p50_seconds, 0.5, len(vals))
        assert _rank_ok(vals, row.p95_seconds, 0.95, len(vals))


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_fraud_components_match_union_find(spark, folder):
    tx = load_transactions(spark, folder)
    rows = tx.where(F.col("isFraud") == 1).select("nameOrig", "nameDest").collect()
    nodes = {r.nameOrig for r in rows} | {r.nameDest for r in rows if r.nameDest is not None}
    edges = [(r.nameOrig, r.nameDest) for r in rows if r.nameDest is not None]
    want = _union_find_components(edges, nodes)
    got = {r.account: (r.component_id, r.component_size) for r in fraud.fraud_account_components(tx).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # made-up accounts linked in one long chain plus a separate pair
    ids = [f"C{i:04d}" for i in range(60)]
    rows = [(1, "TRANSFER", 1.0, ids[i + 1], 1.0, 0.0, ids[i], 0.0, 1.0, 1, 0) for i in range(59)]
    rows += [(1, "TRANSFER", 1.0, "Z2", 1.0, 0.0, "Z1", 0.0, 1.0, 1, 0), (1, "TRANSFER", 1.0, "Q", 1.0, 0.0, None, 0.0, 1.0, 1, 0)]
    got = {r.account: (r.component_id, r.component_size) for r in fraud.fraud_account_components(
        spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert all(got[i] == ("C0000", 60) for i in ids)
    assert got["Z1"] == got["Z2"] == ("Z1", 2) and got["Q"] == ("Q", 1)


def _power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow = (r[has][:, None] * w[has] / out[has][:, None]).sum(axis=0)
        new = (1 - damping) / n + damping * (flow + r[~has].sum() / n)
        if np.max(np.abs(new - r)) < 1e-15:
            r = new
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}


def test_transfer_network_rank_matches_power_iteration(spark):
    tx = load_transactions(spark, os.path.join(data_root(), "odd"))
    rows = tx.where((F.col("type") == "TRANSFER") & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()).select(
        "nameOrig", "nameDest").collect()
    want = _power_iteration([(r.nameOrig, r.nameDest) for r in rows])
    got = {r.account: r.rank for r in fraud.transfer_network_rank(tx).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_with_cycles_and_sinks(spark):
    # made-up transfer network: a cycle, a hub and a sink
    pairs = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("D", "C"), ("E", "C"), ("C", "F"), ("A", "B")]
    rows = [(1, "TRANSFER", 1.0, a, 1.0, 0.0, b, 0.0, 1.0, 0, 0) for a, b in pairs]
    got = {r.account: r.rank for r in fraud.transfer_network_rank(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    want = _power_iteration(pairs)
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)


def test_fraud_classifier_beats_required_auc(spark, tmp_path):
    tx = load_transactions(spark, os.path.join(data_root(), "sf0.01"))
    result = model.fraud_classifier(tx, str(tmp_path / "model"))
    assert result.auc is not None and result.auc >= 0.95
    scored = result.scored
    assert scored.count() == tx.where(F.col("step") > 600).count()
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert os.path.isdir(str(tmp_path / "model" / "stages"))
