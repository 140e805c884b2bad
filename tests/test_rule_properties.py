"""Random trips (made up by hypothesis): every rule and the cleaning verdict equal a plain-Python statement."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from faresight.functions import rules as R
from faresight.plans import trips
from faresight.schemas import TRIP_SCHEMA

BASE = dt.datetime(2016, 2, 1, 0, 0, 0)

money = st.one_of(st.none(), st.sampled_from([0.0, -0.0, -2.5, 0.3, 2.5, 10.0]), st.floats(-50, 500, allow_nan=False))
distance = st.one_of(st.none(), st.sampled_from([0.0, 0.01, 1.0]), st.floats(0, 1e6, allow_nan=False))
passengers = st.one_of(st.none(), st.integers(0, 9))
seconds = st.one_of(st.none(), st.sampled_from([-60, 0, 59, 60, 10799, 10800]), st.integers(-100, 20000))

trip = st.tuples(seconds, passengers, distance, money, money, st.sampled_from([0.0, 0.5]), st.sampled_from([0.0, 0.5]))


def python_rules(secs, pax, dist, fare, total, extra, tax):
    def gt(a, b):
        return a is not None and a > b

    def eq(a, b):
        return a is not None and a == b

    dur_ok = secs is not None and 0 <= secs < 60
    minutes = None if secs is None else math.copysign(math.floor((10 * abs(secs) + 3) / 6), secs) / 100
    return {
        "zero_distance_paid": eq(dist, 0) and gt(total, 0),
        "zero_fare": eq(fare, 0) and gt(dist, 0),
        "zero_passengers": eq(pax, 0),
        "short_duration": dur_ok,
        "stationary_paid": eq(dist, 0) and gt(total, 0) and gt(pax, 0),
        "no_surcharge": extra == 0 and tax == 0,
        "kept": gt(dist, 0) and gt(fare, 0) and gt(total, 0) and pax is not None and 1 <= pax <= 6
        and minutes is not None and 0 < minutes < 180,
    }


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=60))
def test_rules_match_plain_python(spark, rows):
    data = []
    for i, (secs, pax, dist, fare, total, extra, tax) in enumerate(rows):
        drop = None if secs is None else BASE + dt.timedelta(seconds=secs)
        data.append((i, 2, BASE, drop, pax, dist, 1, "N", 1, 2, 1, fare, extra, tax, 0.0, 0.0, 0.3, total, None, None))
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("id", T.LongType())])
    df = spark.createDataFrame([d[1:] + (d[0],) for d in data], schema)
    got = df.select(
        "id", *[p.alias(n) for n, p in R.trip_quality_rules()], R.kept_by_cleaning().alias("kept")
    ).orderBy("id").collect()
    for row, spec in zip(got, rows):
        want = python_rules(*spec)
        assert {k: bool(row[k]) for k in want} == want, spec
    kept = trips.clean_trips(df.drop("id")).count()
    assert kept == sum(python_rules(*spec)["kept"] for spec in rows)
    assert df.where(R.stationary_paid() & ~R.zero_distance_paid()).count() == 0


ids = st.one_of(st.none(), st.sampled_from(["C1", "C1234", "C12345", "M77", "c9   ", ""]), st.text("CM0123456789", max_size=12))
amounts = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 0.5, 100.0, 1000000.0, 1000000.01, 100000.0]),
                    st.floats(-1e3, 1e7, allow_nan=False))
tx_row = st.tuples(st.integers(1, 744), st.sampled_from(["TRANSFER", "CASH_OUT", "PAYMENT", "CASH-OUT"]),
                   amounts, ids, amounts, amounts, ids, amounts, amounts, st.sampled_from([0, 1, None]), st.sampled_from([0, 1]))


def python_tx(step, typ, amount, orig, old, new, dest, old_d, new_d, fraud, flagged):
    consistent = None if None in (old, new, amount) else abs((old - new) - amount) < 0.01
    if old is not None and old == 0:
        ratio = 0.0
    else:
        ratio = None if None in (amount, old) else amount / old
    short = (orig is not None and len(orig) < 5) or (dest is not None and len(dest) < 5)
    if amount is not None and amount > 1_000_000:
        tier = "High Impact"
    elif amount is not None and amount > 100_000:
        tier = "Medium Impact"
    else:
        tier = "Low Impact"
    zero = amount is not None and amount == 0
    unchanged = None not in (old, new, old_d, new_d) and old == new and old_d == new_d
    reason = "zero_amount" if zero else ("unchanged_balances" if unchanged else None)
    return consistent, ratio, short, tier, reason


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tx_row, min_size=1, max_size=60))
def test_transaction_rules_match_plain_python(spark, rows):
    from faresight.plans import fraud
    from faresight.schemas import TRANSACTION_SCHEMA

    schema = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("id", T.LongType())])
    df = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], schema)
    got = (
        df.select(
            "id",
            R.balance_consistent().alias("consistent"),
            R.depletion_ratio().alias("ratio"),
            R.short_account_id(5).alias("short"),
        )
        .orderBy("id")
        .collect()
    )
    for row, spec in zip(got, rows):
        consistent, ratio, short, _, _ = python_tx(*spec)
        assert row["consistent"] == consistent and row["short"] == short, spec
        assert (row["ratio"] is None and ratio is None) or math.isclose(row["ratio"], ratio, rel_tol=1e-15), spec
    tiers = {r.impact_level: r.tx_count for r in fraud.fraud_impact_tiers(df).collect()}
    want_tiers: dict[str, int] = {}
    for spec in rows:
        if spec[9] == 1:
            tier = python_tx(*spec)[3]
            want_tiers[tier] = want_tiers.get(tier, 0) + 1
    assert tiers == want_tiers
    reasons = sorted(r.reason for r in fraud.unchanged_balance_transactions(df).collect())
    assert reasons == sorted(x for x in (python_tx(*spec)[4] for spec in rows) if x is not None)
