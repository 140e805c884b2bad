"""Hand-built boundary rows: each rule, the cleaning verdict and the derived values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.plans import fraud, trips
from faresight.schemas import TRANSACTION_SCHEMA, TRIP_SCHEMA

# All rows below are made up for the tests: one trip or transaction per boundary case.
PICKUP = dt.datetime(2016, 1, 5, 8, 0, 0)

# id, seconds to drop-off (None: no drop-off), passengers, distance, fare, total,
# rules hit, kept by cleaning, duration minutes, fare per mile
TRIP_CASES = [
    (1, 600, 1, 2.0, 10.0, 12.0, set(), True, 10.0, 5.0),
    (2, 600, 1, 0.0, 2.5, 3.3, {"zero_distance_paid", "stationary_paid"}, False, None, None),
    (3, 600, 0, 0.0, 2.5, 3.3, {"zero_distance_paid", "zero_passengers"}, False, None, None),
    (4, 600, 1, 1.5, 0.0, 0.3, {"zero_fare"}, False, None, None),
    (5, 0, 1, 1.0, 3.0, 3.8, {"short_duration"}, False, None, None),
    (6, 59, 6, 0.1, 2.5, 3.3, {"short_duration"}, True, 0.98, 25.0),
    (7, 60, 1, 0.1, 2.5, 3.3, set(), True, 1.0, 25.0),
    (8, -60, 1, 1.0, 5.0, 5.8, set(), False, None, None),
    (9, 10799, 1, 30.0, 90.0, 95.0, set(), True, 179.98, 3.0),
    (10, 10800, 1, 30.0, 90.0, 95.0, set(), False, None, None),
    (11, 600, 7, 2.0, 10.0, 12.0, set(), False, None, None),
    (12, 600, 1, 2.0, -2.5, -3.3, set(), False, None, None),
    (13, None, 1, 2.0, 10.0, 12.0, set(), False, None, None),
]


def _trip_row(case):
    _, secs, pax, dist, fare, total = case[:6]
    drop = None if secs is None else PICKUP + dt.timedelta(seconds=secs)
    # extra and MTA tax are charged, so only the rules above can fire
    return (2, PICKUP, drop, pax, dist, 1, "N", 10, 20, 1, fare, 0.5, 0.5, 0.0, 0.0, 0.3, total, None, None)


@pytest.fixture(scope="module")
def boundary_trips(spark):
    rows = [_trip_row(c) for c in TRIP_CASES]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    return df.withColumn("id", F.monotonically_increasing_id())


def test_trip_rules_and_cleaning(boundary_trips):
    rules = R.trip_quality_rules()
    df = boundary_trips.select(
        "id", *[p.alias(n) for n, p in rules], R.kept_by_cleaning().alias("kept")
    ).orderBy("id")
    got = df.collect()
    for case, row in zip(TRIP_CASES, got):
        hit = {n for n, _ in rules if row[n]}
        assert hit == case[6], case
        assert row["kept"] is case[7], case


def test_cleaned_values(boundary_trips):
    cleaned = trips.clean_trips(boundary_trips.drop("id")).orderBy("trip_duration_min").collect()
    want = sorted([(c[8], c[9]) for c in TRIP_CASES if c[7]])
    assert [(r["trip_duration_min"], r["fare_per_mile"]) for r in cleaned] == want
    assert trips.clean_trips(trips.clean_trips(boundary_trips.drop("id")).select(*TRIP_SCHEMA.fieldNames())).count() == len(want)


def test_shortest_trips_order(boundary_trips):
    got = [tuple(r) for r in trips.shortest_trips(boundary_trips.drop("id")).collect()]
    assert got == [(0, 1.0, 3.0, 3.8), (59, 0.1, 2.5, 3.3)]


def test_audit_counts(boundary_trips):
    row = trips.trip_cleaning_audit(boundary_trips).first()
    assert (row.rows_before, row.rows_after, row.rows_removed) == (13, 4, 9)
    assert row.removed_pct == 69.23


# id, step, type, nameOrig, amount, old, new, isFraud, isFlaggedFraud,
# consistent, depletion, cumulative, tier
TX_CASES = [
    (1, 1, "TRANSFER", "C1", 1000000.0, 1000000.0, 0.0, 1, 0, True, 1.0, 1000100.0, "Medium Impact"),
    (2, 1, "CASH_OUT", "C1", 100.0, 0.0, 0.0, 0, 0, False, 0.0, 1000100.0, None),
    (3, 2, "TRANSFER", "C1", 1000000.01, 2000000.02, 2000000.02, 1, 1, False, 0.5, 2000100.01, "High Impact"),
    (4, 3, "CASH_OUT", "C2", 0.0, 0.0, 0.0, 1, 0, True, 0.0, 0.0, "Low Impact"),
    (5, 3, "CASH_IN", "C3", 50.0, 100.0, 150.0, 0, 0, False, 0.5, 50.0, None),
    (6, 4, "PAYMENT", "C4", 50.0, 100.0, 49.99, 0, 0, True, 0.5, 50.0, None),
    (7, 4, "PAYMENT", "C5", 0.5, 1.0, 0.49, 0, 0, False, 0.5, 0.5, None),
    (8, 5, "CASH_OUT", "C6", 100000.0, 50000.0, 0.0, 1, 0, False, 2.0, 100000.0, "Low Impact"),
]


@pytest.fixture(scope="module")
def boundary_tx(spark):
    rows = [(c[1], c[2], c[4], c[3], c[5], c[6], "C900", 0.0, c[4], c[7], c[8]) for c in TX_CASES]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_transaction_derived_values(boundary_tx):
    got = {
        (r.step, r.nameOrig, r.amount): r
        for r in fraud.enrich_transactions(boundary_tx).withColumn("ok", R.balance_consistent()).collect()
    }
    for c in TX_CASES:
        r = got[(c[1], c[3], c[4])]
        assert r.ok is c[9], c
        assert r.depletion_ratio == c[10], c
        assert r.cumulative_amount == pytest.approx(c[11], abs=1e-9), c


def test_impact_tiers(boundary_tx):
    got = {r.impact_level: (r.tx_count, r.total) for r in fraud.fraud_impact_tiers(boundary_tx).collect()}
    assert got == {"High Impact": (1, 1000000.01), "Medium Impact": (1, 1000000.0), "Low Impact": (2, 100000.0)}
    order = [r.impact_level for r in fraud.fraud_impact_tiers(boundary_tx).collect()]
    assert order == ["High Impact", "Medium Impact", "Low Impact"]


def test_flag_performance_and_laws(boundary_tx):
    got = {r.metric: r.percentage for r in fraud.flag_performance(boundary_tx).collect()}
    assert got == {
        "Flagged and actually fraud (Precision)": 100.0,
        "Fraud but not flagged (Miss Rate)": 75.0,
        "Fraud that was flagged (Recall)": 25.0,
    }
    total_tiers = sum(r.total for r in fraud.fraud_impact_tiers(boundary_tx).collect())
    total_types = sum(r.fraud_amount for r in fraud.fraud_amount_by_type(boundary_tx).collect())
    assert total_tiers == pytest.approx(total_types)


def test_boolean_labels_give_same_results(boundary_tx):
    as_bool = fraud.flags_to_boolean(boundary_tx)
    for fn in (fraud.flag_performance, fraud.fraud_rate_by_type, fraud.fraud_prevalence, fraud.mule_accounts):
        assert sorted(map(tuple, fn(boundary_tx).collect())) == sorted(map(tuple, fn(as_bool).collect()))


def test_no_flagged_rows_gives_null_precision(boundary_tx):
    unflagged = boundary_tx.withColumn("isFlaggedFraud", F.lit(0))
    got = {r.metric: r.percentage for r in fraud.flag_performance(unflagged).collect()}
    assert got["Flagged and actually fraud (Precision)"] is None
    assert got["Fraud but not flagged (Miss Rate)"] == 100.0


def test_empty_tables(spark):
    tx = spark.createDataFrame([], TRANSACTION_SCHEMA)
    assert fraud.fraud_prevalence(tx).first().fraud_pct is None
    assert fraud.transaction_columns_with_nulls(tx).first()[0] == 0
    assert {r.null_count for r in fraud.transaction_null_profile(tx).collect()} == {0}
    t = spark.createDataFrame([], TRIP_SCHEMA)
    audit = trips.trip_cleaning_audit(t).first()
    assert (audit.rows_before, audit.rows_after, audit.removed_pct) == (0, 0, None)
    stats = trips.trip_summary_stats(t).collect()
    assert all(r.mean is None and r.stddev is None and r.non_null == 0 for r in stats)


def test_rounding_is_half_up_on_shortest_form(spark, boundary_tx):
    # made-up money values whose shortest decimal forms sit on a rounding half
    rows = [(1, "PAYMENT", 1.005, "C1", 66559.70999999999, 2.675, "M1", None, 0.0, 0, 2)]
    cleaned = fraud.clean_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).first()
    assert (cleaned.amount, cleaned.oldbalanceOrg, cleaned.newbalanceOrig) == (1.01, 66559.71, 2.68)
    assert cleaned.oldbalanceDest is None and cleaned.isFraud is False and cleaned.isFlaggedFraud is True
    again = fraud.clean_transactions(fraud.clean_transactions(boundary_tx))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fraud.clean_transactions(boundary_tx).collect()))


def test_months_with_different_code_types(spark, tmp_path):
    from faresight.sources.trips import read_trips

    base = [_trip_row(TRIP_CASES[0])]
    as_long = spark.createDataFrame(base, TRIP_SCHEMA)
    as_double = as_long.withColumn("passenger_count", F.col("passenger_count").cast("double")).withColumn(
        "RatecodeID", F.col("RatecodeID").cast("double")
    )
    as_long.write.parquet(str(tmp_path / "a.parquet"))
    as_double.write.parquet(str(tmp_path / "b.parquet"))
    both = read_trips(spark, {"2016-01": str(tmp_path / "a.parquet"), "2015-01": str(tmp_path / "b.parquet")})
    assert dict(both.dtypes)["passenger_count"] == "bigint"
    assert both.where(F.col("passenger_count") == 1).count() == 2


def test_duration_minutes_equal_rounded_division(spark):
    s = F.col("id")
    pickup = F.lit(PICKUP).cast("timestamp_ntz")
    df = spark.range(-200_000, 200_000).select(
        pickup.alias(R.PICKUP), (pickup + F.make_dt_interval(secs=s)).alias(R.DROPOFF), s.alias("secs")
    )
    mismatched = df.where(~(R.trip_duration_min() == F.round(F.col("secs") / F.lit(60.0), 2)))
    assert mismatched.count() == 0


def test_reports_do_not_depend_on_session_time_zone(spark, tiny_dir):
    from faresight.sources.trips import load_trips

    fns = (trips.year_over_year_january, trips.monthly_trend_2016, trips.year_over_year_by_zone,
           trips.trips_by_hour, trips.out_of_month_trips, trips.daily_revenue_by_payment_type)
    t = load_trips(spark, tiny_dir, with_source_month=True)
    before = [sorted(map(tuple, fn(t).collect()), key=str) for fn in fns]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(tuple, fn(t).collect()), key=str) for fn in fns]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_null_pickup_forms_null_month(spark):
    rows = [_trip_row(TRIP_CASES[0])]
    df = spark.createDataFrame(rows, TRIP_SCHEMA).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    got = trips.out_of_month_trips(df.withColumn("source_month", F.lit("2016-01"))).collect()
    assert [tuple(r) for r in got] == [("2016-01", None, 1)]


def test_mule_chain_summary_counts_rows_not_pairs(spark):
    rows = [  # made-up transfers into C9 and cash-outs by C9
        (5, "TRANSFER", 100.0, "C1", 100.0, 0.0, "C9", 0.0, 100.0, 1, 0),
        (5, "TRANSFER", 100.0, "C1", 100.0, 0.0, "C9", 0.0, 100.0, 1, 0),
        (3, "TRANSFER", 7.0, "C2", 7.0, 0.0, "C9", 0.0, 7.0, 0, 0),
        (6, "CASH_OUT", 150.0, "C9", 200.0, 50.0, "C5", 0.0, 150.0, 1, 0),
        (6, "CASH_OUT", 50.0, "C9", 50.0, 0.0, "C5", 0.0, 50.0, 0, 0),
        (9, "CASH_OUT", 1.0, "C9", 1.0, 0.0, "C5", 0.0, 1.0, 0, 0),
    ]
    got = [tuple(r) for r in fraud.mule_chain_summary(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()]
    assert got == [("C9", 2, 200.0, 2, 2, 200.0, 1)]
    pairs = fraud.transfer_cashout_chains(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).count()
    assert pairs == 4
