"""Small made-up rows with results worked out by hand, nulls, repeats and rounding halves included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from faresight.operators.graph import connected_components, pagerank
from faresight.plans import fraud, jobs, trips
from faresight.schemas import CSV_HEADER, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

HOUR = dt.datetime(2016, 1, 5, 8, 30)


def _trips(spark, rows, **fixed):
    """Trips of (vendor, distance, total) with the other columns the same for all."""
    kinds = "VendorID long, trip_distance double, total_amount double"
    defaults = {"tpep_pickup_datetime": HOUR, "extra": 0.0, "mta_tax": 0.5, "passenger_count": 1, "payment_type": 1}
    df = spark.createDataFrame(rows, kinds)
    for name, value in {**defaults, **fixed}.items():
        df = df.withColumn(name, F.lit(value))
    return df.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp_ntz"))


def _log(spark, rows):
    """Transactions of (step, type, amount, sender, recipient, fraud, flagged)."""
    full = [(s, t, a, o, 0.0, 0.0, d, None, None, f, g) for s, t, a, o, d, f, g in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def test_components_of_a_chain_whose_ids_rise_and_fall(spark):
    order = [*range(0, 400, 2), *range(399, 0, -2)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(spark.range(402).toDF("node"), edges).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(400), 0), 400: 400, 401: 401}


def test_components_ignore_nulls_loops_and_repeats(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (5, 3), (3, 5), (5, 3), (9, 5)], "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 5, 9, 9)], "node long")
    assert {tuple(r) for r in connected_components(nodes, edges).collect()} == {(1, 1), (2, 2), (3, 3), (5, 3), (9, 3)}


def test_pagerank_with_a_sender_of_most_edges(spark):
    edges = [(0, n) for n in range(1, 60)] + [(1, 2), (2, 0), (3, 2)]
    got = {r.node: r["rank"] for r in pagerank(spark.createDataFrame([(*e, 1) for e in edges], "src long, dst long, weight int")).collect()}
    ranks = dict.fromkeys(range(60), 1 / 60)
    out = {n: [d for s, d in edges if s == n] for n in range(60)}
    for _ in range(200):
        lost = sum(ranks[n] for n in ranks if not out[n])
        new = dict.fromkeys(range(60), 0.15 / 60 + 0.85 * lost / 60)
        for n, targets in out.items():
            for d in targets:
                new[d] += 0.85 * ranks[n] / len(targets)
        ranks = new
    assert all(abs(got[n] - ranks[n]) < 1e-6 for n in range(60))


def test_revenue_per_mile_is_rounded_once(spark):
    rows = [(1, 1.0, 1.0049996), (2, 1.0, 1.005), (3, 2.0, 1.0), (3, 2.0, 1.0), (3, None, 9.0), (4, 0.0, 5.0)]
    want = {1: (1, 1.0), 2: (1, 1.01), 3: (2, 0.5)}
    got = trips.fare_per_mile_by_vendor(_trips(spark, rows)).collect()
    assert {r.VendorID: (r.trips, r.fare_per_mile) for r in got} == want
    hourly = trips.vendor_hourly_fare_per_mile(_trips(spark, rows)).collect()
    assert {r.VendorID: (r.trips, r.fare_per_mile) for r in hourly} == want and {r.hour for r in hourly} == {8}


def test_trip_counts_and_shares(spark):
    rows = [(1, 1.0, 5.0), (1, 1.0, 5.0), (None, 1.0, 5.0)]
    t = _trips(spark, rows)
    assert {tuple(r) for r in trips.trips_by_vendor(t).collect()} == {(1, 2), (None, 1)}
    assert [tuple(r) for r in trips.trips_by_hour(t).collect()] == [(8, 3)]
    mixed = t.withColumn("payment_type", F.when(F.col("VendorID") == 1, 2))
    assert [tuple(r) for r in trips.payment_type_mix(mixed).collect()] == [(2, 2, 66.67), (None, 1, 33.33)]


def test_fraud_reports(spark):
    tx = _log(
        spark,
        [
            (1, "TRANSFER", 10.0, "C1", "C9", 1, 0),
            (1, "TRANSFER", 10.0, "C1", "C9", 1, 0),
            (2, "CASH_OUT", 0.125, "C2", None, 1, 1),
            (2, "PAYMENT", 7.0, "C1", "M1", 0, 0),
            (3, "PAYMENT", 1.0, "C3", "M1", 0, 0),
        ],
    )
    rates = {tuple(r) for r in fraud.fraud_rate_by_type(tx).collect()}
    assert rates == {("TRANSFER", 2, 2, 100.0), ("CASH_OUT", 1, 1, 100.0), ("PAYMENT", 2, 0, 0.0)}
    assert 60.0 in tuple(fraud.fraud_prevalence(tx).first())
    assert [tuple(r) for r in fraud.mule_accounts(tx).collect()] == [("C9", 2, 20.0), (None, 1, 0.125)]
    top = [tuple(r) for r in fraud.top_cumulative_exposure(tx).collect()]
    assert top == [("C1", 1, 10.0, 20.0), ("C1", 1, 10.0, 20.0), ("C2", 2, 0.125, 0.125)]


def test_exposure_counts_the_harmless_rows_of_a_fraud_sender(spark):
    tx = _log(spark, [(1, "PAYMENT", 5.0, "C1", "M1", 0, 0), (2, "TRANSFER", 3.0, "C1", "C2", 1, 0), (3, "PAYMENT", 4.0, "C1", "M1", 0, 0)])
    assert [tuple(r) for r in fraud.top_cumulative_exposure(tx).collect()] == [("C1", 2, 3.0, 8.0)]


def _lines(spark, texts):
    rows = [(i, "a.csv", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_number long, line_text string")


# Made-up export lines; the second and third end in carriage returns that belong to no number.
GOOD = "1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0,0"
BAD_FIELD = "1,PAYMENT,9.5\r,C1,10,0.5,M1,0,0,0,0"
BAD_END = GOOD + "\r\r"


def test_fields_with_carriage_returns_are_quarantined(spark, tmp_path):
    result = jobs.transaction_csv_ingest(_lines(spark, [CSV_HEADER, GOOD, GOOD + "\r", BAD_FIELD, BAD_END]), str(tmp_path / "a"))
    assert result.good().count() == 2
    assert {r.line_number: r.reason for r in result.quarantine().collect()} == {3: "bad_number", 4: "bad_integer"}
    assert tuple(result.counts().first()) == (2, 1, 2)


def test_ingests_without_good_bad_or_any_lines(spark, tmp_path):
    for name, texts, want in (("bad", [BAD_END], (0, 1)), ("good", [GOOD], (1, 0)), ("none", [], (0, 0))):
        result = jobs.transaction_csv_ingest(_lines(spark, texts), str(tmp_path / name))
        assert (result.good().count(), result.quarantine().count()) == want


def test_cleaned_table_holds_good_rows_and_their_columns_only(spark, tmp_path):
    out = str(tmp_path / "clean")
    jobs.transaction_csv_to_clean_parquet(_lines(spark, [CSV_HEADER, GOOD, "", BAD_END]), str(tmp_path / "parsed"), out)
    written = spark.read.parquet(out)
    assert written.columns == list(TRANSACTION_COLUMNS) and written.count() == 1
    assert os.path.isdir(out) and written.first().isFraud is False


def test_pagerank_brings_no_table_to_the_driver(spark):
    edges = spark.createDataFrame([(i, i // 2, 1) for i in range(1, 200)], "src long, dst long, weight int")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert pagerank(edges).count() == 200
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
