"""Readers and writers: glob reads, type reconciliation, SQL over named tables, profiles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faresight.operators.profile import distinct_values, length_profile, prefix_profile, preview, table_shapes
from faresight.plans import fraud
from faresight.schemas import TRANSACTION_SCHEMA
from faresight.sources.sinks import cache_table, run_sql, write_parquet
from faresight.sources.transactions import load_transactions, read_csv
from faresight.sources.trips import read_parquet, read_parquet_glob
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tx(spark):
    return load_transactions(spark, os.path.join(data_root(), "odd"))


def test_glob_read_keeps_duplicates(spark, tmp_path, tx):
    write_parquet(tx, str(tmp_path / "a" / "one.parquet"))
    write_parquet(tx, str(tmp_path / "a" / "two.parquet"))
    both = read_parquet_glob(spark, str(tmp_path / "a" / "*.parquet"))
    assert both.count() == 2 * tx.count()
    assert read_parquet(spark, str(tmp_path / "a" / "one.parquet")).count() == tx.count()


def test_write_replaces_earlier_output(spark, tmp_path, tx):
    out = str(tmp_path / "out")
    write_parquet(tx, out)
    write_parquet(tx.limit(3), out)
    assert spark.read.parquet(out).count() == 3


def test_read_csv_declared_and_inferred(spark, tmp_path, tx):
    path = str(tmp_path / "csv")
    tx.write.option("header", True).csv(path)
    declared = read_csv(spark, path)
    assert declared.schema == TRANSACTION_SCHEMA
    assert declared.exceptAll(tx).count() == 0
    inferred = read_csv(spark, path, schema=None)
    assert dict(inferred.dtypes)["amount"] == "double" and dict(inferred.dtypes)["step"] == "int"


def test_run_sql_names_tables(spark, tx):
    got = run_sql(spark, "SELECT type, COUNT(*) AS n FROM log GROUP BY type", log=tx)
    want = {r.type: r.tx_count for r in fraud.transaction_type_mix(tx).collect()}
    assert {r.type: r.n for r in got.collect()} == want


def test_cache_and_preview(spark, tx):
    cached = cache_table(tx)
    try:
        assert cached.is_cached
        first = preview(cached, 5, order_by=["step", "nameOrig", "amount"]).collect()
        again = preview(cached, 5, order_by=["step", "nameOrig", "amount"]).collect()
        assert first == again and len(first) == 5
        assert len(preview(cached).collect()) == 10
    finally:
        cached.unpersist()


def test_profiles_on_made_up_ids(spark):
    # made-up account ids, including a NULL and a padded one
    rows = [(1, "PAYMENT", 1.0, "C12", 1.0, 0.0, "M1", 0.0, 0.0, 0, 0),
            (1, "PAYMENT", 1.0, "C12345", 1.0, 0.0, None, 0.0, 0.0, 0, 0),
            (1, "PAYMENT", 1.0, "c9   ", 1.0, 0.0, "C7", 0.0, 0.0, 1, 0)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    pre = [tuple(r) for r in prefix_profile(df, ["nameOrig", "nameDest"]).collect()]
    assert pre == [("nameDest", None, 1), ("nameDest", "C", 1), ("nameDest", "M", 1), ("nameOrig", "C", 2), ("nameOrig", "c", 1)]
    lengths = [tuple(r) for r in length_profile(df, ["nameOrig", "nameDest"]).collect()]
    assert lengths == [("nameDest", None, 1), ("nameDest", 2, 2), ("nameOrig", 3, 1), ("nameOrig", 5, 1), ("nameOrig", 6, 1)]
    assert sorted(tuple(r) for r in distinct_values(df, ["isFraud", "isFlaggedFraud"]).collect()) == [(0, 0), (1, 0)]
    shapes = {r.dataset: (r.n_rows, r.n_cols) for r in table_shapes({"x": df, "y": df.limit(1)}).collect()}
    assert shapes == {"x": (3, 11), "y": (1, 11)}


def test_results_do_not_depend_on_partitioning(spark, tx):
    for fn in (fraud.fraud_by_day, fraud.hourly_transaction_volume, fraud.mule_accounts, fraud.account_activity_summary):
        a = sorted(map(tuple, fn(tx).collect()), key=str)
        b = sorted(map(tuple, fn(tx.repartition(7, F.rand(3))).collect()), key=str)
        assert a == b


def test_trip_preview_rows_come_from_the_input(spark):
    from faresight.plans import trips
    from faresight.sources.trips import load_trips

    t = load_trips(spark, os.path.join(data_root(), "odd"))
    rows = trips.trip_preview(t)
    assert rows.count() == 10 and rows.columns == t.columns
    assert rows.exceptAll(t).count() == 0
