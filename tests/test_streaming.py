"""Streaming jobs equal their batch results, across several batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faresight.plans import fraud_sql, trips_sql
from faresight.sources.transactions import load_csv_lines, load_transactions
from faresight.sources.trips import trip_month_paths
from faresight.streaming import jobs as SJ
from faresight.streaming.sources import csv_line_stream, transaction_stream, trip_stream
from tests.conftest import assert_rows_match, data_root
from tests.duck import duck_rows


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, each its own arrival."""
    df = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _arrivals(spark, tmp_path, df, parts=4):
    """Folder where files arrive one at a time: first half now, the rest after a restart."""
    staging = tmp_path / "staging"
    paths = _split(df, str(staging), parts)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(idx):
        for i in idx:
            for f in os.listdir(paths[i]):
                if f.endswith(".parquet"):
                    os.link(os.path.join(paths[i], f), inbox / f"{i:03d}-{f}")

    return str(inbox), deliver, parts


@pytest.mark.parametrize(
    "job,reader,sql,key",
    [
        (SJ.streaming_fraud_rate_by_type, SJ.read_fraud_rate_by_type, fraud_sql.STREAMING_FRAUD_RATE_BY_TYPE_SQL, None),
        (SJ.streaming_account_exposure, SJ.read_account_exposure, fraud_sql.STREAMING_ACCOUNT_EXPOSURE_SQL, None),
        (SJ.streaming_mule_alerts, SJ.read_mule_alerts, fraud_sql.STREAMING_MULE_ALERTS_SQL, None),
        (SJ.streaming_large_transfer_alerts, None, fraud_sql.STREAMING_LARGE_TRANSFER_ALERTS_SQL, None),
    ],
    ids=["fraud_rate_by_type", "account_exposure", "mule_alerts", "large_transfer_alerts"],
)
def test_transaction_streams_survive_restart(spark, tmp_path, odd, job, reader, sql, key):
    tx = load_transactions(spark, odd)
    inbox, deliver, parts = _arrivals(spark, tmp_path, tx)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    deliver(range(parts // 2))
    job(transaction_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    deliver(range(parts // 2, parts))
    # A restart with the same checkpoint picks up only the files that arrived since.
    job(transaction_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    job(transaction_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    got_df = reader(spark, out) if reader else spark.read.parquet(out)
    cols, want = duck_rows(odd, sql)
    assert got_df.columns == cols
    assert_rows_match([tuple(r) for r in got_df.collect()], want)
    if job is SJ.streaming_mule_alerts:
        events = SJ.read_mule_alert_events(spark, out)
        assert events.count() == len(want) == events.select("nameDest").distinct().count()


def test_mule_alert_step_ignores_arrival_order(spark, tmp_path):
    rows = [  # made-up fraud rows for one recipient, arriving latest step first
        (9, "TRANSFER", 10.0, "C1", 10.0, 0.0, "C9", 0.0, 10.0, 1, 0),
        (7, "TRANSFER", 20.0, "C2", 20.0, 0.0, "C9", 0.0, 20.0, 1, 0),
        (3, "TRANSFER", 30.0, "C3", 30.0, 0.0, "C9", 0.0, 30.0, 1, 0),
        (1, "TRANSFER", 5.0, "C4", 5.0, 0.0, "C8", 0.0, 5.0, 1, 0),
        (2, "PAYMENT", 5.0, "C4", 5.0, 0.0, "C8", 0.0, 5.0, 0, 0),
    ]
    from faresight.schemas import TRANSACTION_SCHEMA

    inbox = tmp_path / "inbox"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], TRANSACTION_SCHEMA).coalesce(1).write.parquet(str(inbox / f"b{i}"))
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    SJ.streaming_mule_alerts(transaction_stream(spark, str(inbox / "b*"), max_files_per_trigger=1), out, chk)
    got = [tuple(r) for r in SJ.read_mule_alerts(spark, out).collect()]
    assert got == [("C9", 7, 3, 60.0)]
    # The alert was raised once, in the batch of the second fraud row to arrive.
    events = [tuple(r) for r in SJ.read_mule_alert_events(spark, out).collect()]
    assert events == [("C9", 1, 9)]


@pytest.mark.parametrize(
    "job,reader,sql",
    [
        (SJ.streaming_trip_cleaning, None, trips_sql.STREAMING_TRIP_CLEANING_SQL),
        (SJ.streaming_trip_counts_by_hour_window, SJ.read_trip_counts_by_hour_window, trips_sql.STREAMING_TRIP_COUNTS_BY_HOUR_WINDOW_SQL),
        (SJ.streaming_trip_quality_monitor, SJ.read_trip_quality_monitor, trips_sql.STREAMING_TRIP_QUALITY_MONITOR_SQL),
    ],
    ids=["trip_cleaning", "counts_by_hour_window", "quality_monitor"],
)
def test_trip_streams_match_batch(spark, tmp_path, odd, job, reader, sql):
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    job(trip_stream(spark, trip_month_paths(odd)), out, chk)
    job(trip_stream(spark, trip_month_paths(odd)), out, chk)
    got_df = reader(spark, out) if reader else spark.read.parquet(out)
    cols, want = duck_rows(odd, sql)
    assert got_df.columns == cols
    assert_rows_match([tuple(r) for r in got_df.collect()], want)


def test_streaming_ingest_is_exactly_once(spark, tmp_path, odd):
    from faresight.plans.jobs import transaction_csv_ingest

    lines = load_csv_lines(spark, odd)
    inbox, deliver, parts = _arrivals(spark, tmp_path, lines)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    deliver(range(1))
    SJ.streaming_transaction_ingest(csv_line_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    deliver(range(1, parts))
    SJ.streaming_transaction_ingest(csv_line_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    SJ.streaming_transaction_ingest(csv_line_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    got = SJ.read_ingest_output(spark, out)
    batch = transaction_csv_ingest(lines, str(tmp_path / "batch")).good()
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    bad = SJ.read_ingest_output(spark, out, "quarantine")
    assert bad.count() > 0 and bad.where(F.col("reason").isNull()).count() == 0


def test_unfinished_batch_is_not_read(spark, tmp_path, odd):
    tx = load_transactions(spark, odd)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    inbox, deliver, parts = _arrivals(spark, tmp_path, tx, parts=2)
    deliver(range(parts))
    SJ.streaming_fraud_rate_by_type(transaction_stream(spark, inbox), out, chk)
    before = sorted(map(tuple, SJ.read_fraud_rate_by_type(spark, out).collect()))
    # A batch whose write was cut short: rows on disk, no finished record.
    spark.createDataFrame([("BOGUS", 1, 1)], "type string, total_transactions long, fraud_count long").write.parquet(
        os.path.join(out, "batch_id=999")
    )
    assert sorted(map(tuple, SJ.read_fraud_rate_by_type(spark, out).collect())) == before


def test_compacted_changelog_equals_latest_rows(spark, tmp_path, odd):
    from faresight.streaming.sinks import compact_changelog

    tx = load_transactions(spark, odd)
    inbox, deliver, parts = _arrivals(spark, tmp_path, tx, parts=3)
    deliver(range(parts))
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    SJ.streaming_account_exposure(transaction_stream(spark, inbox, max_files_per_trigger=1), out, chk)
    compacted = compact_changelog(spark, out, ["nameOrig"], str(tmp_path / "compacted"))
    assert compacted.count() == compacted.select("nameOrig").distinct().count() == tx.select("nameOrig").distinct().count()
    latest = SJ.read_account_exposure(spark, out)
    got = compacted.select("nameOrig", "tx_count", F.col("_sent").cast("double").alias("total_sent"), "last_step")
    assert got.exceptAll(latest).count() == 0 and latest.exceptAll(got).count() == 0
