"""Streams compared with all earlier records: any arrival order, small batches and restarts.

The damaged lines and corrected records are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faresight.schemas import CSV_HEADER, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, TRIP_COLUMNS
from faresight.sources.transactions import load_transactions
from faresight.sources.trips import load_trips, trip_month_paths
from faresight.streaming import reconciliation as RC
from faresight.streaming.sources import stream_parquet, transaction_stream, trip_stream
from tests.conftest import assert_rows_match, data_root


def _deliver(df, inbox, parts):
    df.repartition(parts).write.mode("append").parquet(str(inbox))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_trip_record_stands_once(spark, tmp_path, folder):
    trips = load_trips(spark, os.path.join(data_root(), folder)).limit(4000).persist()
    inbox, table, checkpoint = tmp_path / "inbox", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for part in (trips.limit(1500), trips, trips.limit(50)):  # later deliveries repeat earlier records
        _deliver(part, inbox, 2)
        RC.streaming_trip_deduplication(trip_stream(spark, {"all": str(inbox)}, 1), table, checkpoint)
    got = RC.read_distinct_trips(spark, table)
    assert got.columns == list(TRIP_COLUMNS)
    assert_rows_match([tuple(r) for r in got.collect()], list({tuple(r) for r in trips.collect()}))


def test_a_batch_cut_short_is_written_again(spark, tmp_path, tiny_dir):
    trips = load_trips(spark, tiny_dir).limit(200)
    inbox, table, checkpoint = tmp_path / "inbox", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _deliver(trips, inbox, 1)
    left = trips.withColumn("pickup_date", F.col("tpep_pickup_datetime").cast("date"))
    left.write.partitionBy("pickup_date").parquet(f"{table}/data/batch_id=0")  # never recorded as finished
    RC.streaming_trip_deduplication(trip_stream(spark, {"all": str(inbox)}), table, checkpoint)
    assert RC.read_distinct_trips(spark, table).count() == trips.distinct().count()


def _good(line):
    fields = line.split(",")
    if len(fields) != 11 or not fields[1] or not fields[3]:
        return None
    try:
        whole = [int(fields[i]) for i in (0, 9, 10)]
        money = [float(fields[i]) if fields[i] else None for i in (2, 4, 5, 7, 8)]
    except ValueError:
        return None
    return (whole[0], fields[1], money[0], fields[3], money[1], money[2], fields[6] or None, money[3], money[4], *whole[1:])


def _check(spark, tmp_path, log, files):
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for i in range(2):  # half of each table first, then the rest after a restart
        for df, name in ((log, "log"), (files, "files")):
            half = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == i
            _deliver(df.where(half), tmp_path / name, 2)
        streams = (
            transaction_stream(spark, str(tmp_path / "log"), 1),
            stream_parquet(spark, str(tmp_path / "files"), RC.EXPORT_FILE_SCHEMA, 1),
        )
        RC.log_reconciliation_stream(*streams, table, checkpoint)
    in_log = Counter(tuple(r) for r in log.collect())
    in_files, bad = Counter(), 0
    for r in files.collect():
        for line in r.file_text.removeprefix("﻿").split("\n"):
            line = line.removesuffix("\r")
            if line.strip() and line != CSV_HEADER:
                found = _good(line)
                in_files[found] += 1
    bad = in_files.pop(None, 0)
    want = [(*k, in_log[k], in_files[k]) for k in {*in_log, *in_files} if in_log[k] != in_files[k]]
    got = RC.read_differences(spark, table)
    assert got.columns == [*TRANSACTION_COLUMNS, "log_rows", "file_lines"]
    assert_rows_match([tuple(r) for r in got.collect()], want)
    assert RC.read_malformed_lines(spark, table).count() == bad
    return RC.read_malformed_lines(spark, table)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_differences_between_log_and_files(spark, tmp_path, folder):
    base = os.path.join(data_root(), folder)
    _check(spark, tmp_path, load_transactions(spark, base), spark.read.parquet(f"{base}/transaction_export_files.parquet"))


def test_line_ends_and_malformed_lines(spark, tmp_path):
    log = [(1, "PAYMENT", 2.5, "C1", 1.0, 0.0, None, None, None, 0, 0)] * 2 + [(2, "DEBIT", 1.0, "C2", 1.0, 0.0, "C3", 0.0, 1.0, 0, 0)]
    same, other = "1,PAYMENT,2.5,C1,1,0.0,,,,0,0", "2,DEBIT,1.01,C2,1.0,0.0,C3,0.0,1.0,0,0"
    files = [
        (1, "a.csv", f"﻿{CSV_HEADER}\r\n{same}\r\n\r\n{same},\r\n"),
        (2, "b.csv", f"{CSV_HEADER}\n{same}\n{other}\n{CSV_HEADER}\n2,DEBIT,n/a,C2,,,,,,0,0"),
        (3, "c.csv", ""),
    ]
    bad = _check(
        spark, tmp_path, spark.createDataFrame(log, TRANSACTION_SCHEMA), spark.createDataFrame(files, RC.EXPORT_FILE_SCHEMA)
    )
    places = {(r.file_name, r.line_number, r.reason) for r in bad.collect()}
    assert places == {("a.csv", 4, "wrong_field_count"), ("b.csv", 5, "bad_number")}
