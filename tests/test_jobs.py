"""Writing jobs: round trips, CSV parsing against a plain-Python parser, incremental loads."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from faresight.plans import fraud, jobs, trips
from faresight.schemas import CSV_HEADER, CSV_LINE_SCHEMA, MONEY_COLUMNS, TRANSACTION_COLUMNS
from faresight.sources.sinks import csv_to_parquet
from faresight.sources.transactions import load_csv_lines, load_transactions
from faresight.sources.trips import load_trips, trip_month_paths
from tests.conftest import assert_rows_match, data_root

INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_line(text: str):
    """Reference parser: None for skipped lines, 'bad' for quarantine, else the typed fields."""
    if text.endswith("\r"):
        text = text[:-1]
    if text == CSV_HEADER or text.strip() == "":
        return None
    parts = text.split(",")
    if len(parts) != 11:
        return "bad"
    f = dict(zip(TRANSACTION_COLUMNS, parts))
    for c in ("step", "isFraud", "isFlaggedFraud"):
        if not INT_RE.fullmatch(f[c]) or not -(2**31) <= int(f[c]) < 2**31:
            return "bad"
    if f["type"] == "" or f["nameOrig"] == "":
        return "bad"
    for c in MONEY_COLUMNS:
        if f[c] != "" and not NUM_RE.fullmatch(f[c]):
            return "bad"
    out = []
    for c in TRANSACTION_COLUMNS:
        v = f[c]
        if v == "":
            out.append(None)
        elif c in ("step", "isFraud", "isFlaggedFraud"):
            out.append(int(v))
        elif c in MONEY_COLUMNS:
            out.append(float(v))
        else:
            out.append(v)
    return tuple(out)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_csv_ingest_matches_plain_parser(spark, tmp_path, odd):
    lines = load_csv_lines(spark, odd)
    result = jobs.transaction_csv_ingest(lines, str(tmp_path / "parsed"))
    want_good, want_bad, skipped = [], 0, 0
    for r in lines.collect():
        p = parse_line(r.line_text)
        if p is None:
            skipped += 1
        elif p == "bad":
            want_bad += 1
        else:
            want_good.append(p + (r.source_file, r.line_number))
    got = [tuple(r) for r in result.good().collect()]
    assert_rows_match(got, want_good)
    counts = result.counts().first()
    assert (counts.good_lines, counts.skipped_lines, counts.quarantined_lines) == (len(want_good), skipped, want_bad)
    assert want_bad > 0 and result.quarantine().where(F.col("reason").isNull()).count() == 0


def test_csv_parser_edge_lines(spark, tmp_path):
    # made-up export lines, deliberately broken in the ways the exporter breaks them
    texts = [
        CSV_HEADER,
        CSV_HEADER + "\r",
        "",
        "   ",
        "1,PAYMENT,9.5,C1,10.0,0.5,M2,0.0,0.0,0,0\r",
        "1,PAYMENT,9.5,C1,10.0,0.5,,,,0,0",
        "1,PAYMENT,n/a,C1,10.0,0.5,M2,0.0,0.0,0,0",
        "1,PAYMENT,9.5,C1,10.0,0.5,M2,0.0,0.0,0",
        "1,PAYMENT,9.5,C1,10.0,0.5,M2,0.0,0.0,0,0,7",
        "x,PAYMENT,9.5,C1,10.0,0.5,M2,0.0,0.0,0,0",
        "1,,9.5,C1,10.0,0.5,M2,0.0,0.0,0,0",
        "2,TRANSFER,1e-05, C 7 ,1.5E3,0.0,C9,0.0,0.0,1,1",
    ]
    rows = [(i, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, CSV_LINE_SCHEMA)
    result = jobs.transaction_csv_ingest(lines, str(tmp_path / "edge"))
    good = sorted((tuple(r) for r in result.good().collect()), key=lambda r: r[-1])
    assert good == (
        [
            (1, "PAYMENT", 9.5, "C1", 10.0, 0.5, "M2", 0.0, 0.0, 0, 0, "f.csv", 5),
            (1, "PAYMENT", 9.5, "C1", 10.0, 0.5, None, None, None, 0, 0, "f.csv", 6),
            (2, "TRANSFER", 1e-05, " C 7 ", 1500.0, 0.0, "C9", 0.0, 0.0, 1, 1, "f.csv", 12),
        ]
    )
    reasons = {r.line_number: r.reason for r in result.quarantine().collect()}
    assert reasons == {
        7: "bad_number",
        8: "wrong_field_count",
        9: "wrong_field_count",
        10: "bad_integer",
        11: "empty_required_field",
    }
    assert result.counts().first().skipped_lines == 4


def test_trip_cleaning_job_round_trip(spark, tmp_path, odd):
    out = str(tmp_path / "cleaned")
    first = jobs.trip_cleaning_job(spark, trip_month_paths(odd), out)
    second = jobs.trip_cleaning_job(spark, trip_month_paths(odd), out)
    assert first.rows_after == second.rows_after == second.table.count()
    assert second.rows_before == load_trips(spark, odd).count()
    expected = trips.clean_trips(load_trips(spark, odd))
    assert second.table.exceptAll(expected).count() == 0 and expected.exceptAll(second.table).count() == 0
    # The job keeps every row of its own output.
    again = trips.clean_trips(second.table.select(*[c for c in second.table.columns if c not in (
        "trip_duration_min", "fare_per_mile", "pickup_hour", "pickup_month", "pickup_year")]))
    assert again.count() == second.rows_after


def test_csv_to_parquet_and_cleaning_job(spark, tmp_path, odd):
    tx = load_transactions(spark, odd)
    csv_dir = str(tmp_path / "csv")
    tx.write.option("header", True).csv(csv_dir)
    dst = str(tmp_path / "clean")
    csv_to_parquet(spark, csv_dir, dst)
    csv_to_parquet(spark, csv_dir, dst)
    got = spark.read.parquet(dst)
    want = fraud.clean_transactions(tx)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    job = jobs.transaction_cleaning_job(tx, str(tmp_path / "job"))
    assert job.exceptAll(want).count() == 0 and job.count() == tx.count()


def test_trip_month_incremental_load_resumes(spark, tmp_path, odd):
    from faresight.sources.trips import read_trip_month

    paths = trip_month_paths(odd)
    table = str(tmp_path / "table")
    months = list(paths)
    jobs.trip_month_incremental_load(spark, {m: paths[m] for m in months[:2]}, table)
    before = jobs.committed_months(spark, table)
    # A stop midway through a month: data written, no commit. It must stay invisible.
    stray = os.path.join(table, "data", f"source_month={months[2]}", "attempt=unfinished")
    trips.clean_trips(load_trips(spark, odd)).limit(5).write.parquet(stray)
    assert jobs.read_trip_table(spark, table).where(F.col("source_month") == months[2]).count() == 0
    final = jobs.trip_month_incremental_load(spark, paths, table)
    after = jobs.committed_months(spark, table)
    assert all(after[m] == before[m] for m in months[:2])
    reloaded = jobs.trip_month_incremental_load(spark, paths, table, reload=(months[0],))
    assert jobs.committed_months(spark, table)[months[0]] != after[months[0]]
    for got in (final, reloaded):
        want = None
        for m, p in paths.items():
            part = trips.clean_trips(read_trip_month(spark, p)).withColumn("source_month", F.lit(m))
            want = part if want is None else want.unionByName(part)
        got = got.select(*want.columns)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_transaction_log_incremental_ingest_exactly_once(spark, tmp_path, odd):
    lines = load_csv_lines(spark, odd)
    files = [r.source_file for r in lines.select("source_file").distinct().collect()]
    split = lines.withColumn("source_file", F.concat(F.col("source_file"), F.lit("-"), (F.col("line_number") % 3).cast("string")))
    table = str(tmp_path / "ingest")
    part1 = split.where(F.col("source_file").endswith("-0"))
    jobs.transaction_log_incremental_ingest(part1, table)
    # A run that stopped after writing but before committing leaves an uncommitted attempt.
    jobs.transaction_csv_ingest(split, os.path.join(table, "data", "attempt=stopped"))
    result = jobs.transaction_log_incremental_ingest(split, table)
    result = jobs.transaction_log_incremental_ingest(split, table)
    got = result.good()
    want = jobs.transaction_csv_ingest(split, str(tmp_path / "once")).good()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(files) >= 1


def test_trip_cleaning_job_partitioned_output(spark, tmp_path, odd):
    out = str(tmp_path / "by_month")
    report = jobs.trip_cleaning_job(spark, trip_month_paths(odd), out, partition_by=["pickup_year", "pickup_month"])
    expected = trips.clean_trips(load_trips(spark, odd))
    got = report.table.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    one_month = spark.read.parquet(out).where((F.col("pickup_year") == 2016) & (F.col("pickup_month") == 2))
    assert one_month.count() == expected.where((F.col("pickup_year") == 2016) & (F.col("pickup_month") == 2)).count()
