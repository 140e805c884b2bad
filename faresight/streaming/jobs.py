"""Streaming jobs: ingest, live alerts, running aggregates and trip cleaning.

Each job is a function of an input stream and the folders for its output and checkpoint; it
processes what is available and returns once done (the available-now trigger), so the same
code serves a scheduled incremental run and a test. Restarting a job with the same checkpoint
resumes from its last committed batch: the sink never sees a row twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faresight.functions import rules as R
from faresight.functions.numeric import EXACT, ratio_pct
from faresight.plans import trips as trip_plans
from faresight.schemas import TRANSACTION_COLUMNS
from faresight.sources import csv_lines as L
from faresight.sources.storage import work_dir
from faresight.sources.transactions import csv_lines_path, transactions_path
from faresight.sources.trips import trip_month_paths
from faresight.streaming import sinks as S
from faresight.streaming.sources import csv_line_stream, single_file_glob, transaction_stream, trip_stream


def _paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


# ------------------------------------------------------------------ row-level appends


def streaming_transaction_ingest(lines: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Parse CSV lines as they arrive; good rows and quarantined lines land in one table.

    The table is partitioned by ``line_kind``; read it with ``read_ingest_output``.
    """
    classified = L.classify_lines(lines)
    kind = F.col("line_kind")
    rows = classified.select(
        *[F.col(c) for c in TRANSACTION_COLUMNS],
        "source_file",
        "line_number",
        F.when(kind == L.QUARANTINE, F.col("line_text")).alias("line_text"),
        "reason",
        "line_kind",
    )
    S.run_until_done(S.append_files(rows, output_path, checkpoint_path, partition_by=["line_kind"]))


def read_ingest_output(spark: SparkSession, output_path: str, kind: str = L.GOOD) -> DataFrame:
    """Committed rows of one kind from a streaming ingest table."""
    df = spark.read.parquet(output_path).where(F.col("line_kind") == kind)
    if kind == L.GOOD:
        return df.select(*TRANSACTION_COLUMNS, "source_file", "line_number")
    return df.select("source_file", "line_number", "line_text", "reason")


def streaming_large_transfer_alerts(tx: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Emit an alert row for every TRANSFER above 200,000 as it arrives."""
    alerts = tx.where(R.large_transfer()).select("step", "nameOrig", "nameDest", "amount", "isFraud")
    S.run_until_done(S.append_files(alerts, output_path, checkpoint_path))


def streaming_trip_cleaning(trips: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Clean trip records as they arrive and append them to the cleaned trip table."""
    S.run_until_done(S.append_files(trip_plans.clean_trips(trips), output_path, checkpoint_path))


# ------------------------------------------------------------------ running aggregates


def streaming_fraud_rate_by_type(tx: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Keep fraud counts and rates per type current; one small row per type in the state."""
    agg = tx.groupBy("type").agg(
        F.count(F.lit(1)).alias("total_transactions"), F.count_if(R.is_fraud()).alias("fraud_count")
    )
    S.run_until_done(S.snapshot_files(agg, output_path, checkpoint_path))


def read_fraud_rate_by_type(spark: SparkSession, output_path: str) -> DataFrame:
    snap = S.read_latest_snapshot(spark, output_path)
    return snap.select(
        "type",
        "total_transactions",
        "fraud_count",
        ratio_pct(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
    )


def streaming_account_exposure(tx: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Track each sender's transactions, money sent and last step as the log streams in.

    Update mode writes only the senders a batch changed, so the work per batch follows the
    batch, not the number of accounts held in the state store.
    """
    agg = tx.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.col("amount").cast(EXACT)).alias("_sent"),
        F.max("step").alias("last_step"),
    )
    S.run_until_done(S.changelog_files(agg, output_path, checkpoint_path))


def read_account_exposure(spark: SparkSession, output_path: str) -> DataFrame:
    latest = S.read_changelog(spark, output_path, ["nameOrig"])
    return latest.select("nameOrig", "tx_count", F.col("_sent").cast("double").alias("total_sent"), "last_step")


def streaming_trip_counts_by_hour_window(trips: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Count trips and revenue per one-hour pickup window; late records still count.

    No watermark is set, because no record may be dropped; the state holds one row per clock
    hour that has trips, which stays small whatever the volume.
    """
    agg = (
        trips.where(F.col(R.PICKUP).isNotNull())
        .groupBy(F.window(R.PICKUP, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(F.col("total_amount").cast(EXACT)).alias("_rev"))
        .select(F.col("w.start").alias("window_start"), "trip_count", "_rev")
    )
    S.run_until_done(S.snapshot_files(agg, output_path, checkpoint_path))


def read_trip_counts_by_hour_window(spark: SparkSession, output_path: str) -> DataFrame:
    snap = S.read_latest_snapshot(spark, output_path)
    return snap.select("window_start", "trip_count", F.round("_rev", 2).cast("double").alias("revenue"))


def streaming_trip_quality_monitor(trips: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Per pickup date, keep trip counts and counts of each quality rule current."""
    rules = [r for r in R.trip_quality_rules() if r[0] != "stationary_paid"]
    agg = trips.groupBy(F.col(R.PICKUP).cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(p).alias(n) for n, p in rules]
    )
    S.run_until_done(S.snapshot_files(agg, output_path, checkpoint_path))


def read_trip_quality_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    snap = S.read_latest_snapshot(spark, output_path)
    return snap.where(F.col("pickup_date").isNotNull()).select(
        "pickup_date",
        "trips",
        F.col("zero_distance_paid"),
        F.col("zero_fare"),
        F.col("zero_passengers"),
        F.col("short_duration"),
        F.col("no_surcharge"),
    )


# ------------------------------------------------------------------ mule alerts (custom state)

MULE_STATE_SCHEMA = "first_step int, second_step int, fraud_count long, total string"
MULE_OUTPUT_SCHEMA = (
    "nameDest string, alert_step int, fraud_count long, total_received string, first_alert boolean"
)


def mule_state_function():
    """The per-recipient state function of the mule alerts.

    It is built as a closure so that Spark ships it to the Python workers by value: the workers
    need numpy and pandas, not this package.
    """

    def exact_total(amounts: np.ndarray) -> Decimal:
        """Exact sum of doubles at 10 decimal places, vectorised.

        Each value is split into its whole part and its fraction in units of 1e-10; both are
        exact integers (the fraction is below 1e10 units), so the sums are exact int64 arithmetic.
        """
        a = amounts[~np.isnan(amounts)]
        whole = np.floor(a)
        frac_units = np.rint((a - whole) * 1e10).astype(np.int64)
        return Decimal(int(whole.astype(np.int64).sum())) + Decimal(int(frac_units.sum())).scaleb(-10)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Fold a batch of one recipient's fraud rows into its state.

        The state keeps the two smallest steps seen, the fraud count and the exact total, so it
        is constant-size per account whatever the arrival order. Once the account has two fraud
        rows, its current alert is emitted; later rows only refine it. ``first_alert`` marks the
        batch in which the account first reached two fraud rows.
        """
        if state.exists:
            first, second, count, total = state.get
            total = Decimal(total)
        else:
            first, second, count, total = None, None, 0, Decimal(0)
        already_alerted = count >= 2
        for pdf in batches:
            count += len(pdf)
            total += exact_total(pdf["amount"].to_numpy(dtype="float64", na_value=np.nan))
            steps = pdf["step"].dropna().to_numpy(dtype="int64")
            smallest = np.sort(np.partition(steps, 1)[:2]) if len(steps) > 2 else np.sort(steps)
            pool = sorted([s for s in (first, second) if s is not None] + [int(x) for x in smallest])[:2]
            first = pool[0] if pool else None
            second = pool[1] if len(pool) > 1 else None
        state.update((first, second, count, str(total)))
        if count >= 2:
            yield pd.DataFrame(
                {
                    "nameDest": [key[0]],
                    "alert_step": [second],
                    "fraud_count": [count],
                    "total_received": [str(total)],
                    "first_alert": [not already_alerted],
                }
            )

    return update


def streaming_mule_alerts(tx: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Alert on a recipient account once it has received two fraudulent transactions."""
    fraud = tx.where(R.is_fraud() & F.col("nameDest").isNotNull()).select("nameDest", "step", "amount")
    alerts = fraud.groupBy("nameDest").applyInPandasWithState(
        mule_state_function(), MULE_OUTPUT_SCHEMA, MULE_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    S.run_until_done(S.changelog_files(alerts, output_path, checkpoint_path))


def read_mule_alert_events(spark: SparkSession, output_path: str) -> DataFrame:
    """The alerts as raised: one row per account, from the batch that first alerted it."""
    finished = spark.read.parquet(os.path.join(output_path, "_epochs")).agg(F.max(S.EPOCH)).first()[0]
    events = spark.read.parquet(output_path).where(F.col("first_alert") & (F.col(S.EPOCH) <= finished))
    return events.select("nameDest", F.col(S.EPOCH).alias("raised_in_batch"), F.col("alert_step").cast("int"))


def read_mule_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The current alert of every account with at least two fraud rows."""
    latest = S.read_changelog(spark, output_path, ["nameDest"])
    return latest.select(
        "nameDest",
        F.col("alert_step").cast("int"),
        "fraud_count",
        F.col("total_received").cast(EXACT).cast("double").alias("total_received"),
    )


# ------------------------------------------------------------------ runners over a folder


def run_streaming_transaction_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the transaction ingest stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_transaction_ingest"))
    streaming_transaction_ingest(csv_line_stream(spark, single_file_glob(csv_lines_path(base_dir))), out, chk)
    return read_ingest_output(spark, out)


def run_streaming_large_transfer_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the large transfer alerts stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_large_transfer_alerts"))
    streaming_large_transfer_alerts(transaction_stream(spark, single_file_glob(transactions_path(base_dir))), out, chk)
    return spark.read.parquet(out)


def run_streaming_fraud_rate_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the fraud rate by type stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_fraud_rate_by_type"))
    streaming_fraud_rate_by_type(transaction_stream(spark, single_file_glob(transactions_path(base_dir))), out, chk)
    return read_fraud_rate_by_type(spark, out)


def run_streaming_account_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the account exposure stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_account_exposure"))
    streaming_account_exposure(transaction_stream(spark, single_file_glob(transactions_path(base_dir))), out, chk)
    return read_account_exposure(spark, out)


def run_streaming_mule_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the mule alerts stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_mule_alerts"))
    streaming_mule_alerts(transaction_stream(spark, single_file_glob(transactions_path(base_dir))), out, chk)
    return read_mule_alerts(spark, out)


def run_streaming_trip_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the trip cleaning stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_trip_cleaning"))
    streaming_trip_cleaning(trip_stream(spark, trip_month_paths(base_dir)), out, chk)
    return spark.read.parquet(out)


def run_streaming_trip_counts_by_hour_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the trip counts by hour window stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_trip_counts_by_hour_window"))
    streaming_trip_counts_by_hour_window(trip_stream(spark, trip_month_paths(base_dir)), out, chk)
    return read_trip_counts_by_hour_window(spark, out)


def run_streaming_trip_quality_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the trip quality monitor stream over the tables under ``base_dir`` to completion; returns its result."""
    out, chk = _paths(work_dir(spark, "streaming_trip_quality_monitor"))
    streaming_trip_quality_monitor(trip_stream(spark, trip_month_paths(base_dir)), out, chk)
    return read_trip_quality_monitor(spark, out)
