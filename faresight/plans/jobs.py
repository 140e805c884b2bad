"""Batch jobs that write tables: cleaning, enrichment, CSV ingest and incremental loads.

Writes replace earlier output. Incremental loads keep a commit log beside their data: each unit
of work (a month, a source file) is written into a fresh attempt folder and becomes visible
only when a commit record names that attempt. A load that stops midway therefore leaves
nothing visible, and a rerun writes a new attempt instead of appending to a half-written one.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.plans import fraud as fraud_plans
from faresight.plans import trips as trip_plans
from faresight.schemas import TRANSACTION_COLUMNS
from faresight.sources import csv_lines as L
from faresight.sources.sinks import write_parquet
from faresight.sources.storage import work_dir
from faresight.sources.transactions import load_csv_lines, load_transactions
from faresight.sources.trips import read_trip_month, read_trips, trip_month_paths

log = logging.getLogger(__name__)


@dataclass
class CleaningReport:
    """Rows before and after a cleaning job, and the written table."""

    rows_before: int
    rows_after: int
    table: DataFrame

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


# ------------------------------------------------------------------ trip cleaning


def trip_cleaning_job(
    spark: SparkSession,
    month_paths: Mapping[str, str],
    output_path: str,
    partition_by: list[str] | None = None,
) -> CleaningReport:
    """Read each monthly file with its own schema, reconcile, clean and write the cleaned table.

    Both counts come from Parquet footers (the input and the written output), so reporting them
    costs no extra pass over the data. With ``partition_by`` (for example
    ``["pickup_year", "pickup_month"]``) the table is written in partition folders, so later
    reads of a period touch only its files; the partition columns then come last on reading.
    """
    trips = read_trips(spark, month_paths)
    write_parquet(trip_plans.clean_trips(trips), output_path, partition_by=partition_by)
    table = spark.read.parquet(output_path)
    report = CleaningReport(trips.count(), table.count(), table)
    log.info("trip cleaning kept %d of %d rows", report.rows_after, report.rows_before)
    return report


def run_trip_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the four monthly files under ``base_dir`` into a new table under the checkpoint folder."""
    out = os.path.join(work_dir(spark, "trip_cleaning"), "cleaned_trips")
    return trip_cleaning_job(spark, trip_month_paths(base_dir), out).table


def trip_rejects_job(trips: DataFrame, output_path: str) -> DataFrame:
    """Write the trips that cleaning removes with their reasons, log trips per reason, return the table."""
    write_parquet(trip_plans.rejected_trips(trips), output_path)
    table = trips.sparkSession.read.parquet(output_path)
    for row in table.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect():
        log.info("removed trips that break the rule on %s: %d", row["reason"], row["count"])
    return table


def run_trip_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside the rejected trips under ``base_dir`` in a new table under the checkpoint folder."""
    out = os.path.join(work_dir(spark, "trip_rejects"), "rejected_trips")
    return trip_rejects_job(read_trips(spark, trip_month_paths(base_dir)), out)


# ------------------------------------------------------------------ transaction jobs


def transaction_cleaning_job(tx: DataFrame, output_path: str) -> DataFrame:
    """Write the cleaned log (boolean labels, money rounded to cents) and return it."""
    write_parquet(fraud_plans.clean_transactions(tx), output_path)
    return tx.sparkSession.read.parquet(output_path)


def run_transaction_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the transaction log under ``base_dir`` into a new table under the checkpoint folder."""
    out = os.path.join(work_dir(spark, "transaction_cleaning"), "cleaned_transactions")
    return transaction_cleaning_job(load_transactions(spark, base_dir), out)


def transaction_enrichment_job(tx: DataFrame, output_path: str) -> DataFrame:
    """Write the log with depletion ratios and running sender amounts, and return it."""
    write_parquet(fraud_plans.enrich_transactions(tx), output_path)
    return tx.sparkSession.read.parquet(output_path)


def run_transaction_enrichment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich the transaction log under ``base_dir`` into a new table under the checkpoint folder."""
    out = os.path.join(work_dir(spark, "transaction_enrichment"), "enriched_transactions")
    return transaction_enrichment_job(load_transactions(spark, base_dir), out)


def transaction_history_job(tx: DataFrame, output_path: str) -> DataFrame:
    """Write the log with what each sender and recipient did before, and return it."""
    write_parquet(fraud_plans.transaction_history_features(tx), output_path)
    return tx.sparkSession.read.parquet(output_path)


def run_transaction_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe the transactions under ``base_dir`` in a new table under the checkpoint folder."""
    out = os.path.join(work_dir(spark, "transaction_history"), "history_features")
    return transaction_history_job(load_transactions(spark, base_dir), out)


# ------------------------------------------------------------------ CSV ingest


@dataclass
class IngestResult:
    """Where a CSV ingest wrote its lines, and readers of its parts.

    The job writes one Parquet table partitioned by ``line_kind`` (good, quarantine, header,
    blank) in a single pass; each part is a folder of its own.
    """

    path: str
    spark: SparkSession
    schema: StructType | None = None

    def _all(self) -> DataFrame:
        # The declared schema lets an ingest without lines, or without lines of a kind, read as empty.
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _part(self, kind: str) -> DataFrame:
        return self._all().where(F.col("line_kind") == kind)

    def good(self) -> DataFrame:
        return self._part(L.GOOD).select(*TRANSACTION_COLUMNS, "source_file", "line_number")

    def quarantine(self) -> DataFrame:
        return self._part(L.QUARANTINE).select("source_file", "line_number", "line_text", "reason")

    def counts(self) -> DataFrame:
        """Good, skipped and quarantined lines, read from the written parts."""
        return L.line_counts(self._all())


def _ingest_rows(classified: DataFrame) -> DataFrame:
    """Rows to write for each classified line: typed fields for good lines, text otherwise."""
    kind = F.col("line_kind")
    cols = [F.when(kind == L.GOOD, F.col(c)).alias(c) for c in TRANSACTION_COLUMNS]
    return classified.select(
        *cols,
        "source_file",
        "line_number",
        F.when(kind == L.QUARANTINE, F.col("line_text")).alias("line_text"),
        "reason",
        "line_kind",
    )


def transaction_csv_ingest(lines: DataFrame, output_path: str, clean: bool = False) -> IngestResult:
    """Parse CSV lines with the declared schema and write good rows and quarantined lines.

    With ``clean`` the good rows are written cleaned: boolean labels, money rounded to cents.
    """
    classified = L.classify_lines(lines)
    if clean:
        classified = fraud_plans.round_money(fraud_plans.flags_to_boolean(classified))
    rows = _ingest_rows(classified)
    write_parquet(rows, output_path, partition_by=["line_kind"])
    result = IngestResult(output_path, lines.sparkSession, rows.schema)
    log.info("CSV ingest: %s", result.counts().first().asDict())
    return result


def transaction_csv_to_clean_parquet(lines: DataFrame, ingest_path: str, output_path: str) -> DataFrame:
    """Parse and clean CSV lines, and write the good ones as a table of the 11 columns alone.

    The rejected lines stay with the ingest under ``ingest_path``. Returns the written table.
    """
    cleaned = transaction_csv_ingest(lines, ingest_path, clean=True).good().select(*TRANSACTION_COLUMNS)
    write_parquet(cleaned, output_path)
    return lines.sparkSession.read.schema(cleaned.schema).parquet(output_path)


def run_transaction_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the CSV lines under ``base_dir``; returns the typed good rows."""
    out = os.path.join(work_dir(spark, "transaction_csv_ingest"), "parsed")
    return transaction_csv_ingest(load_csv_lines(spark, base_dir), out).good()


def run_transaction_csv_to_clean_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse and clean the CSV lines under ``base_dir``; returns the cleaned rows."""
    out = work_dir(spark, "transaction_csv_to_clean_parquet")
    lines = load_csv_lines(spark, base_dir)
    return transaction_csv_to_clean_parquet(lines, os.path.join(out, "parsed"), os.path.join(out, "clean"))


def transaction_log_merge_job(tx: DataFrame, lines: DataFrame, ingest_path: str, output_path: str) -> DataFrame:
    """Merge exported CSV lines into the log, cleaned, with every distinct record once.

    Malformed lines stay under ``ingest_path`` with their reasons. Cleaning twice changes nothing,
    so neither does merging the same lines again.
    """
    exported = transaction_csv_ingest(lines, ingest_path, clean=True).good().select(*TRANSACTION_COLUMNS)
    merged = fraud_plans.clean_transactions(tx).unionByName(exported).distinct()
    write_parquet(merged, output_path)
    return tx.sparkSession.read.parquet(output_path)


def run_transaction_log_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the CSV lines and the log under ``base_dir`` into a new table under the checkpoint folder."""
    out = work_dir(spark, "transaction_log_merge")
    tx, lines = load_transactions(spark, base_dir), load_csv_lines(spark, base_dir)
    return transaction_log_merge_job(tx, lines, os.path.join(out, "parsed"), os.path.join(out, "merged"))


# ------------------------------------------------------------------ commit log


def _new_attempt() -> str:
    """A fresh attempt id; the letter prefix keeps partition discovery reading it as text."""
    return f"run{uuid.uuid4().hex}"


def _commits_path(table_dir: str) -> str:
    return os.path.join(table_dir, "_commits")


def _data_path(table_dir: str) -> str:
    return os.path.join(table_dir, "data")


def _read_commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit log of a table, or None before the first commit."""
    try:
        return spark.read.parquet(_commits_path(table_dir))
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _append_commits(units: DataFrame, table_dir: str, attempt: str) -> None:
    """Record that ``attempt`` holds the data of each unit in ``units`` (column ``unit``)."""
    (
        units.select(
            F.col("unit").cast("string"),
            F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("committed_at"),
        )
        .write.mode("append")
        .parquet(_commits_path(table_dir))
    )


# ------------------------------------------------------------------ incremental trip months


def committed_months(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The live attempt of each committed month: the latest commit wins."""
    commits = _read_commits(spark, table_dir)
    if commits is None:
        return {}
    latest = commits.groupBy("unit").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    return {r["unit"]: r["attempt"] for r in latest.collect()}


def load_trip_month(spark: SparkSession, month: str, path: str, table_dir: str) -> str:
    """Clean one monthly file into a new attempt folder and commit it; returns the attempt."""
    attempt = _new_attempt()
    cleaned = trip_plans.clean_trips(read_trip_month(spark, path))
    # The month and the attempt are folder names, read back as partition columns.
    target = os.path.join(_data_path(table_dir), f"source_month={month}", f"attempt={attempt}")
    write_parquet(cleaned, target)
    _append_commits(spark.createDataFrame([(month,)], "unit string"), table_dir, attempt)
    return attempt


def read_trip_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed months of an incrementally loaded trip table, with ``source_month``."""
    live = committed_months(spark, table_dir)
    data = _data_path(table_dir)
    if not live:
        empty = trip_plans.clean_trips(read_trips(spark, {}))
        return empty.withColumn("source_month", F.lit(None).cast("string"))
    paths = [os.path.join(data, f"source_month={m}", f"attempt={a}") for m, a in sorted(live.items())]
    df = spark.read.option("basePath", data).parquet(*paths)
    return df.drop("attempt")


def trip_month_incremental_load(
    spark: SparkSession,
    month_paths: Mapping[str, str],
    table_dir: str,
    reload: tuple[str, ...] = (),
) -> DataFrame:
    """Load each month not yet committed (and each month in ``reload``) into the table.

    A month is one unit: its rows are replaced together by committing a new attempt, so a rerun
    never adds a second copy, and a stop midway leaves the month's earlier state visible.
    Committed months are skipped, so a restart resumes where the last run stopped.
    """
    done = committed_months(spark, table_dir)
    for month, path in month_paths.items():
        if month in done and month not in reload:
            continue
        attempt = load_trip_month(spark, month, path, table_dir)
        log.info("committed trip month %s as attempt %s", month, attempt)
    return read_trip_table(spark, table_dir)


def run_trip_month_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the four months under ``base_dir`` into a new incrementally loaded table."""
    table_dir = work_dir(spark, "trip_month_incremental_load")
    return trip_month_incremental_load(spark, trip_month_paths(base_dir), table_dir)


# ------------------------------------------------------------------ incremental CSV files


def _committed_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The live attempt of each committed source file: its first commit."""
    commits = _read_commits(spark, table_dir)
    if commits is None:
        return None
    return commits.groupBy(F.col("unit").alias("source_file")).agg(
        F.min_by("attempt", "committed_at").alias("attempt")
    )


def transaction_log_incremental_ingest(lines: DataFrame, table_dir: str) -> IngestResult:
    """Ingest every source file not yet committed, each file exactly once.

    The set of pending files is fixed first (written to the run's folder), then their lines
    are parsed and written under a new attempt in one distributed job, and finally the files
    are committed. The list of files never passes through the driver.
    """
    spark = lines.sparkSession
    attempt = _new_attempt()
    done = _committed_files(spark, table_dir)
    files = lines.select(F.col("source_file")).distinct()
    pending = files if done is None else files.join(done, "source_file", "left_anti")
    pending_path = os.path.join(table_dir, "_runs", attempt, "pending")
    write_parquet(pending, pending_path)
    pending = spark.read.parquet(pending_path)

    todo = lines.join(pending, "source_file", "left_semi")
    classified = L.classify_lines(todo)
    target = os.path.join(_data_path(table_dir), f"attempt={attempt}")
    write_parquet(_ingest_rows(classified), target, partition_by=["line_kind"])
    _append_commits(pending.select(F.col("source_file").alias("unit")), table_dir, attempt)
    return read_ingested_table(spark, table_dir)


def read_ingested_table(spark: SparkSession, table_dir: str) -> IngestResult:
    """A view of the committed files of an incrementally ingested table."""
    return CommittedIngest(table_dir, spark)


class CommittedIngest(IngestResult):
    """Ingest parts restricted to the live attempt of each committed file."""

    def _all(self) -> DataFrame:
        live = _committed_files(self.spark, self.path)
        return self.spark.read.parquet(_data_path(self.path)).join(live, ["source_file", "attempt"], "left_semi")


def run_transaction_log_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the CSV files under ``base_dir`` file by file; returns the committed good rows."""
    table_dir = work_dir(spark, "transaction_log_incremental_ingest")
    return transaction_log_incremental_ingest(load_csv_lines(spark, base_dir), table_dir).good()
