"""Streams that compare records with all that came before, however long ago.

Such comparisons need every earlier record. Keeping these in the state of a streaming aggregation would
let its memory grow with the stream, and a watermark would forget records that arrive late. Both jobs
here keep them in the table that they write, so a batch needs memory for its own records only.

Each micro-batch writes into a folder named by its number, and is recorded as finished after that. A batch
that was cut short is written again as a whole when the job restarts, and nobody has read it before.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from faresight.functions import rules as R
from faresight.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from faresight.sources import csv_lines as L
from faresight.sources.storage import work_dir
from faresight.sources.transactions import transactions_path
from faresight.sources.trips import trip_month_paths
from faresight.streaming.sinks import EPOCH, run_until_done
from faresight.streaming.sources import single_file_glob, stream_parquet, transaction_stream, trip_stream

EXPORT_FILE_SCHEMA = "file_id bigint, file_name string, file_text string"


def _finished(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of all finished batches, or of those before the batch ``before``."""
    done = [r[0] for r in spark.read.schema(f"{EPOCH} long").parquet(f"{table}/finished").distinct().collect()]
    paths = [f"{table}/data/{EPOCH}={n}" for n in sorted(done) if before is None or n < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).drop(EPOCH)


def _start(stream: DataFrame, table: str, checkpoint: str, rows: Callable[[DataFrame, int], DataFrame], by: str | None) -> None:
    """Write ``rows(batch, number)`` of every micro-batch that is available now."""

    def write(batch: DataFrame, number: int) -> None:
        writer = rows(batch, number).write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(f"{table}/data/{EPOCH}={number}")
        done = batch.sparkSession.createDataFrame([(number,)], f"{EPOCH} long")
        done.coalesce(1).write.mode("append").parquet(f"{table}/finished")

    nothing = stream.sparkSession.createDataFrame([], f"{EPOCH} long")
    nothing.write.mode("append").parquet(f"{table}/finished")  # so that the first batch can read it
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True)
    run_until_done(query.start())


# ------------------------------------------------------------------ trips sent again

_DAY = "pickup_date"
_TRIP_TABLE = StructType([*TRIP_SCHEMA.fields, StructField(_DAY, DateType())])


def streaming_trip_deduplication(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Append every trip record that the table does not hold yet, whenever its copies arrive.

    The table is partitioned by pickup date, and a batch is compared only with the dates it has itself.
    Read it with ``read_distinct_trips``.
    """

    def unseen(batch: DataFrame, number: int) -> DataFrame:
        new = batch.select(*TRIP_COLUMNS).distinct().withColumn(_DAY, F.col(R.PICKUP).cast("date"))
        days = [r[0] for r in batch.select(F.col(R.PICKUP).cast("date")).distinct().collect()]  # few: calendar dates
        known = _finished(batch.sparkSession, table, _TRIP_TABLE, before=number)
        known = known.where(F.col(_DAY).isin([d for d in days if d]) | F.col(_DAY).isNull())
        same = [new[c].eqNullSafe(known[c]) for c in TRIP_COLUMNS]
        return new.join(known, same, "left_anti")

    _start(trips, table, checkpoint, unseen, by=_DAY)


def read_distinct_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trip records of all finished batches, each one once."""
    return _finished(spark, table, _TRIP_TABLE).select(*TRIP_COLUMNS)


# ------------------------------------------------------------------ log against exported files

_SOURCE = {"file_name": StringType(), "line_number": LongType(), "line_text": StringType(), "reason": StringType()}
_SUMS = {"log_rows": LongType(), "file_lines": LongType()}
_COUNTS = StructType([*TRANSACTION_SCHEMA.fields, *[StructField(c, kind) for c, kind in (_SOURCE | _SUMS).items()]])


def exported_lines(files: DataFrame) -> DataFrame:
    """The lines of whole exported files, numbered from 1, without a byte-order mark at the start."""
    text = F.regexp_replace("file_text", r"^\uFEFF", "")
    return files.select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("at", "line_text")).select(
        "file_name", (F.col("at") + 1).cast("long").alias("line_number"), "line_text"
    )


def log_reconciliation_stream(log: DataFrame, files: DataFrame, table: str, checkpoint: str) -> None:
    """Count every record of the log and of the exported files as they arrive, in any order.

    A batch adds one row for each distinct record it has, and one for each malformed line. Read the
    results with ``read_differences`` and ``read_malformed_lines``.
    """

    def flag(value: int) -> Column:
        return F.lit(value).cast("long")

    nowhere = [F.lit(None).cast(kind).alias(c) for c, kind in _SOURCE.items()]
    rows = log.select(*TRANSACTION_COLUMNS, *nowhere, flag(1).alias("log_rows"), flag(0).alias("file_lines"))
    lines = L.classify_lines(exported_lines(files)).where(F.col("line_kind").isin(L.GOOD, L.QUARANTINE))
    bad = F.col("line_kind") == L.QUARANTINE
    where = [F.when(bad, F.col(c)).alias(c) for c in _SOURCE]
    lines = lines.select(*TRANSACTION_COLUMNS, *where, flag(0).alias("log_rows"), (~bad).cast("long").alias("file_lines"))

    def counted(batch: DataFrame, _: int) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in _SUMS]
        return batch.groupBy(*TRANSACTION_COLUMNS, *_SOURCE).agg(*sums)

    _start(rows.unionByName(lines), table, checkpoint, counted, by=None)


def read_differences(spark: SparkSession, table: str) -> DataFrame:
    """Records that the log and the files do not hold equally often, with both numbers."""
    counts = _finished(spark, table, _COUNTS).where(F.col("reason").isNull())
    sums = counts.groupBy(*TRANSACTION_COLUMNS).agg(F.sum("log_rows").alias("log_rows"), F.sum("file_lines").alias("file_lines"))
    return sums.where(F.col("log_rows") != F.col("file_lines"))


def read_malformed_lines(spark: SparkSession, table: str) -> DataFrame:
    """Malformed lines of the exported files with their place and the reason."""
    return _finished(spark, table, _COUNTS).where(F.col("reason").isNotNull()).select(*_SOURCE)


# ------------------------------------------------------------------ runners


def run_streaming_trip_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the trips under ``base_dir`` into a new table that holds each record once."""
    root = work_dir(spark, "streaming_trip_deduplication")
    table = os.path.join(root, "trips")
    streaming_trip_deduplication(trip_stream(spark, trip_month_paths(base_dir)), table, os.path.join(root, "checkpoint"))
    return read_distinct_trips(spark, table)


def run_log_reconciliation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log and the exported files under ``base_dir``; returns the records that differ."""
    root = work_dir(spark, "log_reconciliation")
    log = transaction_stream(spark, single_file_glob(transactions_path(base_dir)))
    path = single_file_glob(os.path.join(base_dir, "transaction_export_files.parquet"))
    table = os.path.join(root, "counts")
    log_reconciliation_stream(log, stream_parquet(spark, path, EXPORT_FILE_SCHEMA), table, os.path.join(root, "checkpoint"))
    return read_differences(spark, table)
