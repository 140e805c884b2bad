"""Streaming readers of the Parquet tables.

File sources read a folder (or a glob) and pick up new files as they appear; the offsets of
each micro-batch are logged in the query's checkpoint before it runs, so a restarted query
replays exactly the files of an unfinished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from faresight.schemas import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA
from faresight.sources.trips import reconcile_trip_types


# Files per micro-batch unless a caller says otherwise: a backlog is worked off in bounded
# batches, each committed on its own, instead of one batch as large as the backlog.
DEFAULT_FILES_PER_TRIGGER = 256


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for streaming sources that need a pattern."""
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, "{" + name + "}")


def stream_parquet(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def transaction_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Transactions arriving as Parquet files under ``path`` (a folder or glob)."""
    return stream_parquet(spark, path, TRANSACTION_SCHEMA, max_files_per_trigger)


def csv_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Raw exported CSV lines arriving as Parquet files under ``path``."""
    return stream_parquet(spark, path, CSV_LINE_SCHEMA, max_files_per_trigger)


def trip_stream(
    spark: SparkSession, month_paths: dict[str, str], max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Trip records of several monthly sources as one stream of the reconciled schema.

    Each source is read with its own stored schema (taken from its files) and reconciled, and
    the streams are unioned, so months that store the codes with different types can share one
    query.
    """
    streams = []
    for path in month_paths.values():
        schema = spark.read.parquet(path).schema
        glob = path if any(ch in path for ch in "*?[{") else single_file_glob(path)
        streams.append(reconcile_trip_types(stream_parquet(spark, glob, schema, max_files_per_trigger)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
