"""Reading the mobile-money transaction log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faresight.schemas import TRANSACTION_SCHEMA

TRANSACTIONS_TABLE = "mobile_transactions"
CSV_LINES_TABLE = "transaction_csv_lines"


def transactions_path(base_dir: str) -> str:
    return os.path.join(base_dir, f"{TRANSACTIONS_TABLE}.parquet")


def csv_lines_path(base_dir: str) -> str:
    return os.path.join(base_dir, f"{CSV_LINES_TABLE}.parquet")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The transaction log as stored in Parquet (11 columns)."""
    return spark.read.parquet(path)


def load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_transactions(spark, transactions_path(base_dir))


def load_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(csv_lines_path(base_dir))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = TRANSACTION_SCHEMA) -> DataFrame:
    """Read a CSV file with a header line.

    With the default declared schema no inference pass runs; pass ``schema=None`` to infer the
    types from the data, which costs an extra scan.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", True).csv(path)
