"""Writing tables, naming them for SQL, and caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.schemas import TRANSACTION_SCHEMA
from faresight.sources.transactions import read_csv


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a table as Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> None:
    """Convert a transaction CSV export into the cleaned Parquet table.

    The CSV is read with the declared schema (no inference pass); labels become booleans and
    money is rounded to cents.
    """
    from faresight.plans.fraud import clean_transactions

    write_parquet(clean_transactions(read_csv(spark, src, TRANSACTION_SCHEMA)), dst)


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def cache_table(df: DataFrame) -> DataFrame:
    """Cache a table that several analyses reuse; the caller unpersists it."""
    return df.cache()
