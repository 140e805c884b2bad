"""Reading the monthly trip files.

The monthly files do not agree on the types of ``passenger_count`` and ``RatecodeID`` (one
month stores them as double), so a single glob read fails. Each month is read with its own
stored schema, the two codes are reconciled to bigint, and the months are combined with
``unionByName``. Catalyst prunes columns and pushes filters into every branch separately.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.functions.numeric import whole_number
from faresight.schemas import TRIP_CODE_COLUMNS, TRIP_SCHEMA

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

# The four months of the trip dataset, as 'YYYY-MM'.
TRIP_MONTHS = ("2015-01", "2016-01", "2016-02", "2016-03")


def trip_table_name(month: str) -> str:
    """Table name of one monthly file: '2016-01' gives 'yellow_trips_2016_01'."""
    year, mm = month.split("-")
    return f"yellow_trips_{year}_{mm}"


def trip_month_paths(base_dir: str, months: Iterable[str] = TRIP_MONTHS) -> dict[str, str]:
    """Paths of the monthly Parquet files under ``base_dir``, keyed by month."""
    return {m: os.path.join(base_dir, f"{trip_table_name(m)}.parquet") for m in months}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every file matching a glob as one table, keeping duplicates.

    This fails when the files store a column with different types; use ``read_trips`` then.
    """
    return spark.read.parquet(pattern)


def reconcile_trip_types(df: DataFrame) -> DataFrame:
    """Give one month's trips the common schema: the two driver-entered codes as bigint.

    An integral stored type is cast directly; a fractional one keeps only whole numbers (NaN and
    fractions become NULL). Other columns keep their values and are cast to the declared type,
    which is a no-op for files written with it.
    """
    types = dict(df.dtypes)
    cols = []
    for field in TRIP_SCHEMA.fields:
        name = field.name
        c = F.col(name)
        if name in TRIP_CODE_COLUMNS and types.get(name) not in INTEGRAL_TYPES:
            cols.append(whole_number(c, "bigint").alias(name))
        elif types.get(name) == field.dataType.simpleString():
            cols.append(c)
        else:
            cols.append(c.cast(field.dataType).alias(name))
    return df.select(*cols)


def read_trip_month(spark: SparkSession, path: str) -> DataFrame:
    """Read one monthly file with its own stored schema, reconciled to the common schema."""
    return reconcile_trip_types(spark.read.parquet(path))


def read_trips(
    spark: SparkSession,
    paths: Mapping[str, str],
    with_source_month: bool = False,
) -> DataFrame:
    """All monthly files as one table of the 19 trip columns.

    ``paths`` maps a month 'YYYY-MM' to its file. With ``with_source_month`` the month of the
    file each row came from is added as ``source_month``; it is a literal per file, so it costs
    no extra work and is pruned when unused.
    """
    frames = []
    for month, path in paths.items():
        df = read_trip_month(spark, path)
        if with_source_month:
            df = df.withColumn("source_month", F.lit(month))
        frames.append(df)
    if not frames:
        schema = TRIP_SCHEMA
        if with_source_month:
            schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_month", T.StringType())])
        return spark.createDataFrame([], schema)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def load_trips(spark: SparkSession, base_dir: str, with_source_month: bool = False) -> DataFrame:
    """The four monthly files under ``base_dir`` as one reconciled table."""
    return read_trips(spark, trip_month_paths(base_dir), with_source_month=with_source_month)
