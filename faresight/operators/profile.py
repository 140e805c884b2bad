"""Table profiling: shapes, summary statistics, NULL counts and string-shape profiles.

Each profile is one aggregation over the table (a single scan), unpivoted into one row per
column afterwards, so its cost does not grow with the number of columns profiled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table: ``(dataset, n_rows, n_cols)``."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows; deterministic when an order is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None, text_extremes: bool = False) -> DataFrame:
    """One row per column: non-NULL count, mean, sample standard deviation, min and max.

    Numeric columns report their statistics as doubles. With ``text_extremes``, string columns
    report their smallest and largest value in binary order as ``min_text``/``max_text``.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    if cols is not None:
        order = {c: i for i, c in enumerate(cols)}
        fields.sort(key=lambda f: order[f.name])
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"mean{i}"),
                F.stddev_samp(d).alias(f"sd{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
        elif text_extremes and isinstance(f.dataType, T.StringType):
            aggs += [F.min(c).alias(f"tlo{i}"), F.max(c).alias(f"thi{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        text = text_extremes and isinstance(f.dataType, T.StringType)
        parts = [
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("non_null"),
            (F.col(f"mean{i}") if numeric else null_d).alias("mean"),
            (F.col(f"sd{i}") if numeric else null_d).alias("stddev"),
            (F.col(f"lo{i}") if numeric else null_d).alias("min_value"),
            (F.col(f"hi{i}") if numeric else null_d).alias("max_value"),
        ]
        if text_extremes:
            parts += [
                (F.col(f"tlo{i}") if text else null_s).alias("min_text"),
                (F.col(f"thi{i}") if text else null_s).alias("max_text"),
            ]
        rows.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """NULLs per column, most first: ``(column_name, data_type, null_count)``.

    ``null_count`` is 0, not NULL, for an empty table. NaN and empty strings are not NULL.
    """
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows))).orderBy(F.desc("null_count"), "column_name")


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Number of columns holding at least one NULL: ``(columns_with_nulls)``."""
    return null_profile(df).agg(F.count_if(F.col("null_count") > 0).alias("columns_with_nulls"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations of ``cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def _stacked_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (row, column): ``(column_name, v)`` with the value cast to string."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def prefix_profile(df: DataFrame, cols: Sequence[str], n: int = 1) -> DataFrame:
    """Rows by the first ``n`` characters of each column, most frequent first.

    ``(column_name, first_char, row_count)``; NULL values form their own group. The grouping is
    pre-aggregated on each partition before the shuffle, so a dominant prefix costs nothing extra.
    """
    return (
        _stacked_strings(df, cols)
        .groupBy("column_name", F.substring("v", 1, n).alias("first_char"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), F.asc_nulls_first("first_char"))
    )


def length_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows by string length of each column, shortest first: ``(column_name, str_length, row_count)``."""
    return (
        _stacked_strings(df, cols)
        .groupBy("column_name", F.length("v").cast("int").alias("str_length"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("column_name", F.asc_nulls_first("str_length"))
    )
