"""Counts by key and shares of a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.functions.numeric import ratio_pct


def category_share(
    df: DataFrame, key: str, count_name: str = "count", pct_name: str = "pct", scale: int = 2
) -> DataFrame:
    """Rows per category with their percentage of all rows, largest first.

    The total is a window over the grouped rows, one per category, so only that small result
    meets in one task; the scan and the partial counts stay distributed.
    """
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return grouped.select(key, count_name, ratio_pct(F.col(count_name), total, scale).alias(pct_name)).orderBy(
        F.desc(count_name), F.asc_nulls_first(key)
    )


def predicate_share(
    df: DataFrame, predicate: Column, match_name: str, all_name: str, pct_name: str, scale: int = 2
) -> DataFrame:
    """One row: rows matching ``predicate``, all rows, and the matching percentage."""
    return df.agg(
        F.count_if(predicate).alias(match_name), F.count(F.lit(1)).alias(all_name)
    ).select(match_name, all_name, ratio_pct(F.col(match_name), F.col(all_name), scale).alias(pct_name))
