"""Finding exact duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_records(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with ``copies`` (at least 2).

    Rows compare on every column with NULL equal to NULL (grouping semantics). The count is
    combined on each partition before the shuffle, so heavily repeated rows shuffle one partial
    count per partition. The sum of ``copies - 1`` is what a de-duplication removes.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
