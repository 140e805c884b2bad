"""Numeric column helpers.

Spark's ``round`` on a double rounds the value's shortest decimal form half away from zero
(1.005 gives 1.01), which is the rounding every report here uses. Sums and means of money are
taken in decimal arithmetic so that they do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums: 20 integer and 10 fractional digits hold any money value
# and the shortest decimal form of the doubles that carry it.
EXACT = "decimal(30,10)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Sum in decimal arithmetic, returned as a double; NULLs skipped, NULL if none."""
    return F.sum(col_of(c).cast(EXACT)).cast("double")


def exact_sum_rounded(c: str | Column, scale: int = 2) -> Column:
    """Exact sum rounded half away from zero to ``scale`` places, as a double."""
    return F.round(F.sum(col_of(c).cast(EXACT)), scale).cast("double")


def exact_mean_rounded(c: str | Column, scale: int = 2) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places, as a double."""
    return F.round(F.avg(col_of(c).cast(EXACT)), scale).cast("double")


def ratio_of_sums_rounded(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """Ratio of two exact sums, divided as doubles so that it is rounded once."""
    return F.round(exact_sum(num) / exact_sum(den), scale)


def ratio_pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    The division comes first and runs in doubles, so an exact half can round down: 7 of 20,000
    gives 0.03.
    """
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.round(F.try_divide(n, d) * F.lit(100.0), scale)


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form; stays double."""
    return F.round(col_of(c), scale)


def whole_number(c: str | Column, to: str = "bigint") -> Column:
    """Cast to an integral type; a value that is not a whole number in range becomes NULL."""
    x = col_of(c)
    return F.when(x == F.floor(x), x.try_cast(to))
