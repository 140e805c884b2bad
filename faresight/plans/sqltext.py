"""Building blocks of the DuckDB reference SQL that tests compare the Spark queries with.

DuckDB rounds a double on its binary value, while Spark rounds the shortest decimal form; the
reference SQL therefore rounds through text and DECIMAL, which agrees with Spark.
"""

from __future__ import annotations

from faresight.schemas import TRIP_COLUMNS


def r(expr: str, scale: int = 2) -> str:
    """Round a double half away from zero on its shortest decimal form."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE)"


def xsum(expr: str) -> str:
    """Exact decimal sum as a double."""
    return f"CAST(SUM(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(30,10))) AS DOUBLE)"


def xsum_r(expr: str, scale: int = 2) -> str:
    """Exact decimal sum rounded half away from zero."""
    return f"CAST(round(SUM(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(30,10))), {scale}) AS DOUBLE)"


def xavg_r(expr: str, scale: int = 2) -> str:
    """Mean of the exact decimal sum, rounded half away from zero on its shortest decimal form."""
    return r(f"(CAST(SUM(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(30,10))) AS DOUBLE) / COUNT({expr}))", scale)


def ratio_of_sums_r(num: str, den: str, scale: int = 2) -> str:
    """Ratio of two exact decimal sums, rounded half away from zero."""
    return r(
        f"(CAST(SUM(CAST(CAST({num} AS VARCHAR) AS DECIMAL(30,10))) AS DOUBLE) / CAST(SUM(CAST(CAST({den} AS VARCHAR) AS DECIMAL(30,10))) AS DOUBLE))",
        scale,
    )


def pct(num: str, den: str, scale: int = 2) -> str:
    """``num / den * 100`` rounded; NULL for a zero denominator."""
    return r(f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)", scale)


def _code(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) THEN TRY_CAST({c} AS BIGINT) END AS {c}"


def _month_select(table: str, month: str) -> str:
    cols = [_code(c) if c in ("passenger_count", "RatecodeID") else c for c in TRIP_COLUMNS]
    return f"SELECT {', '.join(cols)}, '{month}' AS source_month FROM {table}"


# All four monthly trip tables as one relation, the codes reconciled to bigint.
TRIPS_CTE = (
    "trips AS ("
    + " UNION ALL ".join(
        _month_select(f"yellow_trips_{m.replace('-', '_')}", m)
        for m in ("2015-01", "2016-01", "2016-02", "2016-03")
    )
    + ")"
)

TRIP_COLS = ", ".join(TRIP_COLUMNS)

DURATION_S = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
DURATION_MIN = r(f"({DURATION_S} / 60.0)")
FARE_PER_MILE = r("(fare_amount / NULLIF(trip_distance, 0))")
CLEAN_WHERE = (
    "trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND passenger_count BETWEEN 1 AND 6 "
    "AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    f"AND {DURATION_MIN} > 0 AND {DURATION_MIN} < 180"
)
BILLABLE = "fare_amount > 0 AND trip_distance > 0"
