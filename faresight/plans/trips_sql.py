"""DuckDB reference SQL for the trip analyses, over the four monthly tables as views.

Each constant states what one analysis in ``faresight.plans.trips`` returns; the tests run it
in DuckDB and compare it with the Spark result.
"""

from faresight.plans.sqltext import (
    BILLABLE,
    CLEAN_WHERE,
    DURATION_MIN,
    DURATION_S,
    FARE_PER_MILE,
    TRIP_COLS,
    TRIPS_CTE,
    pct,
    r,
    ratio_of_sums_r,
    xavg_r,
    xsum,
    xsum_r,
)

W = f"WITH {TRIPS_CTE}"

ZERO_DISTANCE_PAID_TRIPS_SQL = f"{W} SELECT {TRIP_COLS} FROM trips WHERE trip_distance = 0 AND total_amount > 0"
ZERO_FARE_TRIPS_SQL = f"{W} SELECT {TRIP_COLS} FROM trips WHERE fare_amount = 0 AND trip_distance > 0"
ZERO_PASSENGER_TRIPS_SQL = f"{W} SELECT {TRIP_COLS} FROM trips WHERE passenger_count = 0"
STATIONARY_PAID_TRIPS_SQL = (
    f"{W} SELECT {TRIP_COLS} FROM trips WHERE trip_distance = 0 AND total_amount > 0 AND passenger_count > 0"
)
NO_SURCHARGE_TRIPS_SQL = f"{W} SELECT {TRIP_COLS} FROM trips WHERE extra = 0 AND mta_tax = 0"
SHORT_TRIPS_SQL = (
    f"{W} SELECT {TRIP_COLS}, {DURATION_S} AS duration_seconds FROM trips "
    f"WHERE {DURATION_S} >= 0 AND {DURATION_S} < 60"
)
SHORTEST_TRIPS_SQL = (
    f"{W} SELECT {DURATION_S} AS duration_seconds, trip_distance, fare_amount, total_amount FROM trips "
    f"WHERE {DURATION_S} >= 0 AND {DURATION_S} < 60 "
    "ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 10"
)

_TYPED = (
    "CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, "
    "PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)
_FEATURES = (
    f"{DURATION_MIN} AS trip_duration_min, {FARE_PER_MILE} AS fare_per_mile, "
    "CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, "
    "CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, "
    "CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year"
)

CAST_TRIP_TYPES_SQL = f"{W} SELECT {_TYPED} FROM trips"
VALID_TRIPS_SQL = (
    f"{W} SELECT {_TYPED} FROM trips WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 "
    "AND passenger_count BETWEEN 1 AND 6 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
)
TRIP_FEATURES_SQL = f"{W} SELECT {TRIP_COLS}, {_FEATURES} FROM trips"
PLAUSIBLE_DURATIONS_SQL = (
    f"{W} SELECT {TRIP_COLS}, {DURATION_MIN} AS trip_duration_min FROM trips "
    f"WHERE {DURATION_MIN} > 0 AND {DURATION_MIN} < 180"
)
CLEAN_TRIPS_SQL = f"{W} SELECT {_TYPED}, {_FEATURES} FROM trips WHERE {CLEAN_WHERE}"
TRIP_CLEANING_AUDIT_SQL = (
    f"{W}, c AS (SELECT COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE {CLEAN_WHERE}) AS rows_after FROM trips) "
    "SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed, "
    f"{pct('rows_before - rows_after', 'rows_before')} AS removed_pct FROM c"
)

ZERO_PASSENGER_BY_VENDOR_SQL = (
    f"{W} SELECT VendorID, COUNT(*) AS trip_count FROM trips WHERE passenger_count = 0 GROUP BY VendorID"
)
NO_SURCHARGE_SHARE_SQL = (
    f"{W}, c AS (SELECT COUNT(*) FILTER (WHERE extra = 0 AND mta_tax = 0) AS no_surcharge_trips, "
    "COUNT(*) AS all_trips FROM trips) "
    f"SELECT no_surcharge_trips, all_trips, {pct('no_surcharge_trips', 'all_trips')} AS pct FROM c"
)
NO_SURCHARGE_BY_HOUR_SQL = (
    f"{W} SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trip_count FROM trips "
    "WHERE extra = 0 AND mta_tax = 0 GROUP BY 1 ORDER BY 1"
)
FARE_PER_MILE_BY_VENDOR_SQL = (
    f"{W} SELECT VendorID, COUNT(*) AS trips, "
    f"{ratio_of_sums_r('total_amount', 'trip_distance')} AS fare_per_mile FROM trips "
    "WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND total_amount > 0 AND NOT isnan(total_amount) "
    "GROUP BY VendorID"
)
PAYMENT_TYPE_MIX_SQL = (
    f"{W}, g AS (SELECT payment_type, COUNT(*) AS trip_count FROM trips GROUP BY payment_type) "
    f"SELECT payment_type, trip_count, {pct('trip_count', 'SUM(trip_count) OVER ()')} AS pct FROM g "
    "ORDER BY trip_count DESC, payment_type NULLS FIRST"
)
TRIPS_BY_VENDOR_SQL = f"{W} SELECT VendorID, COUNT(*) AS trip_count FROM trips GROUP BY VendorID"
TRIPS_BY_HOUR_SQL = (
    f"{W} SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trip_count "
    "FROM trips GROUP BY 1 ORDER BY 1"
)
YEAR_OVER_YEAR_JANUARY_SQL = (
    f"{W} SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, COUNT(*) AS total_trips, "
    f"{xavg_r('trip_distance')} AS avg_distance_miles, {xavg_r('fare_amount')} AS avg_fare_usd, "
    f"{r('(CAST(SUM(CAST(CAST(tip_amount / fare_amount AS VARCHAR) AS DECIMAL(30,10))) AS DOUBLE) / COUNT(*) * 100)')} AS avg_tip_pct, "
    f"{xsum_r('total_amount')} AS total_revenue_usd FROM trips WHERE {BILLABLE} AND "
    "((tpep_pickup_datetime >= TIMESTAMP '2015-01-01' AND tpep_pickup_datetime < TIMESTAMP '2015-02-01') OR "
    "(tpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND tpep_pickup_datetime < TIMESTAMP '2016-02-01')) "
    "GROUP BY 1 ORDER BY 1"
)
MONTHLY_TREND_2016_SQL = (
    f"{W} SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, COUNT(*) AS total_trips, "
    f"{xavg_r('fare_amount')} AS avg_fare_usd, {xavg_r('trip_distance')} AS avg_distance_miles FROM trips "
    f"WHERE {BILLABLE} AND tpep_pickup_datetime >= TIMESTAMP '2016-01-01' "
    "AND tpep_pickup_datetime < TIMESTAMP '2017-01-01' GROUP BY 1 ORDER BY 1"
)
TOP_FARE_HOURS_SQL = (
    f"{W} SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, COUNT(*) AS trips, "
    f"{xavg_r('fare_amount')} AS avg_fare_usd, {xavg_r('trip_distance')} AS avg_distance_miles FROM trips "
    f"WHERE {BILLABLE} GROUP BY 1 ORDER BY avg_fare_usd DESC, hour_of_day LIMIT 5"
)

_RULES = {
    "zero_distance_paid": "trip_distance = 0 AND total_amount > 0",
    "zero_fare": "fare_amount = 0 AND trip_distance > 0",
    "zero_passengers": "passenger_count = 0",
    "short_duration": f"{DURATION_S} >= 0 AND {DURATION_S} < 60",
    "stationary_paid": "trip_distance = 0 AND total_amount > 0 AND passenger_count > 0",
    "no_surcharge": "extra = 0 AND mta_tax = 0",
}
_RULE_COUNTS = ", ".join(f"COUNT(*) FILTER (WHERE {p}) AS {n}" for n, p in _RULES.items())

TRIP_QUALITY_SCAN_SQL = (
    f"{W}, c AS (SELECT COUNT(*) AS n, {_RULE_COUNTS} FROM trips) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS rule, {n} AS matching_rows, {pct(n, 'n')} AS pct_of_all FROM c" for n in _RULES
    )
)
TRIP_QUALITY_BY_VENDOR_MONTH_SQL = (
    f"{W} SELECT source_month, VendorID, COUNT(*) AS trips, {_RULE_COUNTS} FROM trips GROUP BY 1, 2"
)
OUT_OF_MONTH_TRIPS_SQL = (
    f"{W}, m AS (SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM trips) "
    "SELECT source_month, pickup_month, COUNT(*) AS trip_count FROM m "
    "WHERE pickup_month IS NULL OR pickup_month <> source_month GROUP BY 1, 2"
)
SAME_ZONE_TRIPS_SQL = (
    f"{W} SELECT PULocationID AS zone, COUNT(*) AS trip_count, "
    "COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance, "
    "COUNT(*) FILTER (WHERE trip_distance = 0 AND total_amount > 0) AS paid_zero_distance "
    "FROM trips WHERE PULocationID = DOLocationID GROUP BY 1"
)
PICKUP_ZONE_DEMAND_SQL = (
    f"{W} SELECT PULocationID, COUNT(*) AS trips, COUNT(*) FILTER (WHERE {BILLABLE}) AS billable_trips, "
    f"{xsum_r('total_amount')} AS revenue, "
    f"{xavg_r(f'CASE WHEN {BILLABLE} THEN fare_amount END')} AS avg_fare FROM trips GROUP BY 1"
)
ZONE_HOUR_DEMAND_SQL = (
    f"{W} SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trip_count "
    "FROM trips GROUP BY 1, 2"
)
_J15 = "tpep_pickup_datetime >= TIMESTAMP '2015-01-01' AND tpep_pickup_datetime < TIMESTAMP '2015-02-01'"
_J16 = "tpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND tpep_pickup_datetime < TIMESTAMP '2016-02-01'"
YEAR_OVER_YEAR_BY_ZONE_SQL = (
    f"{W}, g AS (SELECT PULocationID, COUNT(*) FILTER (WHERE {_J15}) AS trips_2015, "
    f"COUNT(*) FILTER (WHERE {_J16}) AS trips_2016, "
    f"COALESCE(CAST(round(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(30,10))) FILTER (WHERE {_J15}), 2) AS DOUBLE), 0) "
    "AS revenue_2015, "
    f"COALESCE(CAST(round(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(30,10))) FILTER (WHERE {_J16}), 2) AS DOUBLE), 0) "
    f"AS revenue_2016 FROM trips WHERE {BILLABLE} AND (({_J15}) OR ({_J16})) GROUP BY 1) "
    "SELECT PULocationID, trips_2015, trips_2016, revenue_2015, revenue_2016, "
    f"{pct('trips_2016 - trips_2015', 'trips_2015')} AS trips_change_pct FROM g"
)

_CLEAN = f"{W}, clean AS ({CLEAN_TRIPS_SQL[len(W) + 1:]})"
CLEAN_FARE_PER_MILE_BY_VENDOR_SQL = (
    f"{_CLEAN} SELECT VendorID, COUNT(*) AS trips, {xavg_r('fare_per_mile')} AS avg_fare_per_mile, "
    f"{ratio_of_sums_r('total_amount', 'trip_distance')} AS ratio_of_sums FROM clean GROUP BY 1"
)
DAILY_REVENUE_BY_PAYMENT_TYPE_SQL = (
    f"{_CLEAN} SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, payment_type, COUNT(*) AS trips, "
    f"{xsum_r('fare_amount')} AS fare_sum, {xsum_r('tip_amount')} AS tip_sum, "
    f"{xsum_r('total_amount')} AS total_sum FROM clean GROUP BY 1, 2"
)
CLEANED_HOURLY_PROFILE_SQL = (
    f"{_CLEAN} SELECT pickup_year, pickup_month, pickup_hour, COUNT(*) AS trips, "
    f"{xavg_r('trip_duration_min')} AS avg_duration_min, {xavg_r('fare_per_mile')} AS avg_fare_per_mile "
    "FROM clean GROUP BY 1, 2, 3"
)

_STATS = ("fare_amount", "trip_distance", "passenger_count", "tip_amount", "total_amount")
TRIP_SUMMARY_STATS_SQL = f"{W} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min_value, "
    f"CAST(MAX({c}) AS DOUBLE) AS max_value FROM trips"
    for c in _STATS
)

_TYPES = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
}
TRIP_NULL_PROFILE_SQL = (
    f"{W} SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'double')}' AS data_type, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM trips"
        for c in TRIP_COLS.split(", ")
    )
    + ") ORDER BY null_count DESC, column_name"
)

TABLE_SHAPES_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS dataset, COUNT(*) AS n_rows, CAST(19 AS INTEGER) AS n_cols FROM {t}"
        for t in ("yellow_trips_2015_01", "yellow_trips_2016_01", "yellow_trips_2016_02", "yellow_trips_2016_03")
    ]
    + [
        "SELECT 'all_trips' AS dataset, (SELECT COUNT(*) FROM yellow_trips_2015_01) + "
        "(SELECT COUNT(*) FROM yellow_trips_2016_01) + (SELECT COUNT(*) FROM yellow_trips_2016_02) + "
        "(SELECT COUNT(*) FROM yellow_trips_2016_03) AS n_rows, CAST(19 AS INTEGER) AS n_cols",
        "SELECT 'mobile_transactions' AS dataset, COUNT(*) AS n_rows, CAST(11 AS INTEGER) AS n_cols "
        "FROM mobile_transactions",
    ]
)

DUPLICATE_TRIP_RECORDS_SQL = (
    f"{W} SELECT {TRIP_COLS}, COUNT(*) AS copies FROM trips GROUP BY ALL HAVING COUNT(*) > 1"
)

# Streaming results, once every record has arrived, equal these batch queries.
STREAMING_TRIP_CLEANING_SQL = CLEAN_TRIPS_SQL
STREAMING_TRIP_COUNTS_BY_HOUR_WINDOW_SQL = (
    f"{W} SELECT CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS window_start, "
    f"COUNT(*) AS trip_count, {xsum_r('total_amount')} AS revenue FROM trips "
    "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"
)
STREAMING_TRIP_QUALITY_MONITOR_SQL = (
    f"{W} SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips, "
    + ", ".join(f"COUNT(*) FILTER (WHERE {p}) AS {n}" for n, p in _RULES.items() if n != "stationary_paid")
    + " FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"
)

ZONE_PAIR_DEMAND_SQL = (
    f"{W} SELECT PULocationID, DOLocationID, COUNT(*) AS trips, COUNT(*) FILTER (WHERE {BILLABLE}) AS billable_trips, "
    f"{xsum_r('total_amount')} AS revenue FROM trips GROUP BY 1, 2"
)
VENDOR_HOURLY_FARE_PER_MILE_SQL = (
    f"{W} SELECT VendorID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips, "
    f"{ratio_of_sums_r('total_amount', 'trip_distance')} AS fare_per_mile FROM trips "
    "WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND total_amount > 0 AND NOT isnan(total_amount) "
    "GROUP BY 1, 2"
)

# The incrementally loaded trip table, once every month is committed.
TRIP_MONTH_INCREMENTAL_LOAD_SQL = f"{W} SELECT {_TYPED}, {_FEATURES}, source_month FROM trips WHERE {CLEAN_WHERE}"

LONG_DISTANCE_OUTLIERS_SQL = (
    f"{W} SELECT {TRIP_COLS}, {DURATION_S} AS duration_seconds FROM trips WHERE {DURATION_S} >= 0 "
    f"AND CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(28,12)) * 3600 > 80 * {DURATION_S}"
)
TIP_RATE_BY_PAYMENT_TYPE_SQL = (
    f"{W} SELECT payment_type, COUNT(*) AS trips, COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips, "
    f"{r('(' + xsum('(tip_amount / fare_amount)') + ' / COUNT(tip_amount) * 100)')} AS avg_tip_pct "
    f"FROM trips WHERE {CLEAN_WHERE} GROUP BY payment_type"
)
_CLEANING_RULES = {
    "distance": "trip_distance > 0",
    "fare": "fare_amount > 0",
    "total": "total_amount > 0",
    "passengers": "passenger_count BETWEEN 1 AND 6",
    "duration": f"{DURATION_MIN} > 0 AND {DURATION_MIN} < 180",
}
TRIP_REJECTS_SQL = (
    f"{W} SELECT * FROM (SELECT {TRIP_COLS}, list_filter(["
    + ", ".join(f"CASE WHEN coalesce({rule}, false) THEN NULL ELSE '{name}' END" for name, rule in _CLEANING_RULES.items())
    + "], lambda x: x IS NOT NULL) AS reasons FROM trips) WHERE len(reasons) > 0"
)
