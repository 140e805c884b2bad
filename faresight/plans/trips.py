"""Trip analyses: data-quality rules, cleaning steps and demand and fare reports.

All functions take the raw trips (the four monthly files combined by
``faresight.sources.trips.read_trips``) and return a lazy DataFrame. Rules come from
``faresight.functions.rules`` so a rule's filter, count and breakdown always agree.

Scale notes: every report is a filter followed by a hash aggregation, which Spark splits into
a partial aggregation on each scan partition and a final one after the shuffle; a dominant key
(one pickup zone holds about a tenth of all trips) is therefore combined locally before it is
shuffled. Calendar filters are written as half-open timestamp ranges so they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.functions.numeric import (
    EXACT,
    exact_mean_rounded,
    exact_sum_rounded,
    ratio_of_sums_rounded,
    ratio_pct,
    whole_number,
)
from faresight.operators.dedup import duplicate_records
from faresight.operators.profile import null_profile, summary_stats, table_shapes
from faresight.operators.shares import category_share, predicate_share
from faresight.schemas import TRIP_COLUMNS
from faresight.sources.transactions import load_transactions
from faresight.sources.trips import load_trips, trip_month_paths, trip_table_name

log = logging.getLogger(__name__)

TripQuery = Callable[[SparkSession, str], DataFrame]


def _on_trips(fn: Callable[..., DataFrame], with_source_month: bool = False) -> TripQuery:
    """A runner that loads the four monthly files under a folder and applies ``fn``."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(load_trips(spark, base_dir, with_source_month=with_source_month))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Load the trips under ``base_dir`` and run ``{fn.__name__}``."
    return run


def _ts(value: str) -> Column:
    """A zone-less timestamp literal; built from text so no session time zone applies."""
    return F.lit(dt.datetime.fromisoformat(value).isoformat(sep=" ")).cast("timestamp_ntz")


def _in_period(start: str, end: str) -> Column:
    """Pickup in ``[start, end)``; a range on the raw column, so it is pushed into the scan."""
    p = F.col(R.PICKUP)
    return (p >= _ts(start)) & (p < _ts(end))


def _raw(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)


# ------------------------------------------------------------------ rule filters


def zero_distance_paid_trips(trips: DataFrame) -> DataFrame:
    """Trips charged money with no distance recorded."""
    return _raw(trips).where(R.zero_distance_paid())


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Trips that covered distance but recorded no fare."""
    return _raw(trips).where(R.zero_fare())


def zero_passenger_trips(trips: DataFrame) -> DataFrame:
    """Trips recorded with zero passengers; NULL passenger counts are not zero."""
    return _raw(trips).where(R.zero_passengers())


def stationary_paid_trips(trips: DataFrame) -> DataFrame:
    """Paid trips with passengers but no distance: a subset of the zero-distance paid trips."""
    return _raw(trips).where(R.stationary_paid())


def no_surcharge_trips(trips: DataFrame) -> DataFrame:
    """Trips charged neither the time-of-day extra nor the MTA tax."""
    return _raw(trips).where(R.no_surcharge())


def short_trips(trips: DataFrame, below_s: int = R.SHORT_TRIP_SECONDS) -> DataFrame:
    """Trips whose meter ran for 0 to ``below_s`` seconds, with ``duration_seconds``."""
    d = R.duration_seconds()
    return _raw(trips).withColumn("duration_seconds", d).where(
        (F.col("duration_seconds") >= 0) & (F.col("duration_seconds") < below_s)
    )


def shortest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shortest trips under a minute, ordered on all four output columns.

    ``orderBy`` followed by ``limit`` plans as a top-k (TakeOrderedAndProject): each partition
    keeps its own ``k`` best rows and only those meet, so no full sort happens.
    """
    cols = ["duration_seconds", "trip_distance", "fare_amount", "total_amount"]
    return (
        short_trips(trips)
        .select(*cols)
        .orderBy(*[F.asc_nulls_first(c) for c in cols])
        .limit(k)
    )


# ------------------------------------------------------------------ cleaning steps


def cast_trip_types(trips: DataFrame) -> DataFrame:
    """Vendor and passengers as int, RatecodeID as bigint, money and distance as double.

    A value that is not a whole number in range becomes NULL; nothing is filtered.
    """
    casts = {
        "VendorID": whole_number("VendorID", "int"),
        "passenger_count": whole_number("passenger_count", "int"),
        "RatecodeID": whole_number("RatecodeID", "bigint"),
        "trip_distance": F.col("trip_distance").cast("double"),
        "fare_amount": F.col("fare_amount").cast("double"),
        "tip_amount": F.col("tip_amount").cast("double"),
        "total_amount": F.col("total_amount").cast("double"),
    }
    return _raw(trips).select(*[casts.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS])


def valid_trips(trips: DataFrame, max_passengers: int = R.MAX_PASSENGERS) -> DataFrame:
    """Trips with positive distance, fare and total, 1 to 6 passengers and both timestamps."""
    return cast_trip_types(trips).where(R.valid_trip(max_passengers))


def trip_features(trips: DataFrame) -> DataFrame:
    """Every trip with its duration in minutes, fare per mile and pickup hour, month and year."""
    p = F.col(R.PICKUP)
    return trips.withColumns(
        {
            "trip_duration_min": R.trip_duration_min(),
            "fare_per_mile": R.fare_per_mile(),
            "pickup_hour": F.hour(p).cast("int"),
            "pickup_month": F.month(p).cast("int"),
            "pickup_year": F.year(p).cast("int"),
        }
    )


def plausible_durations(trips: DataFrame, max_min: int = R.MAX_DURATION_MIN) -> DataFrame:
    """Trips whose rounded duration lies strictly between 0 and ``max_min`` minutes."""
    return (
        _raw(trips)
        .withColumn("trip_duration_min", R.trip_duration_min())
        .where(R.plausible_duration(F.col("trip_duration_min"), max_min))
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """The cleaned trip table: typed, valid, with features, plausible durations only.

    The rule is evaluated as one filter; the projection and the filter fuse into a single
    codegen stage over the scan.
    """
    typed = cast_trip_types(trips)
    return trip_features(typed).where(
        R.valid_trip() & R.plausible_duration(F.col("trip_duration_min"))
    )


def trip_cleaning_audit(trips: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed and the removed percentage; one scan."""
    kept = R.kept_by_cleaning()
    return (
        trips.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(kept).alias("rows_after"))
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
        .withColumn("removed_pct", ratio_pct(F.col("rows_removed"), F.col("rows_before")))
        .select("rows_before", "rows_after", "rows_removed", "removed_pct")
    )


# ------------------------------------------------------------------ counts and shares


def zero_passenger_by_vendor(trips: DataFrame) -> DataFrame:
    """Zero-passenger trips per vendor; vendors without any are absent."""
    return trips.where(R.zero_passengers()).groupBy("VendorID").agg(F.count(F.lit(1)).alias("trip_count"))


def no_surcharge_share(trips: DataFrame) -> DataFrame:
    """Share of all trips charged neither extra nor MTA tax."""
    return predicate_share(trips, R.no_surcharge(), "no_surcharge_trips", "all_trips", "pct")


def no_surcharge_by_hour(trips: DataFrame) -> DataFrame:
    """Trips without extra or MTA tax per pickup hour, in hour order."""
    return (
        trips.where(R.no_surcharge())
        .groupBy(F.hour(R.PICKUP).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("hour")
    )


def _positive(c: str) -> Column:
    return (F.col(c) > 0) & ~F.isnan(c)


def fare_per_mile_by_vendor(trips: DataFrame) -> DataFrame:
    """Revenue per mile per vendor: sum of totals over sum of distances (a ratio of sums).

    Only trips with positive distance and total count; NaN fails. Both sums are exact.
    """
    return (
        trips.where(_positive("trip_distance") & _positive("total_amount"))
        .groupBy("VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            ratio_of_sums_rounded("total_amount", "trip_distance").alias("fare_per_mile"),
        )
    )


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips per payment type with their share of all trips, largest first."""
    return category_share(trips, "payment_type", "trip_count", "pct")


def trips_by_vendor(trips: DataFrame) -> DataFrame:
    """Trips per vendor."""
    return trips.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per hour of the day, the demand curve; hours without trips are absent."""
    return (
        trips.groupBy(F.hour(R.PICKUP).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("hour")
    )


# ------------------------------------------------------------------ period reports


def year_over_year(trips: DataFrame, month: int = 1, years: Sequence[int] = (2015, 2016)) -> DataFrame:
    """Billable trips of one month in each year: trips, mean distance, fare, tip rate, revenue.

    The tip rate is the mean of per-trip tip / fare, times 100. Rows are chosen by pickup time,
    whatever file holds them.
    """
    period = None
    for y in years:
        start = dt.datetime(y, month, 1)
        end = dt.datetime(y + (month == 12), month % 12 + 1, 1)
        p = _in_period(start.isoformat(), end.isoformat())
        period = p if period is None else period | p
    tip_ratio = (F.col("tip_amount") / F.col("fare_amount")).cast(EXACT)
    return (
        trips.where(R.billable() & period)
        .groupBy(F.year(R.PICKUP).cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            exact_mean_rounded("trip_distance").alias("avg_distance_miles"),
            exact_mean_rounded("fare_amount").alias("avg_fare_usd"),
            F.round(F.avg(tip_ratio) * 100, 2).cast("double").alias("avg_tip_pct"),
            exact_sum_rounded("total_amount").alias("total_revenue_usd"),
        )
        .orderBy("year")
    )


def year_over_year_january(trips: DataFrame) -> DataFrame:
    """January 2015 against January 2016."""
    return year_over_year(trips, 1, (2015, 2016))


def monthly_trend(trips: DataFrame, year: int = 2016) -> DataFrame:
    """Billable trips, mean fare and mean distance per pickup month of one year."""
    return (
        trips.where(R.billable() & _in_period(f"{year}-01-01", f"{year + 1}-01-01"))
        .groupBy(F.month(R.PICKUP).cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            exact_mean_rounded("fare_amount").alias("avg_fare_usd"),
            exact_mean_rounded("trip_distance").alias("avg_distance_miles"),
        )
        .orderBy("month")
    )


def monthly_trend_2016(trips: DataFrame) -> DataFrame:
    return monthly_trend(trips, 2016)


def top_fare_hours(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup hours with the highest rounded mean fare among billable trips."""
    return (
        trips.where(R.billable())
        .groupBy(F.hour(R.PICKUP).cast("int").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_mean_rounded("fare_amount").alias("avg_fare_usd"),
            exact_mean_rounded("trip_distance").alias("avg_distance_miles"),
        )
        .orderBy(F.desc("avg_fare_usd"), F.asc("hour_of_day"))
        .limit(k)
    )


# ------------------------------------------------------------------ quality breakdowns


def trip_quality_scan(trips: DataFrame) -> DataFrame:
    """Trips hitting each of the six quality rules, with their share of all trips; one scan."""
    rules = R.trip_quality_rules()
    wide = trips.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(p).alias(name) for name, p in rules]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("matching_rows")) for name, _ in rules]
    )
    return wide.select(F.inline(rows), "_n").select(
        "rule", "matching_rows", ratio_pct(F.col("matching_rows"), F.col("_n")).alias("pct_of_all")
    )


def trip_quality_by_vendor_month(trips: DataFrame) -> DataFrame:
    """Each quality rule counted per source file month and vendor.

    Needs ``source_month`` (read the trips with ``with_source_month=True``).
    """
    return trips.groupBy("source_month", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(p).alias(name) for name, p in R.trip_quality_rules()]
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from the month of the file that holds them."""
    p = F.col(R.PICKUP)
    pm = F.when(p.isNotNull(), F.format_string("%04d-%02d", F.year(p), F.month(p)))
    return (
        trips.select("source_month", pm.alias("pickup_month"))
        .where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("source_month")))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def same_zone_trips(trips: DataFrame) -> DataFrame:
    """Trips starting and ending in the same zone, per zone, with zero-distance counts."""
    return (
        trips.where(F.col("PULocationID") == F.col("DOLocationID"))
        .groupBy(F.col("PULocationID").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
            F.count_if(R.zero_distance_paid()).alias("paid_zero_distance"),
        )
    )


def pickup_zone_demand(trips: DataFrame) -> DataFrame:
    """Trips, billable trips, revenue and mean billable fare per pickup zone."""
    bill = R.billable()
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(bill).alias("billable_trips"),
        exact_sum_rounded("total_amount").alias("revenue"),
        exact_mean_rounded(F.when(bill, F.col("fare_amount"))).alias("avg_fare"),
    )


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour of day, the demand heat map."""
    return trips.groupBy("PULocationID", F.hour(R.PICKUP).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def year_over_year_by_zone(trips: DataFrame) -> DataFrame:
    """Billable January trips and revenue per pickup zone in 2015 and 2016, and the change."""
    in15 = _in_period("2015-01-01", "2015-02-01")
    in16 = _in_period("2016-01-01", "2016-02-01")
    total = F.col("total_amount").cast(EXACT)
    return (
        trips.where(R.billable() & (in15 | in16))
        .groupBy("PULocationID")
        .agg(
            F.count_if(in15).alias("trips_2015"),
            F.count_if(in16).alias("trips_2016"),
            F.coalesce(F.round(F.sum(F.when(in15, total)), 2), F.lit(0)).cast("double").alias("revenue_2015"),
            F.coalesce(F.round(F.sum(F.when(in16, total)), 2), F.lit(0)).cast("double").alias("revenue_2016"),
        )
        .withColumn(
            "trips_change_pct",
            ratio_pct(F.col("trips_2016") - F.col("trips_2015"), F.col("trips_2015")),
        )
    )


def zone_pair_demand(trips: DataFrame) -> DataFrame:
    """Trips, billable trips and revenue per (pickup zone, drop-off zone): the origin-destination matrix.

    Partial aggregation on each partition keeps a dominant pickup zone from reaching one task
    with more than one row per drop-off zone per partition.
    """
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(R.billable()).alias("billable_trips"),
        exact_sum_rounded("total_amount").alias("revenue"),
    )


def vendor_hourly_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Revenue per mile (sum of totals over sum of distances) per vendor and pickup hour.

    Same trip filter as ``fare_per_mile_by_vendor``; shows whether a gap between vendors holds
    at every hour or comes from a few outlier trips.
    """
    return (
        trips.where(_positive("trip_distance") & _positive("total_amount"))
        .groupBy("VendorID", F.hour(R.PICKUP).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            ratio_of_sums_rounded("total_amount", "trip_distance").alias("fare_per_mile"),
        )
    )


# ------------------------------------------------------------------ reports on cleaned trips


def clean_fare_per_mile_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor over cleaned trips: mean per-trip fare per mile beside the ratio of sums."""
    return (
        clean_trips(trips)
        .groupBy("VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_mean_rounded("fare_per_mile").alias("avg_fare_per_mile"),
            ratio_of_sums_rounded("total_amount", "trip_distance").alias("ratio_of_sums"),
        )
    )


def daily_revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Cleaned-trip revenue per pickup date and payment type."""
    return (
        clean_trips(trips)
        .groupBy(F.col(R.PICKUP).cast("date").alias("pickup_date"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum_rounded("fare_amount").alias("fare_sum"),
            exact_sum_rounded("tip_amount").alias("tip_sum"),
            exact_sum_rounded("total_amount").alias("total_sum"),
        )
    )


def cleaned_hourly_profile(trips: DataFrame) -> DataFrame:
    """Cleaned trips per year, month and pickup hour: trips, mean duration, mean fare per mile."""
    return (
        clean_trips(trips)
        .groupBy("pickup_year", "pickup_month", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_mean_rounded("trip_duration_min").alias("avg_duration_min"),
            exact_mean_rounded("fare_per_mile").alias("avg_fare_per_mile"),
        )
    )


# ------------------------------------------------------------------ approximate quantiles


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Median, 90th and 99th percentiles of fare and distance per vendor (NaN excluded).

    ``percentile_approx`` keeps a fixed-size sketch per group and merges sketches across
    partitions, so memory does not grow with the rows of a vendor; each value returned is an
    input value whose rank is within ``1 / accuracy`` of the exact rank.
    """
    qs = [0.5, 0.9, 0.99]

    def clean(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    return (
        trips.groupBy("VendorID")
        .agg(
            F.percentile_approx(clean("fare_amount"), qs, accuracy).alias("_f"),
            F.percentile_approx(clean("trip_distance"), qs, accuracy).alias("_d"),
        )
        .select(
            "VendorID",
            *[F.col("_f")[i].alias(f"fare_p{int(q * 100)}") for i, q in enumerate(qs)],
            *[F.col("_d")[i].alias(f"dist_p{int(q * 100)}") for i, q in enumerate(qs)],
        )
    )


def approx_duration_quantiles_by_hour(trips: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Median and 95th percentile duration in seconds per pickup hour, for cleaned trips."""
    return (
        clean_trips(trips)
        .groupBy(F.col("pickup_hour").alias("hour"))
        .agg(F.percentile_approx(R.duration_seconds(), [0.5, 0.95], accuracy).alias("_q"))
        .select("hour", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))
    )


# ------------------------------------------------------------------ profiles


def duplicate_trip_records(trips: DataFrame) -> DataFrame:
    """Trip records sent more than once, identical in all 19 columns, with their copies."""
    return duplicate_records(_raw(trips))


def trip_summary_stats(trips: DataFrame) -> DataFrame:
    """Summary statistics of fare, distance, passengers, tip and total."""
    return summary_stats(
        trips, ["fare_amount", "trip_distance", "passenger_count", "tip_amount", "total_amount"]
    )


def trip_null_profile(trips: DataFrame) -> DataFrame:
    """NULLs per trip column, most first, with the column's type."""
    return null_profile(_raw(trips))


def trip_preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """A handful of raw trip rows."""
    return _raw(trips).limit(n)


def run_table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each monthly trip file, of all trips together and of the log."""
    tables = {trip_table_name(m): spark.read.parquet(p) for m, p in trip_month_paths(base_dir).items()}
    tables["all_trips"] = load_trips(spark, base_dir)
    tables["mobile_transactions"] = load_transactions(spark, base_dir)
    return table_shapes(tables)


# ------------------------------------------------------------------ runners

run_zero_distance_paid_trips = _on_trips(zero_distance_paid_trips)
run_zero_fare_trips = _on_trips(zero_fare_trips)
run_zero_passenger_trips = _on_trips(zero_passenger_trips)
run_stationary_paid_trips = _on_trips(stationary_paid_trips)
run_no_surcharge_trips = _on_trips(no_surcharge_trips)
run_short_trips = _on_trips(short_trips)
run_shortest_trips = _on_trips(shortest_trips)
run_cast_trip_types = _on_trips(cast_trip_types)
run_valid_trips = _on_trips(valid_trips)
run_trip_features = _on_trips(trip_features)
run_plausible_durations = _on_trips(plausible_durations)
run_trip_cleaning_audit = _on_trips(trip_cleaning_audit)
run_zero_passenger_by_vendor = _on_trips(zero_passenger_by_vendor)
run_no_surcharge_share = _on_trips(no_surcharge_share)
run_no_surcharge_by_hour = _on_trips(no_surcharge_by_hour)
run_fare_per_mile_by_vendor = _on_trips(fare_per_mile_by_vendor)
run_payment_type_mix = _on_trips(payment_type_mix)
run_trips_by_vendor = _on_trips(trips_by_vendor)
run_trips_by_hour = _on_trips(trips_by_hour)
run_year_over_year_january = _on_trips(year_over_year_january)
run_monthly_trend_2016 = _on_trips(monthly_trend_2016)
run_top_fare_hours = _on_trips(top_fare_hours)
run_trip_quality_scan = _on_trips(trip_quality_scan)
run_trip_quality_by_vendor_month = _on_trips(trip_quality_by_vendor_month, with_source_month=True)
run_out_of_month_trips = _on_trips(out_of_month_trips, with_source_month=True)
run_same_zone_trips = _on_trips(same_zone_trips)
run_pickup_zone_demand = _on_trips(pickup_zone_demand)
run_zone_hour_demand = _on_trips(zone_hour_demand)
run_year_over_year_by_zone = _on_trips(year_over_year_by_zone)
run_clean_fare_per_mile_by_vendor = _on_trips(clean_fare_per_mile_by_vendor)
run_daily_revenue_by_payment_type = _on_trips(daily_revenue_by_payment_type)
run_cleaned_hourly_profile = _on_trips(cleaned_hourly_profile)
run_approx_fare_quantiles = _on_trips(approx_fare_quantiles)
run_approx_duration_quantiles_by_hour = _on_trips(approx_duration_quantiles_by_hour)
run_trip_summary_stats = _on_trips(trip_summary_stats)
run_trip_null_profile = _on_trips(trip_null_profile)
run_trip_preview = _on_trips(trip_preview)
run_duplicate_trip_records = _on_trips(duplicate_trip_records)
run_zone_pair_demand = _on_trips(zone_pair_demand)
run_vendor_hourly_fare_per_mile = _on_trips(vendor_hourly_fare_per_mile)


# ------------------------------------------------------------------ outliers, tips and rejected trips


def _implausibly_long(max_mph: int) -> Column:
    """Distance above what ``max_mph`` covers in the trip's time, compared in exact decimals."""
    distance = F.col("trip_distance").try_cast("decimal(28,12)") * F.lit(3600).cast("decimal(4,0)")
    duration = R.duration_seconds()
    return (duration >= 0) & (distance > duration * max_mph)


def long_distance_outliers(trips: DataFrame, max_mph: int = 80) -> DataFrame:
    """Trips that would have needed more than ``max_mph``, with ``duration_seconds``.

    They inflate the miles of a vendor, and so lower its revenue per mile. Negative durations are
    clock errors and do not match.
    """
    return _raw(trips).where(_implausibly_long(max_mph)).withColumn("duration_seconds", R.duration_seconds())


def fare_per_mile_without_outliers(trips: DataFrame, max_mph: int = 80) -> DataFrame:
    """Revenue per mile per vendor over all trips, and without the implausibly long ones."""
    kept = ~F.coalesce(_implausibly_long(max_mph), F.lit(False))
    return (
        trips.where(_positive("trip_distance") & _positive("total_amount"))
        .groupBy("VendorID")
        .agg(
            ratio_of_sums_rounded("total_amount", "trip_distance").alias("fare_per_mile"),
            ratio_of_sums_rounded(
                F.when(kept, F.col("total_amount")), F.when(kept, F.col("trip_distance"))
            ).alias("without_outliers"),
        )
    )


def run_long_distance_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the outliers of the trips under ``base_dir`` and log their effect on each vendor."""
    trips = load_trips(spark, base_dir)
    for row in fare_per_mile_without_outliers(trips).collect():  # one row per vendor
        log.info("revenue per mile with and without outliers: %s", row.asDict())
    return long_distance_outliers(trips)


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Cleaned trips per payment type: how many were tipped, and the mean tip in percent of the fare."""
    ratio = (F.col("tip_amount") / F.col("fare_amount")).cast(EXACT)
    return (
        clean_trips(trips)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            F.round(F.avg(ratio) * 100, 2).cast("double").alias("avg_tip_pct"),
        )
    )


run_tip_rate_by_payment_type = _on_trips(tip_rate_by_payment_type)


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Trips that cleaning removes, with ``reasons``: every rule that each one breaks.

    A NULL in a tested column breaks its rule, so these and the cleaned trips are all trips.
    """
    broken = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in R.cleaning_rules()]
    return _raw(trips).withColumn("reasons", F.array_compact(F.array(*broken))).where(F.size("reasons") > 0)
