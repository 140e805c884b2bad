"""Trip reports over combinations of columns: subtotals, faults that occur together, drift of the
monthly feed and records that were sent again with small corrections.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.functions.numeric import EXACT
from faresight.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from faresight.sources.trips import load_trips


def trip_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Billable trips and revenue by pickup month, vendor and payment type, with every subtotal.

    A column that a row sums over is NULL. Trips are summed once for each combination, and the
    subtotals are made of these sums, so the eight groupings do not multiply the trips.
    """
    month = F.substring(F.col(R.PICKUP).cast("string"), 1, 7).alias("pickup_month")
    keys = ["pickup_month", "VendorID", "payment_type"]
    sums = (
        trips.where(R.billable())
        .groupBy(month, "VendorID", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast(EXACT)).alias("revenue"))
    )
    return sums.cube(*keys).agg(
        F.sum("trips").alias("trips"), F.round(F.sum("revenue"), 2).cast("double").alias("revenue")
    )


def trip_fault_patterns(trips: DataFrame) -> DataFrame:
    """Sets of two or more data-quality faults that trips have together, with support and lift.

    Lift compares the share of trips with all of the faults to what independent faults would give.
    One scan counts the trips of each exact combination, at most 64 rows; every set is summed from these.
    """
    faults = dict(sorted(R.trip_quality_rules()))
    hits = {name: F.coalesce(rule, F.lit(False)).alias(name) for name, rule in faults.items()}
    exact = trips.groupBy(*hits.values()).agg(F.count(F.lit(1)).alias("n"))
    sets = [s for size in range(1, len(faults) + 1) for s in itertools.combinations(faults, size)]

    def trips_with(names: tuple[str, ...]) -> Column:
        return F.sum(F.when(_all_of([F.col(n) for n in names]), F.col("n")).otherwise(0))

    wide = exact.agg(F.sum("n").alias("all"), *[trips_with(s).alias("+".join(s)) for s in sets])

    rows = [
        F.struct(
            F.array(*map(F.lit, s)).alias("faults"),
            F.col("+".join(s)).alias("trips"),
            F.array(*s).alias("single"),  # trips with each of the faults
        )
        for s in sets
        if len(s) > 1
    ]
    found = wide.select("all", F.inline(F.array(*rows))).where(F.col("trips") > 0)
    by_chance = F.aggregate("single", F.lit(1.0), lambda share, n: share * n / F.col("all"))
    support = F.col("trips") / F.col("all")
    return found.select("faults", "trips", support.alias("support"), (support / by_chance).alias("lift"))


def _all_of(conditions: list[Column]) -> Column:
    """True where every condition is."""
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def _bin(name: str, kind: str) -> Column:
    """The histogram bin of a value, as text: whole numbers, hours of the day, or the text itself."""
    c = F.col(name)
    if kind == "string":
        return c
    if kind.startswith("timestamp"):
        return F.hour(c).cast("string")
    if kind == "double":
        whole = F.floor(c).cast("string")
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c.cast("string")).otherwise(whole)
    return c.cast("string")


def month_drift_profile(trips: DataFrame, reference: str = "2015-01") -> DataFrame:
    """How far each column's values in each month drifted from the month ``reference``.

    ``trips`` carry ``source_month``. The drift is the Jensen-Shannon divergence of the two histograms
    in bits, from 0 (equal shares) to 1 (no bin in common); NULL has a bin of its own. Counts are
    combined on each partition, so the shuffle moves a row for each bin, not for each trip.
    """
    kinds = {f.name: f.dataType.simpleString() for f in TRIP_SCHEMA.fields}
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), _bin(c, kinds[c]).alias("bin")) for c in TRIP_COLUMNS])
    keys = ["source_month", "column_name", "bin"]
    counts = trips.select("source_month", F.inline(values)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("source_month", "column_name").agg(F.sum("n").alias("rows"))
    shares = counts.join(sizes, ["source_month", "column_name"]).withColumn("share", F.col("n") / F.col("rows"))
    is_reference = F.col("source_month") == reference
    months = sizes.where(~is_reference).select("source_month", "column_name")
    # Every bin of the reference takes part in the comparison with every other month.
    then = shares.where(is_reference).drop("source_month").join(months, "column_name")
    both = (
        shares.where(~is_reference)
        .select(*keys, F.col("share").alias("p"), F.lit(0.0).alias("q"))
        .unionByName(then.select(*keys, F.lit(0.0).alias("p"), F.col("share").alias("q")))
        .groupBy(*keys)
        .agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    )

    def part(x: str) -> Column:
        return F.when(F.col(x) > 0, F.col(x) * F.log2(2 * F.col(x) / (F.col("p") + F.col("q")))).otherwise(0.0)

    drift = F.sum(part("p") + part("q")) / 2
    return both.groupBy("source_month", "column_name").agg(F.greatest(F.least(drift, F.lit(1.0)), F.lit(0.0)).alias("drift"))


def near_duplicate_trips(trips: DataFrame, seconds: int = 60, cents: int = 100) -> DataFrame:
    """Pairs of different trip records that are almost the same, each pair once.

    Vendor and zones are equal; pickup times, drop-off times and totals differ by at most the given
    tolerances. Pickup times are cut into intervals as long as the tolerance, so a record can only pair
    with one of its own or the next interval. It is looked up under both, and records meet in small groups.
    """
    records = trips.select(*TRIP_COLUMNS).distinct()
    zones = ["VendorID", "PULocationID", "DOLocationID"]
    start, end = F.unix_timestamp(R.PICKUP), F.unix_timestamp(R.DROPOFF)
    total = F.round(F.round("total_amount", 2) * 100).cast("bigint")
    # Records that agree in the columns shown are told apart by a hash of all columns.
    order = F.struct(R.PICKUP, R.DROPOFF, "total_amount", F.xxhash64(*TRIP_COLUMNS))
    slim = records.select(*zones, start.alias("start"), end.alias("end"), total.alias("cents"), order.alias("record"))
    slot = F.floor(F.col("start") / max(seconds, 1))
    first = slim.select(*zones, F.explode(F.array(slot, slot + 1)).alias("slot"), *[F.col(c).alias(f"first_{c}") for c in slim.columns[3:]])
    second = slim.withColumn("slot", slot)
    close = (
        (F.col("first_record") < F.col("record"))
        & (F.abs(F.col("start") - F.col("first_start")) <= seconds)
        & (F.abs(F.col("end") - F.col("first_end")) <= seconds)
        & (F.abs(F.col("cents") - F.col("first_cents")) <= cents)
    )
    pairs = first.join(second, [*zones, "slot"]).where(close)
    shown = [("pickup", R.PICKUP), ("dropoff", R.DROPOFF), ("total", "total_amount")]
    return pairs.select(
        *zones,
        *[F.col(f"first_record.{c}").alias(f"first_{name}") for name, c in shown],
        *[F.col(f"record.{c}").alias(f"second_{name}") for name, c in shown],
    )


# ------------------------------------------------------------------ runners


def run_trip_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and subtotals of the trips under ``base_dir``."""
    return trip_revenue_rollup(load_trips(spark, base_dir))


def run_trip_fault_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults that occur together on the trips under ``base_dir``."""
    return trip_fault_patterns(load_trips(spark, base_dir))


def run_month_drift_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the 2016 trip files under ``base_dir`` from January 2015."""
    return month_drift_profile(load_trips(spark, base_dir, with_source_month=True))


def run_near_duplicate_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips under ``base_dir`` that were likely sent again with corrections."""
    return near_duplicate_trips(load_trips(spark, base_dir))
