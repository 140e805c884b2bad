"""Row predicates and derived columns of the two datasets.

Each data-quality rule is defined once as a ``Column`` so that its filter, its count and its
breakdowns cannot drift apart. Every predicate is NULL-safe in the SQL sense: a NULL in a tested
column makes the predicate NULL, which ``where`` and ``count_if`` treat as no match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faresight.functions.numeric import round_half_up

# ---------------------------------------------------------------- trips: derived values

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The cleaning rule's defaults: at most six passengers, durations below three hours.
MAX_PASSENGERS = 6
MAX_DURATION_MIN = 180
SHORT_TRIP_SECONDS = 60


def duration_seconds() -> Column:
    """Drop-off minus pickup in whole seconds, timestamps as stored (no time-zone shift)."""
    return F.unix_timestamp(F.col(DROPOFF)) - F.unix_timestamp(F.col(PICKUP))


def trip_duration_min() -> Column:
    """Duration in minutes rounded to hundredths, half away from zero; negative values stay.

    For whole seconds ``s``, ``s / 60`` in hundredths is ``10 * s / 6``, whose fraction is 0, 1/3
    or 2/3, never a half; rounding it half away from zero is therefore
    ``sign(s) * floor((10 * |s| + 3) / 6) / 100`` exactly. This integer form gives the same
    doubles as ``round(s / 60.0, 2)`` without a decimal conversion per row, which matters
    because the cleaning rule tests the value twice and then keeps it.
    """
    s = duration_seconds()
    return F.signum(s) * F.floor((F.abs(s) * 10 + 3) / 6) / 100


def fare_per_mile() -> Column:
    """Per-trip fare divided by distance, rounded to cents; NULL for a zero or NULL distance."""
    return round_half_up(F.try_divide(F.col("fare_amount"), F.col("trip_distance")), 2)


# ---------------------------------------------------------------- trips: quality rules

def zero_distance_paid() -> Column:
    return (F.col("trip_distance") == 0) & (F.col("total_amount") > 0)


def zero_fare() -> Column:
    return (F.col("fare_amount") == 0) & (F.col("trip_distance") > 0)


def zero_passengers() -> Column:
    return F.col("passenger_count") == 0


def short_duration(below_s: int = SHORT_TRIP_SECONDS) -> Column:
    d = duration_seconds()
    return (d >= 0) & (d < below_s)


def stationary_paid() -> Column:
    return zero_distance_paid() & (F.col("passenger_count") > 0)


def no_surcharge() -> Column:
    return (F.col("extra") == 0) & (F.col("mta_tax") == 0)


def billable() -> Column:
    """Trips that were charged a fare for distance driven."""
    return (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)


def valid_trip(max_passengers: int = MAX_PASSENGERS) -> Column:
    """Positive distance, fare and total, 1 to ``max_passengers`` passengers, both timestamps."""
    return (
        (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
        & F.col("passenger_count").between(1, max_passengers)
        & F.col(PICKUP).isNotNull()
        & F.col(DROPOFF).isNotNull()
    )


def plausible_duration(duration_min: Column | None = None, max_min: int = MAX_DURATION_MIN) -> Column:
    """Rounded duration strictly between 0 and ``max_min`` minutes."""
    d = trip_duration_min() if duration_min is None else duration_min
    return (d > 0) & (d < max_min)


def kept_by_cleaning(max_passengers: int = MAX_PASSENGERS, max_min: int = MAX_DURATION_MIN) -> Column:
    """The full cleaning rule: a valid trip with a plausible duration. NULL never passes."""
    return F.coalesce(valid_trip(max_passengers) & plausible_duration(max_min=max_min), F.lit(False))


def cleaning_rules() -> list[tuple[str, Column]]:
    """Name and predicate of each part of the cleaning rule, in report order."""
    return [
        ("distance", F.col("trip_distance") > 0),
        ("fare", F.col("fare_amount") > 0),
        ("total", F.col("total_amount") > 0),
        ("passengers", F.col("passenger_count").between(1, MAX_PASSENGERS)),
        ("duration", plausible_duration()),
    ]


# Names and predicates of the six trip data-quality rules, in report order.
def trip_quality_rules() -> list[tuple[str, Column]]:
    return [
        ("zero_distance_paid", zero_distance_paid()),
        ("zero_fare", zero_fare()),
        ("zero_passengers", zero_passengers()),
        ("short_duration", short_duration()),
        ("stationary_paid", stationary_paid()),
        ("no_surcharge", no_surcharge()),
    ]


# ---------------------------------------------------------------- transactions


def flag_value(name: str) -> Column:
    """A 0/1 label as int, whether it is stored as an integer or as a boolean."""
    return F.col(name).cast("int")


def is_fraud() -> Column:
    return flag_value("isFraud") == 1


def is_flagged() -> Column:
    return flag_value("isFlaggedFraud") == 1


def short_account_id(below: int = 5) -> Column:
    """Sender or recipient id shorter than ``below`` characters; a NULL id never matches."""
    return F.coalesce(F.length("nameOrig") < below, F.lit(False)) | F.coalesce(
        F.length("nameDest") < below, F.lit(False)
    )


def zero_amount() -> Column:
    return F.col("amount") == 0


def balance_consistent(tolerance: float = 0.01) -> Column:
    """Sender balance fell by the amount within ``tolerance``, in double arithmetic.

    Only the sender side is tested, whatever the type, so a correct deposit is inconsistent.
    NULL when any of the three columns is NULL.
    """
    gap = (F.col("oldbalanceOrg") - F.col("newbalanceOrig")) - F.col("amount")
    return F.abs(gap) < tolerance


def recipient_consistent(tolerance: float = 0.01) -> Column:
    """Recipient balance rose by the amount within ``tolerance``; NULL when any input is NULL."""
    gap = (F.col("newbalanceDest") - F.col("oldbalanceDest")) - F.col("amount")
    return F.abs(gap) < tolerance


def depletion_ratio() -> Column:
    """Share of the sender's balance a transaction takes: 0.0 for a zero balance, else a fraction."""
    old = F.col("oldbalanceOrg")
    amount = F.col("amount")
    return F.when(old == 0, F.lit(0.0)).otherwise(F.try_divide(amount, old))


def log_day() -> Column:
    """Day of the hourly log: steps 1 to 24 are day 1."""
    return (F.floor((F.col("step") - 1) / 24) + 1).cast("int")


def large_transfer(threshold: float = 200_000) -> Column:
    """The operator's stated alert rule: a TRANSFER above the threshold."""
    return (F.col("type") == "TRANSFER") & (F.col("amount") > threshold)
