"""Trip patterns against plain Python versions. Rows that a test builds are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from faresight.plans import trip_patterns as P
from faresight.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from faresight.sources.trips import load_trips
from tests.conftest import assert_rows_match, data_root


def _trip(pickup=0, minutes=5.0, total=10.0, **more):
    start = dt.datetime(2016, 1, 5, 8) + dt.timedelta(seconds=pickup)
    row = dict.fromkeys(TRIP_COLUMNS) | {
        "VendorID": 1, "PULocationID": 7, "DOLocationID": 8, "payment_type": 1, "trip_distance": 1.0, "fare_amount": 8.0,
        "passenger_count": 1, "extra": 0.5, "mta_tax": 0.5, "total_amount": total,
        "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes),
    }
    return tuple((row | more)[c] for c in TRIP_COLUMNS)


@pytest.fixture(params=["odd", "sf0.001", "built"])
def trips(request, spark):
    if request.param != "built":
        return load_trips(spark, os.path.join(data_root(), request.param), with_source_month=True)
    rows = [
        _trip(), _trip(), _trip(RatecodeID=1), _trip(60, 5.0, 11.0), _trip(61, 4.9), _trip(59, 7.0), _trip(120, 4.0, 10.004),
        _trip(-1, 5.0, 9.0), _trip(-1, 5.0, 8.99), _trip(30, VendorID=2), _trip(30, store_and_fwd_flag="Y"), _trip(30),
        _trip(5000, 0.5, trip_distance=0.0, extra=0.0, mta_tax=0.0), _trip(9000, 0.2, fare_amount=0.0, passenger_count=0),
        _trip(-400_000_000, total=2.5, trip_distance=-0.5),
    ]
    months = ["2015-01", "2016-01", "2016-02"]
    schema = TRIP_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source_month string"
    return spark.createDataFrame([(*r, months[i % 3]) for i, r in enumerate(rows)], schema)


def test_subtotals(trips):
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in trips.collect():
        if r.fare_amount > 0 and r.trip_distance > 0:
            key = (r.tpep_pickup_datetime.strftime("%Y-%m"), r.VendorID, r.payment_type)
            for keep in itertools.product([True, False], repeat=3):
                total = want[tuple(k if x else None for k, x in zip(key, keep))]
                total[0] += 1
                total[1] += Decimal(repr(r.total_amount))
    want = [(*k, n, float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))) for k, (n, x) in want.items()]
    assert_rows_match([tuple(r) for r in P.trip_revenue_rollup(trips).collect()], want)


def test_faults_that_occur_together(trips):
    rows = trips.collect()
    found, single = Counter(), Counter()
    for r in rows:
        seconds = (r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds()
        paid = r.trip_distance == 0 and r.total_amount > 0
        rules = {
            "no_surcharge": r.extra == 0 and r.mta_tax == 0,
            "short_duration": 0 <= seconds < 60,
            "stationary_paid": paid and (r.passenger_count or 0) > 0,
            "zero_distance_paid": paid,
            "zero_fare": r.fare_amount == 0 and r.trip_distance > 0,
            "zero_passengers": r.passenger_count == 0,
        }
        hit = [name for name, is_hit in rules.items() if is_hit]
        single.update(hit)
        found.update(s for size in range(2, 7) for s in itertools.combinations(hit, size))
    n = len(rows)
    want = [(list(s), k, k / n, k / n / math.prod(single[x] / n for x in s)) for s, k in found.items()]
    assert_rows_match([tuple(r) for r in P.trip_fault_patterns(trips).collect()], want)


def test_drift_of_months(trips):
    def bin_of(v):
        if isinstance(v, dt.datetime):
            return v.hour
        return math.floor(v) if isinstance(v, float) else v

    counts, sizes = defaultdict(Counter), Counter()
    for r in trips.collect():
        sizes[r.source_month] += 1
        for c in TRIP_COLUMNS:
            counts[r.source_month, c][bin_of(r[c])] += 1
    want = []
    for month, c in counts:
        if month != "2015-01":
            drift = 0.0
            for b in {*counts[month, c], *counts["2015-01", c]}:
                p, q = counts[month, c][b] / sizes[month], counts["2015-01", c][b] / sizes["2015-01"]
                drift += sum(x * math.log2(2 * x / (p + q)) / 2 for x in (p, q) if x)
            want.append((month, c, drift))
    assert_rows_match([tuple(r) for r in P.month_drift_profile(trips).collect()], want)


def test_records_that_are_almost_the_same(trips):
    groups = defaultdict(list)
    for r in {tuple(r[c] for c in TRIP_COLUMNS) for r in trips.collect()}:
        row = dict(zip(TRIP_COLUMNS, r))
        groups[row["VendorID"], row["PULocationID"], row["DOLocationID"]].append(
            (row["tpep_pickup_datetime"], row["tpep_dropoff_datetime"], row["total_amount"])
        )
    cents = lambda x: int((Decimal(repr(x)) * 100).to_integral_value(ROUND_HALF_UP))
    want = [
        (*key, *a, *b)
        for key, rows in groups.items()
        for a, b in itertools.combinations(sorted(rows), 2)
        if abs(a[0] - b[0]).total_seconds() <= 60
        and abs(a[1] - b[1]).total_seconds() <= 60
        and abs(cents(a[2]) - cents(b[2])) <= 100
    ]
    got = [tuple(r) for r in P.near_duplicate_trips(trips).collect()]
    assert_rows_match(got, want)
