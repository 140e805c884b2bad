"""Forecasts against later trips and a plain Python version. Rows that a test builds are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from faresight.plans import forecast
from faresight.plans.trips import clean_trips
from faresight.schemas import TRIP_SCHEMA
from faresight.sources.trips import load_trips
from tests.conftest import data_root

START = dt.datetime(2016, 3, 25)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_demand_forecast_beats_last_week(spark, folder):
    trips = load_trips(spark, os.path.join(data_root(), folder))
    table = forecast.zone_demand_forecast(trips, START).persist()
    errors = forecast.forecast_errors(table).first()
    assert errors.forecast <= 0.65 * errors.last_week
    picked = [(r[0], r[1].replace(minute=0, second=0)) for r in trips.select("PULocationID", "tpep_pickup_datetime").collect()]
    counts, zones = Counter(picked), {z for z, t in picked if t < START}
    rows = table.collect()
    assert {(r.PULocationID, r.pickup_hour) for r in rows} == {(z, START + dt.timedelta(hours=h)) for z in zones for h in range(168)}
    assert len(rows) == 168 * len(zones)
    for r in rows:
        assert r.forecast_trips >= 0 and r.actual_trips == counts[r.PULocationID, r.pickup_hour]
        assert r.last_week_trips == counts[r.PULocationID, r.pickup_hour - dt.timedelta(hours=168)]


def test_demand_forecast_of_a_steady_zone_and_of_none(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    assert forecast.zone_demand_forecast(empty, START).count() == 0
    hours = [START - dt.timedelta(days=7 * k, hours=-5) for k in range(1, 9) for _ in range(30)]
    rows = [tuple({"PULocationID": 1, "tpep_pickup_datetime": t}.get(f.name) for f in TRIP_SCHEMA) for t in hours]
    got = forecast.zone_demand_forecast(spark.createDataFrame(rows, TRIP_SCHEMA), START).collect()
    assert [(r.pickup_hour.hour, round(r.forecast_trips, 6)) for r in got if r.forecast_trips] == [(5, 30.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_durations_of_later_trips(spark, tmp_path, folder):
    trips = load_trips(spark, os.path.join(data_root(), folder))
    march, april = dt.datetime(2016, 3, 1), dt.datetime(2016, 4, 1)
    got = forecast.trip_duration_model(trips, str(tmp_path), march, april)
    assert got.error <= 0.55 * got.median_error
    later = clean_trips(trips).where("tpep_pickup_datetime >= '2016-03-01' and tpep_pickup_datetime < '2016-04-01'")
    assert got.predicted.where("predicted_min > 0").count() == later.count()
