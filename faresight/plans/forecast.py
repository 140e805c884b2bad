"""Models learned from past trips: hourly demand per pickup zone, and how long a trip will take."""

from __future__ import annotations

import datetime as dt
import logging
import math
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.plans.trips import clean_trips
from faresight.sources.storage import work_dir
from faresight.sources.trips import load_trips

log = logging.getLogger(__name__)

WEEK_HOURS = 168
#: Weeks of history that a demand forecast averages.
FORECAST_WEEKS = 8
#: Trips that the expected weekly pattern counts for, against those seen in a zone and hour of the week.
PRIOR_TRIPS = 20


def _at(moment: dt.datetime) -> Column:
    """A zone-less timestamp; built from text so no session time zone applies."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _hours_since(start: dt.datetime, c: str = R.PICKUP) -> Column:
    return F.floor((F.unix_timestamp(c) - F.unix_timestamp(_at(start))) / 3600)


# ------------------------------------------------------------------ demand


def zone_demand_forecast(trips: DataFrame, start: dt.datetime, hours: int = WEEK_HOURS) -> DataFrame:
    """Forecast and actual trips for every pickup zone known before ``start`` and each of the next ``hours``.

    The forecast averages the same hour of the week over the last weeks. A zone with few trips in that hour
    leans on what its total and the city's weekly pattern let expect. Trips are counted per zone and hour
    first; everything after works on these counts, which grow with zones and not with trips.
    ``last_week_trips`` is the count of a week earlier, a simple forecast to compare with.
    """
    before = F.col("hour") < 0
    counts = trips.groupBy("PULocationID", _hours_since(start).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    history = counts.where(before & (F.col("hour") >= -FORECAST_WEEKS * WEEK_HOURS))
    week_hour = F.pmod("hour", F.lit(WEEK_HOURS)).alias("week_hour")
    seen = history.groupBy("PULocationID", week_hour).agg(F.sum("n").alias("seen"))
    pattern = history.groupBy(week_hour).agg(F.sum("n").alias("in_hour"))
    zones = counts.groupBy("PULocationID").agg(
        F.count_if(before).alias("known"),
        F.sum(F.when(before & (F.col("hour") >= -FORECAST_WEEKS * WEEK_HOURS), F.col("n")).otherwise(0)).alias("in_zone"),
    )
    grid = zones.where("known > 0").select(
        "PULocationID", "in_zone", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(hours - 1).cast("bigint"))).alias("hour")
    )
    total = history.agg(F.sum("n").alias("total"))
    actual = counts.where(F.col("hour").between(0, hours - 1)).withColumnRenamed("n", "actual_trips")
    last_week = counts.select("PULocationID", (F.col("hour") + WEEK_HOURS).alias("hour"), F.col("n").alias("last_week_trips"))
    expected = F.col("in_zone") * F.coalesce("in_hour", F.lit(0)) / F.col("total")  # over all weeks
    weight = F.lit(float(PRIOR_TRIPS))
    # ``expected`` counts for PRIOR_TRIPS trips, seen in as many weeks as it takes to expect them.
    mean = (F.coalesce("seen", F.lit(0)) + weight) / (FORECAST_WEEKS * (1 + weight / expected))
    joined = (
        grid.withColumn("week_hour", F.pmod("hour", F.lit(WEEK_HOURS)))
        .join(seen, ["PULocationID", "week_hour"], "left")
        .join(pattern, "week_hour", "left")
        .join(total, F.lit(True))  # a single row
        .join(actual, ["PULocationID", "hour"], "left")
        .join(last_week, ["PULocationID", "hour"], "left")
    )
    pickup_hour = _at(start) + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return joined.select(
        "PULocationID",
        pickup_hour.alias("pickup_hour"),
        F.when(expected > 0, mean).otherwise(F.lit(0.0)).alias("forecast_trips"),
        F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips"),
        F.coalesce("last_week_trips", F.lit(0)).cast("bigint").alias("last_week_trips"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Squared errors over all rows: ``forecast``, and ``last_week`` for repeating the week before."""

    def squared(c: str) -> Column:
        return F.sum((F.col(c) - F.col("actual_trips")) ** 2)

    return forecast.agg(squared("forecast_trips").alias("forecast"), squared("last_week_trips").alias("last_week"))


def run_zone_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the last week of March 2016 for the trips under ``base_dir``, and log the squared errors."""
    out = os.path.join(work_dir(spark, "zone_demand_forecast"), "forecast")
    zone_demand_forecast(load_trips(spark, base_dir), dt.datetime(2016, 3, 25)).write.parquet(out)
    table = spark.read.parquet(out)
    log.info("squared errors of the demand forecast: %s", forecast_errors(table).first().asDict())
    return table.drop("last_week_trips")


# ------------------------------------------------------------------ durations

#: Miles from which on a longer trip may gain or lose speed.
SPEED_CHANGES = (1, 2, 4, 8, 16, 32)
#: Meters record distances up to millions of miles; beyond this they say nothing about the duration.
MAX_MILES = 1000


def _known_at_start() -> dict[str, Column]:
    """What is known when a trip starts, as numbers; the distance stands for the planned route."""
    miles = F.log1p(F.least("trip_distance", F.lit(float(MAX_MILES))))
    changes = {f"beyond_{m}_miles": F.greatest(miles - math.log1p(m), F.lit(0.0)) for m in SPEED_CHANGES}
    angle = F.hour(R.PICKUP) * (2 * math.pi / 24)
    return {
        "log_miles": miles,
        **changes,
        "day_sine": F.sin(angle),
        "day_cosine": F.cos(angle),
        "weekend": F.dayofweek(R.PICKUP).isin(1, 7).cast("double"),
    }


@dataclass
class DurationModelResult:
    """Predictions for later trips, the saved model, and mean absolute errors in minutes."""

    predicted: DataFrame
    model_path: str
    error: float | None
    median_error: float | None


def trip_duration_model(trips: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> DurationModelResult:
    """Learn durations from cleaned trips that ended before ``start``; predict those picked up until ``end``.

    A linear model of the logarithm of the duration, which bends with the distance, needs one pass over the
    history. Its predictions are always positive and close to the median. It is saved under ``path``, with its error beside that of predicting the median
    duration of the history for every trip.
    """
    spark = trips.sparkSession
    features = _known_at_start()
    cleaned = clean_trips(trips).withColumns(features)
    history = cleaned.where(F.col(R.DROPOFF) < _at(start)).withColumn("label", F.log("trip_duration_min"))
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.001, solver="normal")
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), regression]).fit(history)
    fitted.write().overwrite().save(os.path.join(path, "model"))

    later = cleaned.where((F.col(R.PICKUP) >= _at(start)) & (F.col(R.PICKUP) < _at(end)))
    shown = [R.PICKUP, "PULocationID", "DOLocationID", "trip_distance", F.col("trip_duration_min").alias("actual_min")]
    PipelineModel.load(os.path.join(path, "model")).transform(later).select(
        *shown, F.exp("prediction").alias("predicted_min")
    ).write.mode("overwrite").parquet(os.path.join(path, "predicted"))
    predicted = spark.read.parquet(os.path.join(path, "predicted"))
    median = history.agg(F.percentile_approx("trip_duration_min", 0.5, 10_000)).first()[0]
    errors = predicted.agg(
        F.avg(F.abs(F.col("predicted_min") - F.col("actual_min"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("actual_min"))).alias("median"),
    ).first()
    spark.createDataFrame([tuple(errors)], "model double, median double").write.mode("overwrite").json(os.path.join(path, "errors"))
    log.info("mean absolute errors of trip durations in minutes: %s", errors.asDict())
    return DurationModelResult(predicted, os.path.join(path, "model"), errors["model"], errors["median"])


def run_trip_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict how long the trips of March 2016 under ``base_dir`` take, from the months before."""
    path = work_dir(spark, "trip_duration_model")
    return trip_duration_model(load_trips(spark, base_dir), path, dt.datetime(2016, 3, 1), dt.datetime(2016, 4, 1)).predicted
