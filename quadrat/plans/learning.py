"""Machine learning models trained on trip data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.clock import to_epoch_seconds
from quadrat.functions.geometry import Box, Point, contains
from quadrat.functions.parsing import with_location, with_time
from quadrat.models.anomalies import score_pickups
from quadrat.models.centres import find_centres
from quadrat.models.demand import forecast_demand
from quadrat.models.duration import DurationModel
from quadrat.operators.search import within_rectangle
from quadrat.plans.hot_cells import DAILY_CUBE, STUDY_START
from quadrat.plans.tables import CITY_BOUNDS, Tables
from quadrat.workspace import as_table

LAST_TRAINING_DATE = date(2009, 3, 17)
MAX_RIDE_SECONDS = 3 * 3600


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 16 cluster centres of pickups in the city, independent of any grid or zones."""
    pickups = within_rectangle(
        Tables(spark, data_dir).pickups(timed=False), CITY_BOUNDS
    )
    return find_centres(pickups, k=16, tolerance=0.001)


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual pickups per cell for the last two weeks of the study period."""
    counts = DAILY_CUBE.count(Tables(spark, data_dir).pickups())
    forecast = forecast_demand(
        counts, DAILY_CUBE, (LAST_TRAINING_DATE - STUDY_START).days
    )
    forecast_date = F.date_add(F.lit(STUDY_START), "cz").alias("forecast_date")
    return forecast.select("cx", "cy", forecast_date, "actual", "predicted")


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on rides within the city and predict the held-out last two weeks."""
    rides = (
        with_time(Tables(spark, data_dir).rides(timed=True), "dropoff_time", "to_ts")
        .filter(contains(Box.from_corners(*CITY_BOUNDS), Point.of()))
        .filter(contains(Box.from_corners(*CITY_BOUNDS), Point.of("to_x", "to_y")))
        .withColumn("seconds", to_epoch_seconds("to_ts") - to_epoch_seconds("ts"))
        .filter(F.col("seconds").between(1, MAX_RIDE_SECONDS))
    )
    rides = as_table(rides.select("trip_id", "ts", "x", "y", "to_x", "to_y", "seconds"))
    is_training = F.col("ts").cast("date") <= LAST_TRAINING_DATE
    predictions = DurationModel.fit(rides.filter(is_training)).predict(
        rides.filter(~is_training)
    )
    return predictions.selectExpr(
        "trip_id", "seconds AS actual_seconds", "predicted_seconds"
    )


def pickup_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pickup anomaly score for each trip to detect bad coordinates and timestamps."""
    trips = with_location(Tables(spark, data_dir).raw("taxi_trips"), "pickup_point")
    return score_pickups(with_time(trips, "pickup_time"), "trip_id")
