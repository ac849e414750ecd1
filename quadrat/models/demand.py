"""Forecast each cell's daily demand from its level, weekly seasonality and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.operators.cube import Cube, build_time_series
from quadrat.workspace import materialise

# Prior strengths: the weekday event count and trend precision at which a cell's own estimate has
# the same weight as the prior (area-wide seasonality and zero trend, respectively).
SEASONALITY_PRIOR = 50
TREND_PRIOR = 30_000

# Cap daily counts at 1.5 times the cell's mean, plus three Poisson standard deviations, plus one.
SPIKE_LIMIT_SQL = "1.5D * mean + 3 * sqrt(mean) + 1"


def forecast_demand(counts: DataFrame, cube: Cube, last_known: int) -> DataFrame:
    """Return ``actual`` and ``predicted`` counts per cell and day ``cz`` after ``last_known``.

    The cube's time axis must be in dates. Only days up to ``last_known`` are used for training, and
    only cells with an event in that period are forecast. One-off spikes, such as event nights, are
    clipped first so they are not mistaken for weekly seasonality.
    """
    cell_window = Window.partitionBy("cx", "cy")
    weekday_window = Window.partitionBy("cx", "cy", "weekday")
    daily_counts = materialise(_clip_daily_counts(counts, cube, last_known))

    area_seasonality = daily_counts.groupBy("weekday").agg(
        F.sum("usual").alias("events"),
        F.sum(F.when(F.col("known"), F.col("level"))).alias("flat"),
    )
    area_seasonality = area_seasonality.selectExpr(
        "weekday",
        f"coalesce((events + {SEASONALITY_PRIOR}) / (flat + {SEASONALITY_PRIOR}), 1) AS rhythm",
    )
    observed = F.coalesce(
        F.sum("usual").over(weekday_window), F.lit(0)
    ) + SEASONALITY_PRIOR * F.col("rhythm")
    expected = (
        F.count("usual").over(weekday_window) * F.col("level") + SEASONALITY_PRIOR
    )

    baseline = F.col("steady")
    offset = F.col("cz") - (cube.z.first + last_known) / 2
    precision = F.sum(F.when(F.col("known"), baseline * offset * offset)).over(
        cell_window
    )
    trend = F.sum((F.col("usual") - baseline) * offset).over(cell_window) / (
        precision + TREND_PRIOR
    )
    return (
        daily_counts.join(F.broadcast(area_seasonality), "weekday")
        .withColumn("steady", F.col("level") * observed / expected)
        .withColumn(
            "predicted", F.greatest(baseline * (1 + trend * offset), F.lit(0.0))
        )
        .filter("NOT known")
        .select("cx", "cy", "cz", "actual", "predicted")
    )


def _clip_daily_counts(counts: DataFrame, cube: Cube, last_known: int) -> DataFrame:
    """Return each cell and day with its clipped training count ``usual`` and cell mean ``level``."""
    return (
        build_time_series(counts, cube)
        .selectExpr("cx", "cy", "posexplode(series) AS (position, actual)")
        .selectExpr("*", f"position + {cube.z.first} AS cz", "position % 7 AS weekday")
        .selectExpr("*", f"cz <= {last_known} AS known")
        .selectExpr(
            "*", "avg(if(known, actual, NULL)) OVER (PARTITION BY cx, cy) AS mean"
        )
        .filter("mean > 0")
        .selectExpr("*", f"if(known, least(actual, {SPIKE_LIMIT_SQL}), NULL) AS usual")
        .selectExpr(
            "* EXCEPT (position, mean)",
            "avg(usual) OVER (PARTITION BY cx, cy) AS level",
        )
    )
