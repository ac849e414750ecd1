"""Tests that evaluate the models on held-out data and against simple baselines."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from quadrat.models.anomalies import score_pickups
from quadrat.models.centres import find_centres
from quadrat.models.demand import forecast_demand
from quadrat.operators.cube import Cube, IndexRange
from quadrat.plans import learning
from quadrat.plans import plain_sql as sql
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.samples import COUNT_SCHEMA, POINTS, create_df_with_ids, rows

IN_CITY_PREDICATE = "{0}x BETWEEN -74.5 AND -73.7 AND {0}y BETWEEN 40.5 AND 40.9"


def squared_distances(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def test_centres_match_cluster_means_and_beat_busiest_cell_baseline(spark, data_dir):
    query = f"WITH {sql.TRIPS} SELECT x, y FROM located WHERE {IN_CITY_PREDICATE.format('')}"
    pickups = np.array(fetch_rows(query, data_dir))
    centres = rows(learning.pickup_centres(spark, data_dir))
    costs = squared_distances(pickups, np.array([centre[1:3] for centre in centres]))

    assert [centre[0] for centre in centres] == list(range(16))
    for centre, x, y, n, cost in centres:
        in_cluster = costs.argmin(axis=1) == centre
        assert (n, cost) == (
            in_cluster.sum(),
            pytest.approx(costs[in_cluster, centre].sum()),
        )
        assert np.hypot(*(pickups[in_cluster].mean(axis=0) - (x, y))) <= 0.001
    busiest_cells = Counter(map(tuple, np.floor(pickups / 0.01))).most_common(16)
    baseline_centres = (np.array([cell for cell, _ in busiest_cells]) + 0.5) * 0.01
    assert (
        costs.min(axis=1).sum()
        <= squared_distances(pickups, baseline_centres).min(axis=1).sum() / 5
    )


def test_each_distinct_point_gets_a_centre_when_fewer_than_k(spark):
    points = [(0.0, 0.0), (0.0, 1e-6), (1e-6, 0.0), (9.1, 9.3)]
    centres = find_centres(
        create_df_with_ids(spark, points * 3, POINTS), k=6, tolerance=0.001
    )
    assert rows(centres, "centre_id", "n") == [(0, 3), (1, 3), (2, 3), (3, 3)]


def test_forecast_beats_per_cell_mean_baseline(spark, large_data_dir):
    query = f"""
        WITH {sql.TRIPS} SELECT cx, cy, ts::DATE, count(*) FROM pickups
        WHERE {sql.IN_AREA} AND ts::DATE BETWEEN '2009-01-01' AND '2009-03-31' GROUP BY ALL"""
    daily_counts = {row[:3]: row[3] for row in fetch_rows(query, large_data_dir)}
    cell_means = Counter()
    for (cx, cy, day), n in daily_counts.items():
        if day <= learning.LAST_TRAINING_DATE:
            cell_means[cx, cy] += n / 76
    forecast = rows(learning.cell_demand_forecast(spark, large_data_dir))

    assert Counter(row[:2] for row in forecast) == dict.fromkeys(cell_means, 14)
    assert all(
        row[3] == daily_counts.get(row[:3], 0) and row[4] >= 0 for row in forecast
    )
    squared_error = sum((row[3] - row[4]) ** 2 for row in forecast)
    assert squared_error < 0.5 * sum(
        (row[3] - cell_means[row[:2]]) ** 2 for row in forecast
    )


def test_forecast_does_not_leak_future_data(spark):
    cube = Cube(x=IndexRange(0, 1), y=IndexRange(0, 1), z=IndexRange(0, 20))
    history = [(0, 0, day, 5 + day % 7) for day in range(14)]

    def predict(counts):
        forecast = forecast_demand(
            create_small_df(spark, counts, COUNT_SCHEMA), cube, last_known=13
        )
        return rows(forecast, "cx", "cy", "cz", "predicted")

    assert predict(history) == predict([*history, (0, 0, 15, 900), (1, 1, 16, 70)])


def test_trip_duration_model_beats_median_baseline(spark, data_dir):
    query = f"""
        WITH {sql.TRIPS}
        SELECT trip_id, epoch(to_ts - ts) AS seconds, ts < '2009-03-18' FROM pickups
        WHERE {IN_CITY_PREDICATE.format("")} AND {IN_CITY_PREDICATE.format("to_")} AND seconds BETWEEN 1 AND 10800
        ORDER BY trip_id"""
    valid_trips = fetch_rows(query, data_dir)
    predictions = rows(learning.trip_duration_model(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in valid_trips if not row[2]
    ]

    median = np.median(
        [seconds for _, seconds, is_training in valid_trips if is_training]
    )
    _, actual, predicted = np.array(predictions).T
    assert predicted.min() > 0
    assert np.abs(actual - predicted).mean() <= 0.35 * np.abs(actual - median).mean()


def test_invalid_locations_and_timestamps_get_highest_anomaly_scores(spark, data_dir):
    query = f"""
        WITH {sql.TRIPS}
        SELECT trip_id, coalesce(abs(x + 74) > 2 OR abs(y - 41) > 2 OR year(ts) != 2009, true)
        FROM trips"""
    is_invalid = dict(fetch_rows(query, data_dir))
    scores = dict(
        rows(
            learning.pickup_anomaly_scores(spark, data_dir), "trip_id", "anomaly_score"
        )
    )
    assert scores.keys() == is_invalid.keys()

    top_anomalies = sorted(scores, key=scores.get, reverse=True)[
        : sum(is_invalid.values())
    ]
    assert np.mean([is_invalid[trip_id] for trip_id in top_anomalies]) >= 0.95


def test_null_location_scores_higher_than_isolated_outlier(spark):
    points = [(None, None)] * 5 + [(50.0, 50.0)] + [(0.0, 0.0)] * 20
    pickups = [(*point, datetime(2009, 1, 1)) for point in points]
    scored = score_pickups(
        create_df_with_ids(spark, pickups, f"{POINTS}, ts timestamp_ntz"), "point_id"
    )
    bits = dict(rows(scored, "point_id", "place_bits"))
    assert (
        bits[0] == pytest.approx(-2 * np.log2(0.5 / 27)) and bits[0] > bits[5] > bits[6]
    )
