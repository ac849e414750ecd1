"""Test that approximate results are within their stated error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from quadrat.operators import nearest
from quadrat.operators.estimates import (
    estimate_pair_count,
    estimate_zone_counts,
    find_frequent_locations,
    sample_points,
    required_sample_size,
)
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.zones import Zones
from quadrat.plans import estimates, neighbours, spatial_queries, zones
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables
from tests.comparison import fetch_rows
from tests.samples import BOX_SCHEMA, gap, create_df_with_ids, rows

RIDES_BY_ZONE_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT zone_id, list({sql.distance_to("to_x", "to_y")}),
       count(DISTINCT (floor(to_x / 1e-3), floor(to_y / 1e-3)))
FROM zones r JOIN located p ON {sql.CONTAINS} WHERE to_x IS NOT NULL GROUP BY zone_id ORDER BY zone_id
"""


def test_join_size_estimates_are_within_tolerance(spark, data_dir):
    exact_queries = {
        "range_join": spatial_queries.RANGE_JOIN_SQL,
        "distance_join": spatial_queries.DISTANCE_JOIN_SQL,
        "distance_self_join": spatial_queries.DISTANCE_SELF_JOIN_SQL,
    }
    exact_sizes = {
        name: len(fetch_rows(statement, data_dir))
        for name, statement in exact_queries.items()
    }
    assert dict(rows(estimates.approx_join_size(spark, data_dir))) == pytest.approx(
        exact_sizes, rel=0.1
    )


def test_skewed_join_size_is_estimated_by_sampling(spark):
    points_df = spark.range(60_000).selectExpr(
        "id AS point_id", "if(id % 3 = 0, 0D, id) AS x", "0D AS y"
    )
    exact = 20_000**2 + 40_000
    estimate = estimate_pair_count(
        SpatialJoin.within(points_df, points_df, 0.1), relative_error=0.1
    )
    assert estimate != exact and estimate == pytest.approx(exact, rel=0.1)


def test_sample_reaches_min_size_when_most_records_are_invalid(spark):
    def parse(df):
        return df.filter("id < 5000").selectExpr("double(id) AS x", "0D AS y")

    sample = sample_points(spark.range(100_000), parse, at_least=1000)
    assert sample.size >= 1000 and sample.rate < 1


def test_zone_count_estimates_are_within_tolerance(spark, large_data_dir):
    densities = fetch_rows(zones.ZONE_DENSITY_SQL, large_data_dir)
    exact = {zone: (n, share) for zone, n, *_, share in densities}
    total = max(n / share for n, share in exact.values() if n)
    estimated_counts = dict(rows(estimates.approx_hot_zones(spark, large_data_dir)))
    assert estimated_counts.keys() == exact.keys()
    assert all(
        abs(estimated_counts[zone] - n) <= 0.05 * n + 0.001 * total
        for zone, (n, _) in exact.items()
    )


def test_frequent_locations_match_exact_counts(spark, large_data_dir):
    location_counts = Counter(
        fetch_rows(f"WITH {sql.TRIPS} SELECT x, y FROM located", large_data_dir)
    )
    min_count = location_counts.total() / 1000
    expected = sorted(
        (*location, n) for location, n in location_counts.items() if n >= min_count
    )
    assert rows(estimates.approx_frequent_locations(spark, large_data_dir)) == expected


def test_error_bounds_hold_at_low_sampling_rate(spark):
    num_rows = 5_000_000
    records_df = spark.range(num_rows)

    def parse(df):
        return df.selectExpr(
            "CASE WHEN id % 1000 < 3 THEN sign(id % 1000) ELSE id END x", "0D y"
        )

    sample = sample_points(records_df, parse, required_sample_size(0.05, 0.001))
    assert sample.rate < 0.05
    widths = [1000, 20_000, 100_000, 1_000_000]
    strip_zones = Zones(
        create_df_with_ids(
            spark, [(1000.0, 0.0, 999.0 + w, 1.0) for w in widths], BOX_SCHEMA
        )
    )
    for width, (_, estimate) in zip(
        widths, rows(estimate_zone_counts(strip_zones, sample))
    ):
        assert abs(estimate - 0.997 * width) <= 0.05 * 0.997 * width + 0.001 * num_rows
    assert rows(find_frequent_locations(records_df, parse, 0.001)) == [
        (0, 0, 5000),
        (1, 0, 10_000),
    ]


def test_approx_knn_join_returns_ranked_neighbours_with_high_recall(spark, data_dir):
    tables = Tables(spark, data_dir)
    sites, landmarks = (
        {i: location for i, *location in rows(points_df, "point_id", "x", "y")}
        for points_df in (tables.sites(), tables.landmarks())
    )
    exact = fetch_rows(neighbours.KNN_JOIN_SQL, data_dir)
    kth_distances = {site: distance for site, rank, _, distance in exact if rank == 5}
    actual = rows(estimates.approx_knn_join(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert len({(site, landmark) for site, _, landmark, _ in actual}) == len(actual)
    assert all(
        distance == gap(sites[site], landmarks[landmark])
        for site, _, landmark, distance in actual
    )
    assert sum(
        distance > kth_distances[site] for site, *_, distance in actual
    ) <= 0.05 * len(actual)


def test_approx_knn_join_has_high_recall_with_many_queries(spark, large_data_dir):
    landmarks_df = Tables(spark, large_data_dir).landmarks()
    queries_df = landmarks_df.selectExpr("point_id", "x + 0.013 AS x", "y - 0.007 AS y")
    exact_df = nearest.knn_join(queries_df, landmarks_df, 5)
    kth_distances = dict(rows(exact_df.filter("rank = 5"), "query_id", "distance"))
    actual = rows(
        nearest.approximate_knn_join(queries_df, landmarks_df, 5),
        "query_id",
        "distance",
    )
    assert Counter(query_id for query_id, _ in actual) == dict.fromkeys(
        kth_distances, 5
    )
    assert sum(
        distance > kth_distances[query_id] for query_id, distance in actual
    ) <= 0.04 * len(actual)


def test_zone_sketches_are_within_tolerance(spark, data_dir):
    for (
        (zone, distances, distinct_destinations),
        destinations_row,
        quantiles_row,
    ) in zip(
        fetch_rows(RIDES_BY_ZONE_SQL, data_dir),
        rows(estimates.approx_zone_destinations(spark, data_dir)),
        rows(estimates.approx_zone_trip_quantiles(spark, data_dir)),
        strict=True,
    ):
        assert destinations_row == (
            zone,
            len(distances),
            pytest.approx(distinct_destinations, rel=0.05, abs=2),
        )
        assert quantiles_row[:2] == (zone, len(distances))
        for quantile, value in zip((0.5, 0.9, 0.99), quantiles_row[2:]):
            assert value in distances
            assert np.mean(np.less(distances, value)) <= quantile + 0.01
            assert np.mean(np.less_equal(distances, value)) >= quantile - 0.01
