"""Approximate queries with known error bounds, at a fraction of the cost of exact queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrat.operators import estimates, zones
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.nearest import approximate_knn_join
from quadrat.plans.neighbours import NUM_NEIGHBOURS
from quadrat.plans.spatial_queries import JOIN_RADIUS
from quadrat.plans.tables import Tables
from quadrat.sources.records import POINTS, RECTANGLES, read_materialized, valid_pickups
from quadrat.workspace import create_small_df

pickup_locations = partial(valid_pickups, timed=False)


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each of the three spatial joins to within 10%."""
    tables = Tables(spark, data_dir)
    landmarks, sites = (
        read_materialized(spark, tables.path(t), POINTS) for t in ("landmarks", "sites")
    )
    areas = read_materialized(spark, tables.path("postal_areas"), RECTANGLES)
    joins = {
        "range_join": SpatialJoin.in_rectangles(areas, landmarks),
        "distance_join": SpatialJoin.within(sites, landmarks, JOIN_RADIUS),
        "distance_self_join": SpatialJoin.within(landmarks, landmarks, JOIN_RADIUS),
    }
    join_sizes = [
        (name, estimates.estimate_pair_count(join, 0.1)) for name, join in joins.items()
    ]
    return create_small_df(spark, join_sizes, "join_name string, estimate long")


def approx_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pickups per zone from a sample, within 5% of the count plus 0.1% of all pickups."""
    tables = Tables(spark, data_dir)
    sample_size = estimates.required_sample_size(relative_error=0.05, share_error=0.001)
    sample = estimates.sample_points(
        tables.raw("taxi_trips"), pickup_locations, sample_size
    )
    return estimates.estimate_zone_counts(tables.zones(), sample)


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest landmarks per site; a few true neighbours may be missed."""
    tables = Tables(spark, data_dir)
    neighbours = approximate_knn_join(
        tables.sites(), tables.landmarks(), NUM_NEIGHBOURS
    )
    return neighbours.toDF("site_id", "rank", "landmark_id", "distance")


def approx_zone_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destination street blocks per origin zone."""
    tables = Tables(spark, data_dir)
    return zones.estimate_destinations(tables.zones(), tables.rides())


def approx_zone_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 straight-line trip length per origin zone."""
    tables = Tables(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return zones.estimate_length_quantiles(tables.zones(), tables.rides(), quantiles)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact coordinates with at least 0.1% of all pickups, such as stations and placeholders."""
    trips = Tables(spark, data_dir).raw("taxi_trips")
    frequent_locations = estimates.find_frequent_locations(
        trips, pickup_locations, share=0.001
    )
    return frequent_locations.withColumnRenamed("n", "estimate")
