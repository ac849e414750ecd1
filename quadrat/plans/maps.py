"""Pickup density maps and taxi stand placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.jobs.derived_tables import write_density_pyramid
from quadrat.operators import density
from quadrat.operators.cube import IndexRange
from quadrat.operators.placement import greedy_cover
from quadrat.operators.search import within_rectangle
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import CITY_BOUNDS, Tables, table_path
from quadrat.workspace import make_unique_path

BLOCK_SIZE = 0.001


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups at 11 nested map zoom levels and write the counts by level."""
    trips_path = table_path(data_dir, "taxi_trips")
    return write_density_pyramid(spark, trips_path, make_unique_path(spark, "pyramid"))


DENSITY_PYRAMID_SQL = f"""
WITH {sql.TRIPS}
SELECT level::INT AS level, floor(floor(x / 1e-3) / 2 ^ level)::BIGINT AS gx,
       floor(floor(y / 1e-3) / 2 ^ level)::BIGINT AS gy, count(*) AS n
FROM located, range(11) levels(level) GROUP BY ALL
"""


def kernel_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density of pickups over the study area, dropping near-zero grid nodes."""
    surface = density.compute_kernel_density(
        _read_pickups(spark, data_dir),
        step=0.002,
        bandwidth=0.005,
        columns=IndexRange(-37250, -36851),
        rows=IndexRange(20250, 20449),
    )
    return surface.filter("heat > 0.001D")


KERNEL_DENSITY_MAP_SQL = f"""
WITH {sql.TRIPS},
nodes AS (
    SELECT floor(x / 2e-3)::BIGINT + i AS gx, floor(y / 2e-3)::BIGINT + j AS gy,
           {sql.distance_to("(gx + 5e-1) * 2e-3", "(gy + 5e-1) * 2e-3")} AS d
    FROM located p, range(-4, 5) across(i), range(-4, 5) up(j))
SELECT gx, gy, sum(pow(1 - pow(d / 5e-3, 2), 2)) AS heat FROM nodes
WHERE d < 5e-3 AND gx BETWEEN -37250 AND -36851 AND gy BETWEEN 20250 AND 20449
GROUP BY ALL HAVING heat > 1e-3
"""


def quadtree_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a city quadtree, splitting tiles with over 1/256 of the pickups down to depth 12."""
    pickups = _read_pickups(spark, data_dir)
    return density.build_quadtree(
        pickups, corner=(-74.5, 40.25), side=1.0, parts=256, max_depth=12
    )


QUADTREE_TILES_SQL = f"""
WITH {sql.TRIPS},
kept AS (FROM located WHERE x >= -74.5 AND x < -73.5 AND y >= 40.25 AND y < 41.25),
paths AS (
    SELECT trip_id, depth::INT AS depth, floor((x + 74.5) * 2 ^ depth)::BIGINT AS ix,
           floor((y - 40.25) * 2 ^ depth)::BIGINT AS iy,
           count(*) OVER (PARTITION BY depth, ix, iy) AS n
    FROM kept, range(13) depths(depth))
SELECT DISTINCT depth, ix, iy, n FROM paths
WHERE depth = 12 OR n * 256 <= (SELECT count(*) FROM kept)
QUALIFY depth = min(depth) OVER (PARTITION BY trip_id)
"""


def map_thinning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 weighted pickups per cell for plotting; sparse cells keep all their rows."""
    return density.sample_per_cell(
        _read_pickups(spark, data_dir), "trip_id", step=0.01, per_cell=20
    )


def stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily place 20 stands, each covering the most remaining pickups within two street blocks."""
    city_pickups = within_rectangle(_read_pickups(spark, data_dir), CITY_BOUNDS)
    return greedy_cover(
        density.count_points_per_cell(city_pickups, BLOCK_SIZE), picks=20, reach=2
    )


def _read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).pickups(timed=False)
