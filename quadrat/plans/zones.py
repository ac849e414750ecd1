"""Trip analyses by city zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.parsing import with_location
from quadrat.jobs.batch import parse_jobs, run_jobs
from quadrat.jobs.hot_spots import (
    HOT_CELL_SCHEMA,
    HOT_ZONE_SCHEMA,
    run_hot_zone_analysis,
)
from quadrat.operators import zones
from quadrat.operators.paths import compute_through_traffic
from quadrat.plans import plain_sql as sql
from quadrat.plans.hot_cells import HOT_CELL_ANALYSIS_SQL, MONTH_CUBE
from quadrat.plans.tables import Tables, table_path
from quadrat.sources.reports import read_report
from quadrat.workspace import make_unique_path


def hot_zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone rectangle, ordered by ``rect_text``, and write a CSV report."""
    trips_path = table_path(data_dir, "taxi_trips")
    zones_path = table_path(data_dir, "city_zones")
    return run_hot_zone_analysis(
        spark, trips_path, zones_path, make_unique_path(spark, "hot-zones")
    )


HOT_ZONE_ANALYSIS_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT row_number() OVER (ORDER BY rect_text)::INT AS position, rect_text, count(*) AS n
FROM zones r JOIN located p ON {sql.CONTAINS} GROUP BY rect_text
"""


def hotspot_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both hot-spot analyses through the CLI batch runner and read back their reports."""
    trips_path = table_path(data_dir, "taxi_trips")
    zones_path = table_path(data_dir, "city_zones")
    jobs = parse_jobs(
        ["hotcellanalysis", trips_path, "HotZoneAnalysis", trips_path, zones_path]
    )
    cell_report_path, zone_report_path = run_jobs(
        spark, f"{make_unique_path(spark, 'hot-spots')}/output", jobs
    )
    cell_report = read_report(spark, cell_report_path, HOT_CELL_SCHEMA).selectExpr(
        "0", "int(position)", "concat_ws(',', cx, cy, cz)", "bigint(NULL)"
    )
    zone_report = read_report(spark, zone_report_path, HOT_ZONE_SCHEMA).selectExpr(
        "1", "int(position)", "rect_text", "n"
    )
    return cell_report.union(zone_report).toDF("job_index", "position", "item", "n")


HOTSPOT_BATCH_SQL = f"""
SELECT 0 AS job_index, rank AS position, concat_ws(',', cx, cy, cz) AS item, NULL::BIGINT AS n
FROM ({HOT_CELL_ANALYSIS_SQL})
UNION ALL SELECT 1, * FROM ({HOT_ZONE_ANALYSIS_SQL})
"""


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pickups per square degree to normalise for zone size."""
    tables = Tables(spark, data_dir)
    return zones.compute_densities(tables.zones(), tables.pickups(timed=False))


ZONE_DENSITY_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT zone_id, count(trip_id) AS n, (max_x - min_x) * (max_y - min_y) AS area,
       n / nullif(area, 0) AS density, n / (SELECT nullif(count(*), 0) FROM located) AS share
FROM zones r LEFT JOIN located p ON {sql.CONTAINS} GROUP BY zone_id, area
"""


def zone_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten zones by pickup count, with their previous-day counts."""
    tables = Tables(spark, data_dir)
    return zones.daily_top_k(tables.zones(), tables.pickups())


ZONE_DAILY_TOP_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES},
daily AS MATERIALIZED (
    SELECT zone_id, ts::DATE AS pickup_date, count(*) AS n
    FROM zones r JOIN pickups p ON {sql.CONTAINS} GROUP BY ALL)
SELECT a.pickup_date,
       row_number() OVER (PARTITION BY a.pickup_date ORDER BY a.n DESC, a.zone_id)::INT AS rank,
       a.zone_id, a.n, coalesce(b.n, 0) AS previous_n
FROM daily a LEFT JOIN daily b ON b.zone_id = a.zone_id AND b.pickup_date = a.pickup_date - 1
QUALIFY rank <= 10
"""


def trip_zone_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each trip's pickup and drop-off with the smallest containing zone."""
    tables = Tables(spark, data_dir)
    with_pickup = with_location(tables.raw("taxi_trips"), "pickup_point")
    trips = with_location(with_pickup, "dropoff_point", "to_x", "to_y")
    endpoint_columns = {
        "pickup_zone_id": ("x", "y"),
        "dropoff_zone_id": ("to_x", "to_y"),
    }
    tagged_trips = zones.with_smallest_zone(
        tables.zones(),
        trips.select("trip_id", "x", "y", "to_x", "to_y"),
        endpoint_columns,
    )
    return tagged_trips.select("trip_id", *endpoint_columns)


TRIP_ZONE_TAGGING_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES},
smallest AS MATERIALIZED (
    SELECT x, y, first(zone_id ORDER BY (max_x - min_x) * (max_y - min_y), zone_id) AS zone_id
    FROM (SELECT x, y FROM trips UNION SELECT to_x, to_y FROM trips) p JOIN zones r ON {sql.CONTAINS}
    GROUP BY x, y)
SELECT trip_id, a.zone_id AS pickup_zone_id, b.zone_id AS dropoff_zone_id
FROM trips t
LEFT JOIN smallest a ON a.x = t.x AND a.y = t.y
LEFT JOIN smallest b ON b.x = t.to_x AND b.y = t.to_y
"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone origin-destination matrix with each flow's mean straight-line distance."""
    tables = Tables(spark, data_dir)
    return zones.compute_flows(tables.zones(), tables.rides())


ZONE_FLOWS_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT r.zone_id AS from_zone_id, e.zone_id AS to_zone_id, count(*) AS n,
       avg({sql.distance_to("to_x", "to_y")}) AS mean_distance
FROM located p JOIN zones r ON {sql.CONTAINS}
JOIN zones e ON to_x BETWEEN e.min_x AND e.max_x AND to_y BETWEEN e.min_y AND e.max_y
GROUP BY ALL
"""


def zone_hot_cell_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's total pickups and those in statistically significant hot cells."""
    tables = Tables(spark, data_dir)
    return zones.hot_cell_overlay(tables.zones(), tables.pickups(), MONTH_CUBE)


ZONE_HOT_CELL_OVERLAY_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}, {sql.scored_cells()},
marked AS MATERIALIZED (
    SELECT x, y, CASE WHEN z >= 1.96 THEN rank END AS hot_cell
    FROM pickups p JOIN scored c ON c.cx = p.cx AND c.cy = p.cy AND c.cz = day(ts))
SELECT zone_id, count(x) AS pickups, count(hot_cell) AS hot_pickups,
       count(DISTINCT hot_cell) AS hot_cells
FROM zones r LEFT JOIN marked p ON {sql.CONTAINS} GROUP BY zone_id
"""


def zone_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study-area rides whose straight-line paths intersect or pass through each zone."""
    rides = Tables(spark, data_dir).rides()
    study_area_rides = rides.filter(
        MONTH_CUBE.covers("x", "y") & MONTH_CUBE.covers("to_x", "to_y")
    )
    return compute_through_traffic(Tables(spark, data_dir).zones(), study_area_rides)


ZONE_THROUGH_TRAFFIC_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES},
paths AS (
    SELECT x, y, to_x, to_y, to_x - x AS dx, to_y - y AS dy FROM located
    WHERE {sql.IN_AREA} AND floor(to_x / 1e-2) BETWEEN -7450 AND -7370
      AND floor(to_y / 1e-2) BETWEEN 4050 AND 4090),
near AS (
    SELECT zone_id, sqrt(dx * dx + dy * dy) AS length,
           [dx * (min_y - y) - dy * (min_x - x), dx * (min_y - y) - dy * (max_x - x),
            dx * (max_y - y) - dy * (min_x - x), dx * (max_y - y) - dy * (max_x - x)] AS sides,
           [(min_x - x) / nullif(dx, 0), (max_x - x) / nullif(dx, 0)] AS across,
           [(min_y - y) / nullif(dy, 0), (max_y - y) / nullif(dy, 0)] AS up,
           ({sql.CONTAINS}) OR to_x BETWEEN min_x AND max_x AND to_y BETWEEN min_y AND max_y AS stops
    FROM zones r JOIN paths p
      ON least(x, to_x) <= max_x AND min_x <= greatest(x, to_x)
     AND least(y, to_y) <= max_y AND min_y <= greatest(y, to_y)),
met AS (FROM near WHERE list_min(sides) <= 0 AND list_max(sides) >= 0)
SELECT zone_id, count(length) AS n, count(*) FILTER (NOT stops) AS passing,
       coalesce(sum(length * greatest(0, least(1, list_max(across), list_max(up))
                                         - greatest(0, list_min(across), list_min(up)))), 0)
           AS path_length
FROM zones LEFT JOIN met USING (zone_id) GROUP BY zone_id
"""
