"""Spark SQL analyses over raw text columns, using the library's SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.sql import register_functions
from quadrat.operators.skew import fits_broadcast, measure_size_bytes
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables
from quadrat.workspace import as_table, materialise


def register_functions_and_views(
    spark: SparkSession, data_dir: str, *table_names: str
) -> None:
    """Register the SQL functions and create a temp view for each named table."""
    register_functions(spark)
    for name in table_names:
        Tables(spark, data_dir).raw(name).createOrReplaceTempView(name)


def sql_zone_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per zone, using grid cells as the join key to avoid a cross join."""
    register_functions_and_views(spark, data_dir, "city_zones", "taxi_trips")
    zone_cells = spark.sql("""
        SELECT zone_id, cell, if(inside, NULL, rect_text) AS border_of
        FROM (SELECT *, rect_cells(rect_text) AS cells FROM city_zones)
        LATERAL VIEW OUTER inline(cells) AS cell, inside
    """)
    zone_cells = materialise(zone_cells)
    join_hint = (
        "BROADCAST"
        if fits_broadcast(spark, measure_size_bytes(zone_cells))
        else "MERGE"
    )
    return spark.sql(
        f"""
        WITH dropoffs AS (SELECT strip_parens(dropoff_point) AS point FROM taxi_trips),
        dropoff_cells AS (
            SELECT point, cell
            FROM (SELECT point, point_cells(point) AS cells FROM dropoffs)
            LATERAL VIEW OUTER explode(cells) AS cell)
        SELECT /*+ {join_hint}(zone_cells) */ zone_id, count(*) AS n
        FROM dropoff_cells JOIN {{zone_cells}} AS zone_cells USING (cell)
        WHERE border_of IS NULL OR ST_Contains(border_of, point)
        GROUP BY zone_id
        """,
        zone_cells=zone_cells,
    )


ZONE_DROPOFFS_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT zone_id, count(*) AS n
FROM zones r JOIN (SELECT to_x AS x, to_y AS y FROM trips) p ON {sql.CONTAINS} GROUP BY zone_id
"""


def sql_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sites to landmarks within 0.1 degrees on grid cells, keeping both raw point strings.

    To mitigate skew, landmarks in dense cells are salted into buckets of about 1000 rows and nearby
    sites are replicated to every bucket, which spreads a dense area across many tasks.
    """
    register_functions_and_views(spark, data_dir, "sites", "landmarks")
    skewed_cells = spark.sql("""
        SELECT cell, ceil(count(*) / 1000) AS lanes
        FROM (SELECT point_cell(point_text, 0.1) AS cell FROM landmarks)
        GROUP BY cell HAVING lanes > 1
    """)
    return spark.sql(
        """
        WITH around_sites AS (
            SELECT site_id, point_text AS site_text, cell
            FROM (SELECT *, circle_cells(point_text, 0.1) AS cells FROM sites)
            LATERAL VIEW OUTER explode(cells) AS cell),
        site_lanes AS (
            SELECT site_id, site_text, cell, explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane
            FROM around_sites LEFT JOIN {full_cells} USING (cell)),
        landmark_lanes AS (
            SELECT landmark_id, point_text AS landmark_text, cell,
                   pmod(xxhash64(landmark_id), coalesce(lanes, 1)) AS lane
            FROM (SELECT *, point_cell(point_text, 0.1) AS cell FROM landmarks)
            LEFT JOIN {full_cells} USING (cell))
        SELECT site_id, landmark_id, site_text, landmark_text,
               ST_Distance(site_text, landmark_text) AS distance
        FROM site_lanes JOIN landmark_lanes USING (cell, lane)
        WHERE ST_Within(site_text, landmark_text, 0.1)
        """,
        full_cells=as_table(skewed_cells),
    )


DISTANCE_JOIN_SQL = f"""
WITH {sql.POINTS}, {sql.CENTRES}
SELECT site_id, landmark_id, c.point_text AS site_text, p.point_text AS landmark_text,
       {sql.distance("c", "p")} AS distance
FROM centres c, points p WHERE distance <= 0.1
"""


def sql_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose drop-off is within 0.01 degrees of their pickup."""
    register_functions_and_views(spark, data_dir, "taxi_trips")
    return spark.sql("""
        WITH ends AS (
            SELECT trip_id, strip_parens(pickup_point) AS pickup,
                   strip_parens(dropoff_point) AS dropoff
            FROM taxi_trips)
        SELECT trip_id, ST_Distance(pickup, dropoff) AS distance
        FROM ends
        WHERE ST_Within(pickup, dropoff, 0.01)
    """)


SHORT_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT trip_id, {sql.distance_to("to_x", "to_y")} AS distance FROM trips p WHERE distance <= 0.01
"""


def sql_cell_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to a space-time cell and flag whether the cell is in the study cube."""
    register_functions_and_views(spark, data_dir, "taxi_trips")
    return spark.sql("""
        WITH cells AS (
            SELECT trip_id, cell_x(pickup_point) AS cx, cell_y(pickup_point) AS cy,
                   cell_z(pickup_time) AS cz
            FROM taxi_trips)
        SELECT *, in_cube(-7450, -7370, 4050, 4090, 1, 31, cx, cy, cz) AS in_cube
        FROM cells
    """)


CELL_ASSIGNMENT_SQL = f"""
WITH {sql.TRIPS}
SELECT trip_id, cx, cy, day(ts) AS cz,
       coalesce({sql.IN_AREA} AND cz BETWEEN 1 AND 31, false) AS in_cube
FROM trips
"""
