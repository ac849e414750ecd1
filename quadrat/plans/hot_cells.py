"""Hot spot analyses over the space-time cube of pickups."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.clock import hours_since
from quadrat.jobs.derived_tables import write_cell_counts
from quadrat.jobs.hot_spots import run_hot_cell_analysis
from quadrat.operators import hot_cells
from quadrat.operators.cube import CELL_COLUMNS, Cube, IndexRange, compute_moments
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables, table_path
from quadrat.workspace import materialise, make_unique_path

STUDY_START = date(2009, 1, 1)
STUDY_END = date(2009, 3, 31)

MONTH_CUBE = Cube()
YEAR_CUBE = Cube(z=IndexRange(1, 366), time_index=F.dayofyear)
DAILY_CUBE = MONTH_CUBE.by_date(STUDY_START, STUDY_END)
BLOCK_HOUR_CUBE = Cube(
    step=0.001,
    x=IndexRange(-74500, -73700),
    y=IndexRange(40500, 40900),
    z=IndexRange(0, 2159),
    time_index=partial(hours_since, STUDY_START),
)


def count_pickups_per_cell(
    spark: SparkSession, data_dir: str, cube: Cube = MONTH_CUBE
) -> DataFrame:
    """Count pickups per cell and materialise the result for analyses that read it repeatedly."""
    return materialise(cube.count(Tables(spark, data_dir).pickups()))


def hot_cell_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells by Getis-Ord score and write them to a CSV report."""
    trips_path = table_path(data_dir, "taxi_trips")
    return run_hot_cell_analysis(
        spark, trips_path, make_unique_path(spark, "hot-cells")
    )


HOT_CELL_ANALYSIS_SQL = f"""
WITH {sql.TRIPS}, {sql.scored_cells()}
SELECT rank, cx, cy, cz, score FROM scored WHERE rank <= 50
"""


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse cube of pickup counts that the hot spot analyses are based on."""
    return write_cell_counts(
        spark, table_path(data_dir, "taxi_trips"), make_unique_path(spark, "cube")
    )


CELL_COUNTS_SQL = f"""
WITH {sql.TRIPS}
SELECT cx, cy, day(ts) AS cz, count(*) AS n FROM pickups WHERE {sql.IN_AREA} GROUP BY ALL
"""


def cube_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, mean and standard deviation of pickups per cell, including empty cells."""
    return compute_moments(
        MONTH_CUBE.count(Tables(spark, data_dir).pickups()), MONTH_CUBE
    )


CUBE_MOMENTS_SQL = f"""
SELECT 102951::BIGINT AS cells, count(*) AS occupied, coalesce(sum(n), 0)::BIGINT AS total,
       coalesce(sum(n * n), 0)::DOUBLE AS sum_squares, total / cells AS mean,
       sqrt(sum_squares / cells - mean * mean) AS sd
FROM ({CELL_COUNTS_SQL})
"""


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood totals, the ranking score and the Gi* z-score of each non-empty cell."""
    return hot_cells.score_cells(count_pickups_per_cell(spark, data_dir), MONTH_CUBE)


GI_STAR_SCORES_SQL = f"""
WITH {sql.TRIPS}, {sql.scored_cells()}
SELECT cx, cy, cz, n, w::INT AS block_size, s AS block_sum, score, z FROM scored
"""


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells on a day-of-year axis, which keeps months distinct but contiguous."""
    return hot_cells.hottest_cells(
        count_pickups_per_cell(spark, data_dir, YEAR_CUBE), YEAR_CUBE
    )


HOT_CELLS_DAY_OF_YEAR_SQL = f"""
WITH {sql.TRIPS},
events AS (SELECT 0 AS part, cx, cy, dayofyear(ts) AS cz, 1 AS weight FROM pickups),
{sql.scored_cells("events", z=(1, 366))}
SELECT rank, cx, cy, cz, n, score FROM scored WHERE rank <= 50
"""


def hot_cells_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells for each calendar month in the archive, using a single scan."""
    group_cols = ["month_start"]
    pickups = (
        Tables(spark, data_dir)
        .pickups()
        .withColumn("month_start", F.trunc("ts", "month"))
    )
    counts = materialise(MONTH_CUBE.count(pickups, by=group_cols))
    return hot_cells.hottest_cells(counts, MONTH_CUBE, by=group_cols)


HOT_CELLS_BY_MONTH_SQL = f"""
WITH {sql.TRIPS},
events AS (
    SELECT date_trunc('month', ts)::DATE AS part, cx, cy, day(ts) AS cz, 1 AS weight FROM pickups),
{sql.scored_cells("events")}
SELECT part AS month_start, rank, cx, cy, cz, n, score FROM scored WHERE rank <= 50
"""


def hot_cells_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells for drop-offs weighted by passenger count."""
    dropoffs = Tables(spark, data_dir).dropoffs().filter("passengers >= 1")
    counts = materialise(MONTH_CUBE.count(dropoffs, weight="passengers"))
    return hot_cells.hottest_cells(counts, MONTH_CUBE)


HOT_CELLS_WEIGHTED_SQL = f"""
WITH {sql.TRIPS},
events AS (
    SELECT 0 AS part, floor(to_x / 1e-2)::BIGINT AS cx, floor(to_y / 1e-2)::BIGINT AS cy,
           day(to_ts) AS cz, passengers AS weight
    FROM trips WHERE passengers >= 1),
{sql.scored_cells("events")}
SELECT rank, cx, cy, cz, n, score FROM scored WHERE rank <= 50
"""


def fine_hourly_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the significant cells of a very sparse cube at street-block and hourly resolution."""
    counts = count_pickups_per_cell(spark, data_dir, BLOCK_HOUR_CUBE)
    return hot_cells.significant_cells(counts, BLOCK_HOUR_CUBE).select(
        *CELL_COLUMNS, "n", "block_sum", "z"
    )


FINE_HOURLY_HOT_SPOTS_SQL = f"""
WITH {sql.TRIPS},
events AS (
    SELECT 0 AS part, floor(x / 1e-3)::BIGINT AS cx, floor(y / 1e-3)::BIGINT AS cy,
           floor(epoch(ts - TIMESTAMP '2009-01-01') / 3600)::BIGINT AS cz, 1 AS weight
    FROM pickups),
{sql.scored_cells("events", x=(-74500, -73700), y=(40500, 40900), z=(0, 2159))}
SELECT cx, cy, cz, n, s AS block_sum, z FROM scored WHERE z >= 1.96
"""


def local_moran_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Local Moran's I for every cell to distinguish clusters from high and low outliers."""
    return hot_cells.local_moran(count_pickups_per_cell(spark, data_dir), MONTH_CUBE)


LOCAL_MORAN_OUTLIERS_SQL = f"""
WITH {sql.TRIPS}, {sql.scored_cells(empty_cells_too=True)}
SELECT cx, cy, cz, n, (s - n) / (w - 1) AS neighbour_mean,
       (n - mean) * (neighbour_mean - mean) / (sd * sd) AS local_i,
       if(n > mean, 'H', 'L') || if(neighbour_mean > mean, 'H', 'L') AS quadrant
FROM scored
"""


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells into regions so that each hot spot is reported once."""
    return hot_cells.merge_hot_cells(
        count_pickups_per_cell(spark, data_dir), MONTH_CUBE
    )


HOT_REGIONS_SQL = f"""
WITH RECURSIVE {sql.TRIPS}, {sql.scored_cells()},
hot AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cx, cy, cz) AS node FROM scored WHERE z >= 1.96),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM hot a, hot b
    WHERE abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AND abs(a.cz - b.cz) <= 1),
{sql.COMPONENTS}
SELECT arg_min(cx, node) AS cx, arg_min(cy, node) AS cy, arg_min(cz, node) AS cz,
       count(*) AS cells, sum(n)::BIGINT AS trips, max(z) AS peak_z
FROM hot JOIN components USING (node) GROUP BY component
"""
