"""Statistical significance tests for pickup hot spots, trends and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators import significance
from quadrat.operators.bursts import scan_bursts
from quadrat.plans import plain_sql as sql
from quadrat.plans.hot_cells import (
    DAILY_CUBE,
    MONTH_CUBE,
    STUDY_START,
    count_pickups_per_cell,
)


def hot_cell_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag significant hot cells across the whole cube at a false discovery rate of 5%."""
    return significance.control_false_discoveries(
        count_pickups_per_cell(spark, data_dir), MONTH_CUBE
    )


# The normal tail is integrated by Simpson's rule over ten standard deviations.
HOT_CELL_SIGNIFICANCE_SQL = f"""
WITH {sql.TRIPS}, {sql.scored_cells(empty_cells_too=True)},
positions AS (SELECT DISTINCT z, count(*) OVER (ORDER BY z DESC) AS k FROM scored WHERE z > 0),
tails AS (
    SELECT z, k, sum(CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                     * exp(-pow(z + i / 200, 2) / 2)) / 600 / sqrt(2 * pi()) AS p
    FROM positions, range(2001) steps(i) GROUP BY z, k)
SELECT cx, cy, cz, n, z,
       coalesce(z >= (SELECT min(z) FROM tails WHERE p <= 5e-2 * k / 102951), false) AS is_hot
FROM scored
"""


def hot_cell_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often random neighbours reach each non-empty cell's observed neighbour total."""
    return significance.permutation_test(
        count_pickups_per_cell(spark, data_dir), MONTH_CUBE
    )


def hot_spot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cell's daily pickups as rising, falling or steady with a Mann-Kendall test."""
    return significance.mann_kendall(
        count_pickups_per_cell(spark, data_dir, DAILY_CUBE), DAILY_CUBE
    )


HOT_SPOT_TRENDS_SQL = f"""
WITH {sql.TRIPS},
daily AS (
    SELECT cx, cy, ts::DATE - DATE '2009-01-01' AS t, count(*) AS n FROM pickups
    WHERE {sql.IN_AREA} AND t BETWEEN 0 AND 89 GROUP BY ALL),
series AS MATERIALIZED (
    SELECT cx, cy, t, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT cx, cy FROM daily) CROSS JOIN range(90) dates(t)
    LEFT JOIN daily USING (cx, cy, t)),
signs AS (
    SELECT cx, cy, sum(sign(b.n - a.n))::BIGINT AS trend_s
    FROM series a JOIN series b USING (cx, cy) WHERE a.t < b.t GROUP BY ALL),
equal_counts AS (
    SELECT cx, cy, sum(n * size)::BIGINT AS n, sum(size * (size - 1) * (2 * size + 5)) AS e
    FROM (SELECT cx, cy, n, count(*) AS size FROM series GROUP BY ALL) GROUP BY ALL)
SELECT cx, cy, n, trend_s,
       if(trend_s = 0, 0, (trend_s - sign(trend_s)) / sqrt((90 * 89 * 185 - e) / 18)) AS z,
       CASE WHEN z >= 1.96 THEN 'rising' WHEN z <= -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM signs JOIN equal_counts USING (cx, cy)
"""


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-overlapping pickup bursts of up to a week, such as event nights."""
    bursts = scan_bursts(
        count_pickups_per_cell(spark, data_dir, DAILY_CUBE), DAILY_CUBE
    )
    with_start_date = bursts.withColumn(
        "start", F.date_add(F.lit(STUDY_START), F.col("start").cast("int"))
    )
    return with_start_date.withColumnsRenamed({"start": "start_date", "length": "days"})
