"""Hot-cell and hot-zone analyses over trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.operators.cube import CELL_COLUMNS, Cube
from quadrat.operators.hot_cells import TOP_CELLS, hottest_cells
from quadrat.operators.zones import Zones, hot_zones
from quadrat.sources.records import OnInvalid, read_pickups, read_rectangles
from quadrat.sources.reports import write_report
from quadrat.workspace import materialise

HOT_CELL_SCHEMA = "cx long, cy long, cz long"
HOT_ZONE_SCHEMA = "rect_text string, n long"


def run_hot_cell_analysis(
    spark: SparkSession,
    trips_path: str,
    output: str,
    on_invalid: OnInvalid = "skip",
    cube: Cube = Cube(),
    k: int = TOP_CELLS,
) -> DataFrame:
    """Write the top ``k`` cells as ``cx,cy,cz`` lines, sorted by descending score.

    Returns the cells with their ``rank`` and ``score``.
    """
    counts_df = materialise(cube.count(read_pickups(spark, trips_path, on_invalid)))
    top_k_df = materialise(hottest_cells(counts_df, cube, k).drop("n"))
    write_report(
        top_k_df.coalesce(1).sortWithinPartitions("rank").select(*CELL_COLUMNS), output
    )
    return top_k_df


def run_hot_zone_analysis(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    on_invalid: OnInvalid = "skip",
) -> DataFrame:
    """Write the quoted text and pickup count of each non-empty zone, sorted by text.

    Returns the zones with columns ``position``, ``rect_text`` and ``n``.
    """
    zones = Zones(read_rectangles(spark, zones_path, on_invalid))
    counts_df = hot_zones(
        zones, read_pickups(spark, trips_path, on_invalid, timed=False)
    )
    write_report(counts_df.orderBy("position").select("rect_text", "n"), output)
    return counts_df
