"""Derived tables for downstream analyses and maps. Reruns overwrite the ``output`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators.cube import Cube
from quadrat.operators.density import count_points_per_cell, pyramid
from quadrat.operators.tiling import Tiling
from quadrat.sources.records import read_pickups, read_points
from quadrat.workspace import as_table


def write_cell_counts(
    spark: SparkSession, trips_path: str, output: str, cube: Cube = Cube()
) -> DataFrame:
    """Write the pickup count ``n`` per non-empty cell, as input for the hot-cell operators."""
    return as_table(cube.count(read_pickups(spark, trips_path)), output)


def write_density_pyramid(
    spark: SparkSession,
    trips_path: str,
    output: str,
    step: float = 0.001,
    top_level: int = 10,
) -> DataFrame:
    """Write multi-resolution pickup counts, partitioned by level so a map reads one partition."""
    base_counts_df = count_points_per_cell(
        read_pickups(spark, trips_path, timed=False), step
    )
    return as_table(pyramid(base_counts_df, top_level), output, partition_by=["level"])


def write_balanced_tiles(
    spark: SparkSession, points_path: str, output: str, strips: int = 8, bands: int = 8
) -> DataFrame:
    """Partition the plane into tiles with similar point counts; return their bounds and ``n``.

    Writes the points with their ``tile_id`` to ``points`` and the tile boundaries to
    ``tiling.json``. Use ``Tiling.load`` to apply the same tiling to other tables.
    """
    points_df = read_points(spark, points_path)
    tiling = Tiling.fit(points_df, strips, bands)
    assigned_df = as_table(tiling.assign_points(points_df), f"{output}/points")
    tiling.save(spark, f"{output}/tiling.json")
    tile_counts_df = assigned_df.groupBy("tile_id").agg(F.count("*").alias("n"))
    return tiling.tiles(spark).join(tile_counts_df, "tile_id", "left").fillna(0, ["n"])
