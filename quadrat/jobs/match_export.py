"""Ingest raw files and export range and distance join matches with line-level source lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.jobs.ingest import ingest_points, ingest_rectangles, get_valid_table_path
from quadrat.jobs.spatial_queries import (
    ResultTableOptions,
    run_distance_join,
    run_range_join,
)


def export_matches(
    spark: SparkSession,
    points_path: str,
    rectangles_path: str,
    centres_path: str,
    max_distance: float,
    output: str,
) -> DataFrame:
    """Join points to the rectangles that contain them and to the centres within ``max_distance``.

    Under ``output``, the job overwrites ``points``, ``rectangles`` and ``centres`` (each a typed
    table and its quarantine), as well as ``matches`` and ``count`` for each join. Returns the union
    of both ``matches`` tables, tagged with ``query_name``. See ``ResultTableOptions`` for the
    lineage columns.
    """
    ingest_points(spark, points_path, f"{output}/points")
    ingest_rectangles(spark, rectangles_path, f"{output}/rectangles")
    ingest_points(spark, centres_path, f"{output}/centres")
    points_table, rectangles_table, centres_table = (
        get_valid_table_path(f"{output}/{name}")
        for name in ("points", "rectangles", "centres")
    )

    def build_output_kwargs(name: str) -> dict:
        table_options = ResultTableOptions(f"{output}/{name}/matches", records=True)
        return {"output": f"{output}/{name}/count", "name": name, "keep": table_options}

    range_matches = run_range_join(
        spark, points_table, rectangles_table, **build_output_kwargs("rangejoinquery")
    )
    distance_matches = run_distance_join(
        spark,
        centres_table,
        points_table,
        max_distance,
        **build_output_kwargs("distancejoinquery"),
    )
    range_matches = range_matches.withColumnsRenamed(
        {"shape_id": "left_id", "point_id": "right_id"}
    )
    return range_matches.withColumn("query_name", F.lit("rangejoinquery")).unionByName(
        distance_matches.withColumn("query_name", F.lit("distancejoinquery")),
        allowMissingColumns=True,
    )
