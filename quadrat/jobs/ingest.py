"""Ingest raw records into typed Parquet tables and quarantine malformed records.

Each job parses its input once and overwrites the ``output`` directory with two tables: valid
records at ``get_valid_table_path(output)``, which every other job can read, and invalid records,
with their id and original text, at ``quarantine(output)``. In both, records from text files include
``source_file`` and ``source_line``. The job returns all records with a ``valid`` flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat import files
from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.sources.records import (
    POINTS,
    RECTANGLES,
    validate_pickups,
    read_raw,
    source_columns,
)
from quadrat.workspace import as_table


def get_valid_table_path(output: str) -> str:
    """Return the path of the valid records table under ``output``."""
    return f"{output}/status=valid"


def quarantine(output: str) -> str:
    """Return the path of the quarantined records table under ``output``."""
    return f"{output}/status=quarantined"


def ingest_points(
    spark: SparkSession, path: str, output: str, offset: int = 0
) -> DataFrame:
    """Ingest points as ``point_id``, ``x`` and ``y``. The tables also store raw ``point_text``."""
    points_df = POINTS.parsed(POINTS.raw(spark, path, traced=True), offset)
    fields = ["point_id", "x", "y", "x IS NOT NULL AS valid", "point_text"]
    return _write_records(points_df, fields, output).drop("point_text")


def ingest_rectangles(
    spark: SparkSession, path: str, output: str, offset: int = 0
) -> DataFrame:
    """Ingest rectangles as ``shape_id``, min/max bounds and the original ``rect_text``."""
    boxes_df = RECTANGLES.parsed(RECTANGLES.raw(spark, path, traced=True), offset)
    fields = ["shape_id", *BOX_COLUMNS, "min_x IS NOT NULL AS valid", "rect_text"]
    return _write_records(boxes_df, fields, output)


def ingest_trips(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Ingest trips as ``msg_id``, ``pickup_ts``, ``x`` and ``y``.

    The timestamp and location are validated independently.
    """
    trips_df = validate_pickups(
        read_raw(spark, path, "msg_id", "raw_line", traced=True)
    )
    fields = [
        "msg_id",
        "pickup_ts",
        "x",
        "y",
        "valid",
        "if(valid, NULL, raw_line) AS raw_text",
    ]
    return _write_records(trips_df, fields, output).drop("raw_text")


def _write_records(records_df: DataFrame, fields: list[str], output: str) -> DataFrame:
    """Write the valid and quarantined partitions in one pass, then read ``fields`` back."""
    df = records_df.selectExpr(*fields, *source_columns(records_df))
    status_df = df.selectExpr(
        "* EXCEPT (valid)", "if(valid, 'valid', 'quarantined') AS status"
    )
    stored_df = as_table(status_df, output, partition_by=["status"])
    for partition_path in (get_valid_table_path(output), quarantine(output)):
        if not files.list_matching_paths(df.sparkSession, partition_path):
            df.drop("valid").limit(0).write.parquet(partition_path)
    return stored_df.selectExpr("*", "status = 'valid' AS valid").select(
        df.columns[: len(fields)]
    )
