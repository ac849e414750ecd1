"""Range and distance queries over point and rectangle files.

Each job writes its ``name`` and row count to ``output`` as two CSV lines. If ``keep`` is set, the
result is materialised once as a table, which is then counted and returned. Otherwise only the count
is computed, which avoids enumerating the pairs in dense areas, and a lazy DataFrame is returned.
Shapes are passed as strings, in the same format as on the command line.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.parsing import parse_numbers
from quadrat.operators import search
from quadrat.operators.joins import SpatialJoin, pairs_with_distance
from quadrat.operators.shapes import Circles, Rectangles
from quadrat.sources.records import (
    POINTS,
    RECTANGLES,
    OnInvalid,
    read_materialized,
    read_points,
    source_columns,
)
from quadrat.sources.reports import write_count
from quadrat.workspace import as_table


class ResultTableOptions(NamedTuple):
    """Options for saving results as Parquet. Overwrites ``path``, or uses a temp table if unset.

    If ``records`` is set, rows include their source file and line, and join results include both
    source records: ``left_text``, ``left_file``, ``left_line`` and the same for ``right``.
    """

    path: str | None = None
    records: bool = False


def run_range_query(
    spark: SparkSession,
    points_path: str,
    rectangle: str,
    output: str,
    on_invalid: OnInvalid = "skip",
    name: str = "rangequery",
    keep: ResultTableOptions | None = None,
) -> DataFrame:
    """Return points (``point_id``, ``x``, ``y``) in rectangle ``x1,y1,x2,y2``, edges included."""
    points = _load_points(spark, points_path, on_invalid, keep)
    matches = search.within_rectangle(points, parse_numbers(rectangle, 4))
    return _write_report(matches, matches.count, name, output, keep)


def run_distance_query(
    spark: SparkSession,
    points_path: str,
    centre: str,
    limit: float,
    output: str,
    on_invalid: OnInvalid = "skip",
    name: str = "distancequery",
    keep: ResultTableOptions | None = None,
) -> DataFrame:
    """Return the points at most ``limit`` from the centre ``x,y``, with their ``distance``."""
    points = _load_points(spark, points_path, on_invalid, keep)
    matches = search.within_distance(points, parse_numbers(centre, 2), limit)
    return _write_report(matches, matches.count, name, output, keep)


def run_range_join(
    spark: SparkSession,
    points_path: str,
    rectangles_path: str,
    output: str,
    on_invalid: OnInvalid = "skip",
    name: str = "rangejoinquery",
    keep: ResultTableOptions | None = None,
) -> DataFrame:
    """Join rectangles to the points they contain, edges included: ``shape_id``, ``point_id``."""
    left_prefix, right_prefix = _get_side_prefixes(keep)
    boxes = read_materialized(
        spark, rectangles_path, RECTANGLES, on_invalid, left_prefix
    )
    points = read_materialized(spark, points_path, POINTS, on_invalid, right_prefix)
    join = SpatialJoin(Rectangles(boxes), points)
    pairs = join.pairs().select(
        "shape_id",
        "point_id",
        *_get_prefixed_columns(boxes),
        *_get_prefixed_columns(points),
    )
    return _write_report(pairs, join.total, name, output, keep)


def run_distance_join(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    limit: float,
    output: str,
    on_invalid: OnInvalid = "skip",
    name: str = "distancejoinquery",
    keep: ResultTableOptions | None = None,
) -> DataFrame:
    """Return all point pairs at most ``limit`` apart: ``left_id``, ``right_id``, ``distance``.

    In a self-join (equal paths), every point matches itself and every pair appears in both orders.
    """
    left_prefix, right_prefix = _get_side_prefixes(keep)
    centres = read_materialized(spark, left_path, POINTS, on_invalid, left_prefix)
    if right_path == left_path:
        points = centres.toDF(
            *(column.replace("left_", "right_") for column in centres.columns)
        )
    else:
        points = read_materialized(spark, right_path, POINTS, on_invalid, right_prefix)
    join = SpatialJoin(
        Circles.around(centres, limit, *_get_prefixed_columns(centres)), points
    )
    pairs = pairs_with_distance(
        join, *_get_prefixed_columns(centres), *_get_prefixed_columns(points)
    )
    return _write_report(pairs, join.total, name, output, keep)


def _load_points(
    spark: SparkSession,
    path: str,
    on_invalid: OnInvalid,
    keep: ResultTableOptions | None,
) -> DataFrame:
    points = read_points(spark, path, on_invalid, traced=bool(keep and keep.records))
    return points.select("point_id", "x", "y", *source_columns(points))


def _get_side_prefixes(
    keep: ResultTableOptions | None,
) -> tuple[str | None, str | None]:
    return ("left", "right") if keep and keep.records else (None, None)


def _get_prefixed_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(("left_", "right_"))]


def _write_report(
    df: DataFrame,
    count_rows: Callable[[], int],
    name: str,
    output: str,
    keep: ResultTableOptions | None,
) -> DataFrame:
    if keep is not None:
        df = as_table(df, keep.path)
        count_rows = df.count
    write_count(df.sparkSession, name, count_rows(), output)
    return df
