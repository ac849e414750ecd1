"""Envelope searches, nearest-neighbour searches and per-shape joins over CSV files.

Each job writes its name and result row count to ``output``, and returns the result rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadrat import files
from quadrat.functions.parsing import parse_numbers
from quadrat.operators import search
from quadrat.operators.members import build_member_lists
from quadrat.operators.regions import Regions
from quadrat.operators.shapes import Circles, Rectangles, Shapes
from quadrat.sources.records import OnInvalid, read_points, read_rectangles
from quadrat.sources.region_store import RegionStore
from quadrat.sources.reports import write_count
from quadrat.sources.tile_store import TileStore
from quadrat.workspace import as_table, materialise


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading and indexing search input.

    Coordinates start at column ``offset``. If an ``index`` directory is set, a spatial index is
    built there the first time a point file is searched. Later runs reuse it until the file's size
    or modification time changes; a new index is then built alongside the old one. If ``traced``,
    ids are source line numbers, and per-shape results include the shape and member geometries.
    """

    offset: int = 0
    index: str | None = None
    on_invalid: OnInvalid = "skip"
    traced: bool = False

    def points(self, spark: SparkSession, path: str) -> DataFrame:
        """Read points from a file. An index persists across runs, so it requires stable ids."""
        traced = self.traced or self.index is not None
        points = read_points(spark, path, self.on_invalid, self.offset, traced)
        return points.select("point_id", "x", "y")

    def rectangles(self, spark: SparkSession, path: str) -> Rectangles:
        """Read rectangles from a file, treating their boundaries as exclusive."""
        boxes = read_rectangles(spark, path, self.on_invalid, self.offset, self.traced)
        return Rectangles.of(boxes, strict=True)

    def tiles(self, spark: SparkSession, path: str) -> TileStore:
        """Load or build the index for single searches: square tiles that can be read separately."""
        store = TileStore(spark, self._index_of(spark, path, "tiles"))
        return store if store.exists else store.build(self.points(spark, path))

    def regions(self, spark: SparkSession, path: str, shapes: Shapes) -> Regions:
        """Return balanced spatial partitions for joins. Index reads are pruned by ``shapes``."""
        if self.index is None:
            return Regions.build(self.points(spark, path))
        store = RegionStore(spark, self._index_of(spark, path, "regions"))
        if not store.exists:
            store.save(Regions.build(self.points(spark, path)))
        return store.near(shapes)

    def _index_of(self, spark: SparkSession, path: str, layout: str) -> str:
        cache_key = f"{self.offset}:{path}:{files.get_files_fingerprint(spark, path)}"
        return f"{self.index}/{layout}-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"


def run_envelope_search(
    spark: SparkSession,
    points_path: str,
    envelope: str,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Return the points (``point_id``, ``x``, ``y``) strictly inside envelope ``x1,y1,x2,y2``."""
    corners = parse_numbers(envelope, 4)
    if reading.index is None:
        matches = search.within_rectangle(
            reading.points(spark, points_path), corners, strict=True
        )
    else:
        matches = reading.tiles(spark, points_path).within_rectangle(
            corners, strict=True
        )
    return _write_report(matches.select("point_id", "x", "y"), "envelopequery", output)


def run_nearest_search(
    spark: SparkSession,
    points_path: str,
    centre: str,
    k: int,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Return the ``k`` points nearest to the centre ``x,y``, with ``rank`` and ``distance``."""
    query_point = parse_numbers(centre, 2)
    if reading.index is None:
        matches = search.nearest_to(reading.points(spark, points_path), query_point, k)
    else:
        matches = reading.tiles(spark, points_path).nearest_to(query_point, k)
    nearest = materialise(matches.select("rank", "point_id", "x", "y", "distance"))
    return _write_report(nearest, "knnquery", output)


def list_rectangle_members(
    spark: SparkSession,
    points_path: str,
    rectangles_path: str,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """List the interior points of each non-empty rectangle: ``shape_id``, ``n``, ``member_ids``."""
    rectangles = reading.rectangles(spark, rectangles_path)
    return _write_report(
        _find_points_in_shapes(points_path, rectangles, reading),
        "rectanglemembers",
        output,
    )


def count_rectangle_members(
    spark: SparkSession,
    points_path: str,
    rectangles_path: str,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Count the interior points of each non-empty rectangle: ``shape_id``, ``n``."""
    rectangles = reading.rectangles(spark, rectangles_path)
    return _write_report(
        _count_points_in_shapes(points_path, rectangles, reading),
        "rectanglecounts",
        output,
    )


def list_circle_members(
    spark: SparkSession,
    points_path: str,
    centres_path: str,
    radius: float,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """List points within ``radius`` of each matched centre: ``shape_id``, ``n``, ``member_ids``."""
    circles = Circles.around(reading.points(spark, centres_path), radius)
    return _write_report(
        _find_points_in_shapes(points_path, circles, reading), "circlemembers", output
    )


def count_circle_members(
    spark: SparkSession,
    points_path: str,
    centres_path: str,
    radius: float,
    output: str,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Count points within ``radius`` of each matched centre: ``shape_id``, ``n``."""
    circles = Circles.around(reading.points(spark, centres_path), radius)
    return _write_report(
        _count_points_in_shapes(points_path, circles, reading), "circlecounts", output
    )


def _find_points_in_shapes(
    points_path: str, shapes: Shapes, reading: ReadOptions
) -> DataFrame:
    regions = reading.regions(shapes.rows.sparkSession, points_path, shapes)
    return _stored(
        build_member_lists(regions, shapes, places_too=reading.traced), shapes, reading
    )


def _count_points_in_shapes(
    points_path: str, shapes: Shapes, reading: ReadOptions
) -> DataFrame:
    regions = reading.regions(shapes.rows.sparkSession, points_path, shapes)
    return _stored(regions.counts(shapes), shapes, reading)


def _stored(
    shape_results: DataFrame, shapes: Shapes, reading: ReadOptions
) -> DataFrame:
    return as_table(
        shape_results.join(shapes.rows, "shape_id") if reading.traced else shape_results
    )


def _write_report(df: DataFrame, name: str, output: str) -> DataFrame:
    write_count(df.sparkSession, name, df.count(), output)
    return df
