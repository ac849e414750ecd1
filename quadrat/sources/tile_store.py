"""Points partitioned by square tile, with per-tile statistics for partition pruning."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.geometry import (
    Box,
    Point,
    bounding_box_agg,
    max_box_distance,
    min_box_distance,
    intersects,
)
from quadrat.functions.grid import grid_index
from quadrat.operators import search
from quadrat.operators.box_tree import BoxTree
from quadrat.operators.ordering import top_k, top_k_per_group
from quadrat.operators.skew import bounded_lookup_join
from quadrat.sources.snapshots import Partition, Snapshot, SnapshotTable
from quadrat.workspace import materialise

TILE_COLUMNS = ("tx", "ty")
DEFAULT_TILE_SIZE = 5.0
POINT_COLUMNS = ("point_id", "x", "y", "kind", *TILE_COLUMNS)

# Each row records its latest edit. A deleted point is kept as a tombstone with a null tile, so a
# late-arriving older edit cannot restore it.
ROW_SCHEMA = (
    "point_id long, x double, y double, kind string, "
    "edited_at timestamp_ntz, edit_id long, tx long, ty long"
)
SUMMARY_SCHEMA = (
    "tx long, ty long, n long, min_x double, min_y double, max_x double, max_y double"
)


class TileStore:
    """The store at ``path``, pinned to the snapshot that was current when it was opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, ROW_SCHEMA, TILE_COLUMNS)
        self.snapshot = self.table.current()

    @property
    def exists(self) -> bool:
        """Whether the store has been built."""
        return self.snapshot.version > 0

    @property
    def tile_size(self) -> float:
        """The side length of a tile."""
        return self._property("tile_size")

    def build(
        self, points: DataFrame, tile_size: float = DEFAULT_TILE_SIZE
    ) -> TileStore:
        """Overwrite the store with ``points``, keeping their ``kind`` column if present."""
        empty_df = self.table.read([], self.snapshot)
        df = empty_df.unionByName(
            _add_tile_columns(points, tile_size), allowMissingColumns=True
        )
        staged = self.table.stage(df, self.table.emptied(), sort_by=["x"])
        return self._publish(
            staged, _summarise_tiles(self.table.read(snapshot=staged)), tile_size
        )

    def points(self, tiles: Sequence[Partition] | None = None) -> DataFrame:
        """Read all stored points, or only those in ``tiles``."""
        return (
            self.table.read(tiles, self.snapshot)
            .filter("tx IS NOT NULL")
            .select(*POINT_COLUMNS)
        )

    def summary(self) -> DataFrame:
        """Return the point count ``n`` and bounding box of each non-empty tile."""
        folder = f"{self.table.path}/{self._property('summary')}"
        return self.table.spark.read.schema(SUMMARY_SCHEMA).parquet(folder)

    def within_rectangle(
        self, corners: Sequence[float], strict: bool = False
    ) -> DataFrame:
        """Return the points in a rectangle, reading only tiles whose bounding box intersects it."""
        candidates = self._points_where(
            intersects(Box.from_corners(*corners), Box.of())
        )
        return search.within_rectangle(candidates, corners, strict)

    def within_distance(self, centre: Sequence[float], radius: float) -> DataFrame:
        """Return points within ``radius``, reading only tiles whose bounding box is in range."""
        candidates = self._points_where(
            min_box_distance(Point.of(*centre).box, Box.of()) <= radius
        )
        return search.within_distance(candidates, centre, radius)

    def near(self, boxes: DataFrame) -> DataFrame:
        """Return the points in tiles whose bounding box intersects any of ``boxes``."""
        tile_bounds = self.summary().withColumn("tile", F.struct(*TILE_COLUMNS))
        matched_tiles = BoxTree(boxes).totals(tile_bounds, by="tile")
        return self.points(matched_tiles.select("tile.*").collect())

    def nearest_to(self, centre: Sequence[float], k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours of ``centre``.

        Tiles are taken in order of maximum distance until they contain ``k`` points, which bounds
        the search radius. Tiles whose minimum distance exceeds that radius are pruned.
        """
        origin = Point.of(*centre).box
        tile_distances = self.summary().withColumn(
            "far_side", max_box_distance(origin, Box.of())
        )
        radius_df = (
            top_k(tile_distances, k, ["far_side", *TILE_COLUMNS])
            .selectExpr("far_side", "sum(n) OVER (ORDER BY rank) AS held")
            .selectExpr(
                f"coalesce(min(far_side) FILTER (WHERE held >= {k}), double('Infinity'))"
            )
        )
        candidates = self._points_where(
            min_box_distance(origin, Box.of()) <= radius_df.scalar()
        )
        return search.nearest_to(candidates, centre, k)

    def apply(self, edits: DataFrame) -> TileStore:
        """Merge upserts and deletes, rewriting only the affected tiles.

        An edit has ``point_id``, ``edited_at``, ``edit_id`` and the new ``x``, ``y`` and ``kind``;
        null coordinates delete the point. The latest edit per point wins regardless of arrival
        order, so late, duplicate and out-of-order edits are safe.
        """
        changes, max_rows = self._effective(edits)
        tiles = changes.selectExpr(
            "inline(array_compact(array(struct(tx, ty), old_tile)))"
        )
        affected_tiles = tiles.distinct().collect()
        if not affected_tiles:
            return self

        changed_ids = changes.selectExpr("point_id", "true AS changed")
        stored_df = self.table.read(affected_tiles, self.snapshot)
        unchanged_df = bounded_lookup_join(
            stored_df, changed_ids, ["point_id"], max_rows, "left"
        ).filter("changed IS NULL")
        merged_df = unchanged_df.drop("changed").unionByName(changes.drop("old_tile"))
        staged = self.table.stage(
            merged_df, self.snapshot, replacing=affected_tiles, sort_by=["x"]
        )
        summary = (
            self.summary()
            .join(tiles.distinct(), list(TILE_COLUMNS), "left_anti")
            .unionByName(_summarise_tiles(self.table.read(affected_tiles, staged)))
        )
        return self._publish(staged, summary, self.tile_size)

    def _effective(self, edits: DataFrame) -> tuple[DataFrame, int]:
        """Return the rows to upsert, with their ``old_tile``, and an upper bound on their count."""
        newest_first = [F.desc("edited_at"), F.desc("edit_id")]
        latest_edits = materialise(
            top_k_per_group(edits, ["point_id"], 1, newest_first)
        )
        max_rows = latest_edits.count()
        stored_df = self.table.read(snapshot=self.snapshot).selectExpr(
            "point_id",
            "struct(edited_at, edit_id) AS old_edit",
            "struct(tx, ty) AS old_tile",
        )
        matched_df = bounded_lookup_join(
            stored_df, latest_edits.select("point_id"), ["point_id"], max_rows
        )
        changes = (
            _add_tile_columns(latest_edits, self.tile_size)
            .join(matched_df, "point_id", "left")
            .filter(
                "old_edit.edited_at IS NULL OR struct(edited_at, edit_id) > old_edit"
            )
            .select(*self.table.columns, "old_tile")
        )
        return materialise(changes), max_rows

    def _points_where(self, tile_condition: Column) -> DataFrame:
        return self.points(
            self.summary().filter(tile_condition).select(*TILE_COLUMNS).collect()
        )

    def _publish(
        self, staged: Snapshot, summary: DataFrame, tile_size: float
    ) -> TileStore:
        folder = f"summaries/{uuid.uuid4().hex}"
        summary.write.parquet(f"{self.table.path}/{folder}")
        self.table.publish(staged, tile_size=tile_size, summary=folder)
        return TileStore(self.table.spark, self.table.path)

    def _property(self, name: str):
        if not self.exists:
            raise FileNotFoundError(
                f"No tile store has been built at {self.table.path}"
            )
        return self.snapshot.properties[name]


def _add_tile_columns(points: DataFrame, tile_size: float) -> DataFrame:
    return points.withColumns(
        {"tx": grid_index("x", tile_size), "ty": grid_index("y", tile_size)}
    )


def _summarise_tiles(df: DataFrame) -> DataFrame:
    return (
        df.filter("tx IS NOT NULL")
        .groupBy(*TILE_COLUMNS)
        .agg(F.count("*").alias("n"), *bounding_box_agg(Point.of().box).named())
    )
