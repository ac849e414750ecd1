"""Consume a change log of points and record each time a point enters or leaves a rectangle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import to_month_index
from quadrat.functions.geometry import BOX_COLUMNS, Box, Point, contains
from quadrat.jobs.maintenance import filter_valid_edits
from quadrat.operators.box_grid import BoxGrid
from quadrat.operators.ordering import number_rows
from quadrat.operators.skew import bounded_lookup_join
from quadrat.sources.batch_table import BatchTable
from quadrat.sources.snapshots import Delivery, SnapshotTable
from quadrat.streaming.runner import start_stream
from quadrat.workspace import as_table, materialise

EDIT_SCHEMA = "point_id long, edited_at timestamp_ntz, edit_id long, x double, y double"
CROSSING_SCHEMA = """edit_id long, shape_id long, point_id long, edited_at timestamp_ntz,
    crossing string, month int"""


class AreaCrossings:
    """Records an 'enter' or 'leave' event whenever an edit moves a point into or out of an area.

    ``points`` gives the initial positions; other points start out absent. Edits are applied in
    ``edited_at``, ``edit_id`` order regardless of arrival order. A new edit affects only its own
    crossings and those of the point's next edit, so only those edits are joined to the areas and
    only their month partitions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, points: DataFrame, areas: DataFrame
    ) -> None:
        self.folder = folder
        self.starts = as_table(points.select("point_id", "x", "y"))
        self.grid = BoxGrid.fit(as_table(areas.select("shape_id", *BOX_COLUMNS)))
        self.edits = BatchTable(spark, f"{folder}/edits", EDIT_SCHEMA)
        self.table = SnapshotTable(
            spark, f"{folder}/crossings", CROSSING_SCHEMA, ["month"]
        )

    def start(
        self, change_log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over 'put' and 'delete' edits."""
        return start_stream(change_log, self.update, self.folder, trigger_interval)

    def crossings(self) -> DataFrame:
        """Return the current crossings, given all edits processed so far."""
        return self.table.read().drop("month")

    def update(self, change_log: DataFrame, delivery: Delivery) -> None:
        """Process one micro-batch of edits."""
        batch_df = materialise(
            filter_valid_edits(change_log).select(self.edits.columns).distinct()
        )
        max_rows = batch_df.count()
        full_history = self.edits.read(other_than=delivery).unionByName(
            self.starts, True
        )
        point_ids = batch_df.select("point_id").distinct()
        history = materialise(
            bounded_lookup_join(full_history, point_ids, ["point_id"], max_rows)
        )
        new_edits = batch_df.join(
            history.filter("edit_id IS NOT NULL"), "edit_id", "left_anti"
        )
        self.edits.write(new_edits, delivery)

        moves = materialise(_get_affected_moves(history, new_edits))
        months = moves.select("month").distinct().collect()
        recomputed_ids = moves.selectExpr("edit_id", "true AS redone")
        stored_df = bounded_lookup_join(
            self.table.read(months), recomputed_ids, ["edit_id"], 2 * max_rows, "left"
        )
        merged_df = (
            stored_df.filter("redone IS NULL")
            .drop("redone")
            .unionByName(self._crossings(moves))
        )
        self.table.commit(merged_df, delivery, replacing=months)

    def _crossings(self, moves: DataFrame) -> DataFrame:
        """Return a crossing for each area that contains exactly one endpoint of a move."""
        stack_args = "'enter', x, y, from_x, from_y, 'leave', from_x, from_y, x, y"
        endpoints = moves.selectExpr(
            "* EXCEPT (x, y, from_x, from_y)",
            f"stack(2, {stack_args}) AS (crossing, x, y, other_x, other_y)",
        )
        contains_other = contains(Box.of(), Point.of("other_x", "other_y")).eqNullSafe(
            True
        )
        candidates = self.grid.candidates(endpoints.filter("x IS NOT NULL"))
        return candidates.filter(
            contains(Box.of(), Point.of()) & ~contains_other
        ).select(self.table.columns)


def _get_affected_moves(history: DataFrame, new_edits: DataFrame) -> DataFrame:
    """Return the edits that are new or directly follow a new one, with the previous coordinates.

    Rows are numbered across the cluster to avoid skew, since one point may account for a large
    share of all edits.
    """
    all_edits = history.selectExpr("*", "false AS is_new").unionByName(
        new_edits.selectExpr("*", "true is_new")
    )
    ordered_df = number_rows(all_edits, ["point_id", "edited_at", "edit_id"]).rows
    previous_df = ordered_df.selectExpr(
        "point_id",
        "position + 1 AS position",
        "x AS from_x",
        "y AS from_y",
        "is_new AS after_new",
    )
    moves = ordered_df.join(previous_df, ["point_id", "position"], "left").filter(
        "is_new OR after_new"
    )
    month = to_month_index("edited_at").alias("month")
    return moves.select(
        "edit_id", "point_id", "edited_at", month, "x", "y", "from_x", "from_y"
    )
