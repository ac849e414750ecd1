"""Partition the plane into rectangular tiles with similar point counts.

The plane is split into vertical strips at quantiles of x, and each strip into bands at its own
quantiles of y, as in sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat import files
from quadrat.functions.columns import array_sql
from quadrat.operators.ordering import number_rows
from quadrat.workspace import create_small_df

TILE_SCHEMA = "tile_id int, min_x double, min_y double, max_x double, max_y double"
SKETCH_ACCURACY_PER_PART = 250


@dataclass(frozen=True)
class Tiling:
    """Split points between strips, and between the bands within each strip.

    A point on a boundary belongs to the higher side, and the outer tiles are unbounded.
    """

    x_cuts: Sequence[float]
    y_cuts: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, points: DataFrame, num_strips: int, num_bands: int, exact: bool = False
    ) -> Tiling:
        """Fit a tiling using approximate quantiles (two scans) or ``exact`` ones (two sorts).

        Exact split points are not deduplicated, so a strip or band may be empty.
        """
        compute_splits = _exact_split_points if exact else _approx_split_points
        x_cuts = compute_splits(
            points.withColumn("strip", F.lit(0)), "x", num_strips
        ).get(0, [])
        with_strip = points.withColumn("strip", cls(x_cuts, []).strip("x"))
        y_cuts = compute_splits(with_strip, "y", num_bands)
        return cls(x_cuts, [y_cuts.get(strip, []) for strip in range(len(x_cuts) + 1)])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tiling:
        """Load a tiling written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the split points to a JSON file so other tables can reuse the tiling."""
        files.write_json(spark, path, asdict(self))

    def strip(self, x: str) -> Column:
        """Return the index of the strip containing ``x``."""
        return F.expr(
            f"size(filter({array_sql(self.x_cuts, 'DOUBLE')}, cut -> cut <= {x}))"
        )

    def band(self, y: str) -> Column:
        """Return the index of the band containing ``y`` within the row's ``strip``."""
        cuts = f"{array_sql(self.y_cuts, 'ARRAY<DOUBLE>')}[strip]"
        return F.expr(f"size(filter({cuts}, cut -> cut <= {y}))")

    def assign_points(self, points: DataFrame) -> DataFrame:
        """Add the ``strip``, ``band`` and ``tile_id`` of each point."""
        return self._numbered(
            points.withColumn("strip", self.strip("x")).withColumn(
                "band", self.band("y")
            )
        )

    def assign_boxes(self, boxes: DataFrame) -> DataFrame:
        """Replicate each box to every tile it overlaps, co-locating it with its points."""
        strips = F.explode(F.sequence(self.strip("min_x"), self.strip("max_x")))
        bands = F.explode(F.sequence(self.band("min_y"), self.band("max_y")))
        return self._numbered(
            boxes.withColumn("strip", strips).withColumn("band", bands)
        )

    def tiles(self, spark: SparkSession) -> DataFrame:
        """Return one row per tile with its bounds; null means unbounded."""
        bounds = [
            (min_x, min_y, max_x, max_y)
            for (min_x, max_x), cuts in zip(
                pairwise([None, *self.x_cuts, None]), self.y_cuts
            )
            for min_y, max_y in pairwise([None, *cuts, None])
        ]
        return create_small_df(
            spark, [(i, *tile) for i, tile in enumerate(bounds)], TILE_SCHEMA
        )

    @property
    def tile_count(self) -> int:
        """The number of tiles."""
        return sum(len(cuts) + 1 for cuts in self.y_cuts)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        offsets = list(accumulate((len(cuts) + 1 for cuts in self.y_cuts), initial=0))
        return rows.selectExpr(
            "*", f"{array_sql(offsets, 'INT')}[strip] + band AS tile_id"
        )


def _approx_split_points(
    points: DataFrame, axis: str, parts: int
) -> dict[int, list[float]]:
    if parts == 1:
        return {}
    probabilities = [part / parts for part in range(1, parts)]
    cuts = F.percentile_approx(axis, probabilities, SKETCH_ACCURACY_PER_PART * parts)
    return dict(points.groupBy("strip").agg(F.array_distinct(cuts)).collect())


def _exact_split_points(
    points: DataFrame, axis: str, parts: int
) -> dict[int, list[float]]:
    """Return the values at ascending ranks ceil(i * n / parts) for each strip of n points."""
    order = ["strip", axis, "point_id"]
    ranked = number_rows(points.select(*order), order).rows
    strip_stats = ranked.groupBy("strip").agg(F.min("position"), F.count("*")).collect()
    ranks_by_strip = {
        strip: [first_rank + (part * count - 1) // parts for part in range(1, parts)]
        for strip, first_rank, count in strip_stats
    }
    split_ranks = [rank for ranks in ranks_by_strip.values() for rank in ranks]
    split_rows = ranked.filter(F.col("position").isin(split_ranks))
    values = dict(split_rows.select("position", axis).collect())
    return {
        strip: [values[rank] for rank in ranks]
        for strip, ranks in ranks_by_strip.items()
    }
