"""Find demand centres with k-means clustering."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quadrat.workspace import as_table, create_small_df

CENTRE_SCHEMA = "centre_id int, x double, y double, n long, cost double"
SKETCH_CELLS_PER_SIDE = 64
SEEDING_TRIALS = 8
SEEDING_STEPS = 20


def find_centres(
    points: DataFrame, k: int, tolerance: float, seed: int = 0
) -> DataFrame:
    """Find ``k`` centres, each within ``tolerance`` of the mean of its assigned points.

    Returns ``centre_id``, ``x``, ``y``, the point count ``n`` and the sum of squared distances
    ``cost``. Fewer centres are returned only if there are fewer than ``k`` distinct locations.

    Each iteration of Lloyd's algorithm scans all points once. Centres are initialised from the best
    of several k-means++ runs on a 64 x 64 grid sketch, so only a few scans are needed.
    """
    spark = points.sparkSession
    points = as_table(points.select("x", "y"))
    sketch = _build_grid_sketch(points)
    if not len(sketch):
        return create_small_df(spark, [], CENTRE_SCHEMA)

    centres = _init_centres(
        sketch[:, :2], sketch[:, 2], k, np.random.default_rng(seed)
    ).tolist()
    while True:
        assignments = _assign_clusters(points, centres)
        clusters = _summarise_clusters(assignments)
        updated_centres = [[cluster.x, cluster.y] for cluster in clusters]
        if len(clusters) < k:
            farthest = (
                assignments.filter("cost > 0").orderBy(F.desc("cost"), "x", "y").head()
            )
            if farthest is not None:
                non_empty_centres = [centres[cluster.centre] for cluster in clusters]
                centres = [*non_empty_centres, [farthest.x, farthest.y]]
                continue
        if all(math.dist(centres[c.centre], (c.x, c.y)) <= tolerance for c in clusters):
            rows = [
                (i, *centres[c.centre], c.n, c.cost) for i, c in enumerate(clusters)
            ]
            return create_small_df(spark, rows, CENTRE_SCHEMA)
        centres = updated_centres


def _build_grid_sketch(points: DataFrame) -> np.ndarray:
    """Return the centroid and point count of each non-empty cell of a fixed-size grid."""
    spans = points.selectExpr("max(x) - min(x)", "max(y) - min(y)").collect()[0]
    cell_keys = (
        F.floor(F.col(axis) / ((span or 1.0) / SKETCH_CELLS_PER_SIDE))
        for axis, span in zip("xy", spans)
    )
    cell_stats = points.groupBy(*cell_keys).agg(F.avg("x"), F.avg("y"), F.count("*"))
    return np.array([row[2:] for row in sorted(cell_stats.collect())])


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centres[:, 0]) ** 2 + (
            points[:, 1:] - centres[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(SEEDING_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            for label in np.unique(labels):
                in_cluster = labels == label
                centres[label] = np.average(
                    points[in_cluster], axis=0, weights=weights[in_cluster]
                )
        return centres

    trials = (run_kmeans() for _ in range(SEEDING_TRIALS))
    return min(
        trials, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _assign_clusters(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest ``centre`` (lowest index on ties) and its squared distance ``cost``."""
    cost_exprs = [
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in centres
    ]
    return points.selectExpr(
        "x", "y", f"array({', '.join(cost_exprs)}) AS costs"
    ).selectExpr(
        "* EXCEPT (costs)",
        "array_min(costs) AS cost",
        "array_position(costs, array_min(costs)) - 1 AS centre",
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    clusters = assignments.groupBy("centre").agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count("*").alias("n"),
        F.sum("cost").alias("cost"),
    )
    return sorted(clusters.collect())
