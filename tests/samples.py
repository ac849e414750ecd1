"""Small synthetic datasets and brute-force geometry helpers for computing expected results."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from quadrat import files
from quadrat.sources.batch_table import BatchTable
from quadrat.workspace import create_small_df

POINTS = "point_id long, x double, y double"
BOX_SCHEMA = "shape_id long, min_x double, min_y double, max_x double, max_y double"
COUNT_SCHEMA = "cx long, cy long, cz long, n long"
MESSAGE_SCHEMA = "msg_id long, received_at timestamp_ntz, raw_line string"
EDIT_SCHEMA = (
    "edit_id long, landmark_id long, edited_at timestamp_ntz, "
    "edit_type string, point_text string, kind string"
)


def create_df_with_ids(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from the records, prepending sequential IDs starting at 0."""
    return create_small_df(
        spark, [(i, *record) for i, record in enumerate(records)], schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, collected), key=lambda row: [(v is None, v) for v in row])


def make_message(msg_id: int, day: int, place: str = "(-73.995,40.705)") -> tuple:
    """Build a feed message for a pickup on the given day of January 2009."""
    return msg_id, datetime(2009, 1, day, 12), f"A;2009-01-{day:02} 10:00:00;;;;{place}"


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before the ``number``-th table commit and expect the block to raise."""
    call_counter = count(1)

    def inject_failure(commit):
        def wrapper(*args):
            if next(call_counter) == number:
                raise RuntimeError("Stopped by the test")
            commit(*args)

        return wrapper

    with (
        mock.patch.object(files, "publish_json", inject_failure(files.publish_json)),
        mock.patch.object(BatchTable, "write", inject_failure(BatchTable.write)),
        pytest.raises(Exception, match="Stopped by the test"),
    ):
        yield


def generate_edge_case_points(seed: int, size: int = 240) -> list[tuple[float, float]]:
    """Generate points: a third identical, a dense cluster, a grid with ties, noise and outliers."""
    rng = random.Random(seed)
    points = [(0.5, 0.5)] * (size // 3)
    points += [(rng.gauss(0.55, 0.06), rng.gauss(0.5, 0.06)) for _ in range(size // 4)]
    points += [
        (rng.randint(-6, 6) / 10, rng.randint(-6, 6) / 10) for _ in range(size // 4)
    ]
    points += [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(size // 6)]
    points += [(0.0, -0.0), (-0.0, 0.0), (-1e-20, 0.1), (179.99, 3.0), (-850.0, 700.0)]
    points += [(1e15, 1e15), (1e15 + 1, 1e15), (-1e100, 5.0)]
    rng.shuffle(points)
    return points


def generate_edge_case_boxes(
    seed: int, size: int = 90
) -> list[tuple[float, float, float, float]]:
    """Generate duplicate, overlapping, grid-aligned and degenerate boxes at many scales."""
    rng = random.Random(seed)
    boxes = [(0.4, 0.4, 0.6, 0.5)] * (size // 3)
    for _ in range(size // 3):
        x, y = rng.randint(-9, 9), rng.randint(-9, 9)
        boxes.append(
            (x / 10, y / 10, (x + rng.randint(0, 2)) / 10, (y + rng.randint(0, 2)) / 10)
        )
        x = rng.uniform(-3, 3)
        y = rng.uniform(-3, 3)
        side = 10 ** rng.uniform(-5, 0.3)
        boxes.append((x, y, x + side, y + side / 2))
    boxes += [
        (-180.0, 2.9, 180.0, 3.0),
        (-900.0, 600.0, 900.0, 800.0),
        (1e14, 1e14, 1e16, 1e16),
    ]
    rng.shuffle(boxes)
    return boxes


def gap(a: Sequence[float], b: Sequence[float]) -> float:
    dx, dy = a[0] - b[0], a[1] - b[1]
    return math.sqrt(dx * dx + dy * dy)


def holds(box: Sequence[float], point: Sequence[float], strict: bool = False) -> bool:
    if strict:
        return box[0] < point[0] < box[2] and box[1] < point[1] < box[3]
    return box[0] <= point[0] <= box[2] and box[1] <= point[1] <= box[3]


def meet(a: Sequence[float], b: Sequence[float]) -> bool:
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def expected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
