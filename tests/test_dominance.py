"""Test 2D dominance sums against brute-force results."""

import random

import pytest

from quadrat.operators.dominance import sum_intersecting_weights, compute_partial_sums
from tests.samples import (
    BOX_SCHEMA,
    generate_edge_case_boxes,
    meet,
    create_df_with_ids,
    rows,
)


def generate_boxes_with_shared_edges(count):
    rng = random.Random(1)
    intervals = (
        sorted(rng.choices([-2.0, -0.0, 0.0, 1.0, 3.0], k=2)) for _ in range(2 * count)
    )
    return [(x1, y1, x2, y2) for (x1, x2), (y1, y2) in zip(intervals, intervals)]


@pytest.mark.parametrize(
    "boxes",
    [
        generate_edge_case_boxes(3, 450),
        generate_boxes_with_shared_edges(300),
        [(1.0, 1.0, 1.0, 1.0)],
        [],
    ],
    ids=["awkward", "tied", "single", "none"],
)
def test_sums_weights_of_intersecting_boxes(spark, as_if_large, boxes):
    intersecting_ids = [
        [j for j, other in enumerate(boxes) if meet(box, other)] for box in boxes
    ]
    boxes_df = create_df_with_ids(spark, boxes, BOX_SCHEMA).selectExpr(
        "*", "1L AS size", "shape_id AS ids"
    )
    actual = rows(sum_intersecting_weights(boxes_df, "shape_id", ["size", "ids"]))
    assert actual == [(i, len(ids), sum(ids)) for i, ids in enumerate(intersecting_ids)]


def test_partial_sum_count_scales_near_linearly(spark):
    def count_partial_sums(num_rows):
        points_df = spark.range(num_rows).selectExpr(
            "id", "id % 2 = 0 AS asks", "id % 2 AS n", "rand(1) AS x", "rand(2) AS y"
        )
        return compute_partial_sums(
            points_df, "id", ["n"], ["x", "id"], ["y", "id"]
        ).count()

    assert count_partial_sums(160_000) < 13 * count_partial_sums(16_000)
