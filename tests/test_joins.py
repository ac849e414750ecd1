"""Tests for spatial joins, checked against brute-force results."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.functions.sql import register_functions
from quadrat.operators.box_grid import BoxGrid
from quadrat.operators.box_tree import BoxTree
from quadrat.operators.globe import great_circle_join
from quadrat.operators.joins import (
    SpatialJoin,
    count_pairs_within_radii,
    distance_join,
    range_join,
)
from quadrat.operators.members import build_member_lists, build_member_pages
from quadrat.operators.overlaps import dissolve, overlap_join, find_uncovered_points
from quadrat.operators.regions import Regions
from quadrat.operators.shapes import Circles, Rectangles
from quadrat.operators.skew import BROADCAST_SETTING, measure_size_bytes
from quadrat.operators.zones import Zones, with_smallest_zone
from quadrat.plans.sql_queries import sql_distance_join
from quadrat.workspace import create_small_df
from tests.plans import recorded_plans
from tests.samples import (
    BOX_SCHEMA,
    POINTS,
    generate_edge_case_boxes,
    generate_edge_case_points,
    gap,
    holds,
    expected_components,
    meet,
    create_df_with_ids,
    rows,
)

coordinates = (
    st.integers(-3, 3).map(float) | st.floats(-1e120, 1e120) | st.floats(-1, 1)
)
point_lists = st.lists(st.tuples(coordinates, coordinates), min_size=5, max_size=30)


def nested_loop_join(left, right, condition):
    return [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if condition(a, b)
    ]


def count_pairs_by_shape(pairs):
    return sorted(Counter(shape_id for shape_id, _ in pairs).items())


@pytest.mark.parametrize("strict", [False, True])
def test_rectangle_join_matches_brute_force(spark, any_size, strict):
    boxes = generate_edge_case_boxes(1)
    points = generate_edge_case_points(2)
    expected = nested_loop_join(
        boxes, points, lambda box, point: holds(box, point, strict)
    )
    join = SpatialJoin.in_rectangles(
        create_df_with_ids(spark, boxes, BOX_SCHEMA),
        create_df_with_ids(spark, points, POINTS),
        strict,
    )
    assert rows(join.pairs(), "shape_id", "point_id") == expected
    assert rows(join.counts()) == count_pairs_by_shape(expected)


@pytest.mark.parametrize("limit", [-1.0, 0.0, 0.1])
def test_distance_join_matches_brute_force(spark, any_size, limit):
    points = generate_edge_case_points(3)
    expected = nested_loop_join(points, points, lambda a, b: gap(a, b) <= limit)
    points_df = create_df_with_ids(spark, points, POINTS)
    assert (
        rows(distance_join(points_df, points_df, limit), "left_id", "right_id")
        == expected
    )
    assert SpatialJoin.within(points_df, points_df, limit).total() == len(expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(corners=point_lists, points=point_lists, limit=st.floats(0, 10))
def test_joins_on_arbitrary_coordinates(spark, corners, points, limit):
    boxes = [(*map(min, a, b), *map(max, a, b)) for a, b in zip(corners, points)]
    points_df = create_df_with_ids(spark, points, POINTS)
    range_pairs = range_join(create_df_with_ids(spark, boxes, BOX_SCHEMA), points_df)
    assert rows(range_pairs) == nested_loop_join(boxes, points, holds)
    distance_pairs = distance_join(
        create_df_with_ids(spark, corners, POINTS), points_df, limit
    ).drop("distance")
    assert rows(distance_pairs) == nested_loop_join(
        corners, points, lambda a, b: gap(a, b) <= limit
    )


def test_counts_coincident_points_without_materializing_pairs(spark):
    """Materializing the ten billion pairs at one location would take far longer than this test."""
    size = 100_000
    points_df = spark.range(size).selectExpr("id AS point_id", "1D AS x", "2D AS y")
    assert SpatialJoin.within(points_df, points_df, 0.1).total() == size**2


def test_pair_counts_at_multiple_radii(spark, any_size):
    points = generate_edge_case_points(4)
    radii = [0.0, 0.05, 0.1]
    expected = [
        len(nested_loop_join(points, points, lambda a, b, r=r: gap(a, b) <= r))
        for r in radii
    ]
    assert (
        count_pairs_within_radii(create_df_with_ids(spark, points, POINTS), radii)
        == expected
    )


def test_grid_entries_are_bounded_and_within_size_estimate(spark):
    grid = BoxGrid.fit(
        create_df_with_ids(spark, generate_edge_case_boxes(5), BOX_SCHEMA)
    )
    entries = grid.entries().select(*grid.boxes.columns, "cell")
    assert max(size for _, size in rows(entries.groupBy("shape_id").count())) < 2500
    assert measure_size_bytes(entries) <= grid.entry_bytes


def test_regions_are_balanced_under_skew(spark):
    regions = Regions.build(
        create_df_with_ids(spark, generate_edge_case_points(6, 1200), POINTS)
    )
    sizes = [
        n for _, n in rows(regions.regions.filter("level = 1"), "region", "region_n")
    ]
    assert set(sizes[:-1]) == {16} and sum(sizes) == regions.point_count


def test_region_pairs_and_counts_match_brute_force(spark, any_size):
    boxes = generate_edge_case_boxes(7)
    centres = generate_edge_case_points(7, 60)
    points = generate_edge_case_points(8, 600)
    regions = Regions.build(create_df_with_ids(spark, points, POINTS))
    rectangles = Rectangles.of(
        create_df_with_ids(spark, boxes, BOX_SCHEMA), strict=True
    )
    range_pairs = nested_loop_join(
        boxes, points, lambda box, point: holds(box, point, strict=True)
    )
    assert rows(regions.pairs(rectangles), "shape_id", "point_id") == range_pairs
    assert rows(regions.counts(rectangles)) == count_pairs_by_shape(range_pairs)

    circles = Circles.around(create_df_with_ids(spark, centres, POINTS), 0.3)
    distance_pairs = nested_loop_join(centres, points, lambda a, b: gap(a, b) <= 0.3)
    assert rows(regions.counts(circles)) == count_pairs_by_shape(distance_pairs)


def test_tree_traversal_with_broadcast_upper_levels_and_shuffled_lower_levels(
    spark, as_if_large
):
    spark.conf.set(BROADCAST_SETTING, 1000)
    regions = Regions.build(
        spark.range(5000).selectExpr("id AS point_id", "id / 64 AS x", "0D AS y")
    )
    shapes = Rectangles.of(
        create_df_with_ids(
            spark, [(-1, -1, 99, 1), (1, 0, 70, 0), (5, 0, 5, 0)], BOX_SCHEMA
        )
    )
    assert regions.levels == [3, 2]
    assert rows(regions.counts(shapes)) == [(0, 5000), (1, 69 * 64 + 1), (2, 1)]


def test_pages_are_full_with_sparse_and_negative_ids(spark, any_size):
    points = generate_edge_case_points(8, 300)
    boxes = generate_edge_case_boxes(7, 30)
    ids = [(i - 150) * 10**9 for i in range(len(points))]
    regions = Regions.build(
        create_small_df(spark, [(i, *p) for i, p in zip(ids, points)], POINTS)
    )
    shapes = Rectangles.of(create_df_with_ids(spark, boxes, BOX_SCHEMA))
    members = [
        [str(i) for i, point in zip(ids, points) if holds(box, point)] for box in boxes
    ]
    pages = [
        (
            shape_id,
            offset // 40,
            len(member_ids[offset : offset + 40]),
            ",".join(member_ids[offset : offset + 40]),
        )
        for shape_id, member_ids in enumerate(members)
        for offset in range(0, len(member_ids), 40)
    ]
    assert rows(build_member_pages(regions, shapes, page_size=40)) == pages
    lists = [
        (shape_id, len(member_ids), ",".join(member_ids))
        for shape_id, member_ids in enumerate(members)
        if member_ids
    ]
    assert rows(build_member_lists(regions, shapes, page_size=40)) == lists and len(
        lists
    ) < len(pages)


def test_single_page_member_lists_are_aggregated_once(spark):
    regions = Regions.build(
        spark.range(3000).selectExpr("id AS point_id", "id + 0D x", "0D y")
    )
    shapes = Rectangles.of(
        create_df_with_ids(spark, [(5.0, -1.0, 7.0, 1.0)], BOX_SCHEMA)
    )
    with recorded_plans() as plans:
        assert rows(build_member_lists(regions, shapes, page_size=1000)) == [
            (0, 3, "5,6,7")
        ]
    assert plans.count_of("partial_collect_list") == 1 and not plans.count_of(
        "rangepartitioning"
    )


@pytest.mark.parametrize("origin, unit", [(0.0, 1.0), (-120.0, 2.0**-16)])
def test_distant_outlier_box_does_not_cause_missed_matches(
    spark, any_size, origin, unit
):
    def scale_and_translate(*shapes):
        return [
            [value * unit + origin * (1 - i % 2) for i, value in enumerate(s)]
            for s in shapes
        ]

    outlier_box = (2**21 - 3, -3, 2**21 + 5, 5)
    areas = scale_and_translate(
        (0, 0, 1.1, 1.1), (0.5, 0.5, 1.6, 1.6), (50, 50, 51.1, 51.1), outlier_box
    )
    point = create_df_with_ids(spark, scale_and_translate((0.4, 0.4)), POINTS)
    assert (
        rows(find_uncovered_points(point, create_df_with_ids(spark, areas, BOX_SCHEMA)))
        == []
    )
    assert rows(dissolve(create_df_with_ids(spark, areas, BOX_SCHEMA)), "group_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]

    boxes = scale_and_translate(
        (0, 0, 1.2, 1.2), (10, 10, 11.1, 11.1), (2**19, 0, 2**19 + 1, 1)
    )
    tagged = with_smallest_zone(
        Zones(create_df_with_ids(spark, boxes, BOX_SCHEMA)), point, {"zone": ("x", "y")}
    )
    assert rows(tagged, "zone") == [(0,)]


def test_box_tree_finds_and_aggregates_intersecting_boxes(spark, any_size):
    boxes = generate_edge_case_boxes(3, 450)
    boxes_df = create_df_with_ids(spark, boxes, BOX_SCHEMA)
    pairs = nested_loop_join(boxes, boxes, meet)
    tree = BoxTree(boxes_df.withColumnRenamed("shape_id", "other_id"), ["other_id"])
    assert rows(tree.meeting(boxes_df), "shape_id", "other_id") == pairs
    sums = Counter()
    for shape_id, other_id in pairs:
        sums[shape_id] += other_id
    assert rows(tree.totals(boxes_df, by="shape_id")) == sorted(sums.items())


def test_aggregates_overlapping_boxes_without_materializing_pairs(spark):
    """With four coordinates per box, each of n overlapping boxes needs about n ** (3/4) partial sums."""

    def count_partial_sums(size):
        corners = (
            f"rand({i}) + {i // 2 * 0.9} AS {name}"
            for i, name in enumerate(BOX_COLUMNS)
        )
        boxes_df = spark.range(size).selectExpr("id AS shape_id", *corners)
        return (
            BoxTree(boxes_df.drop("shape_id"))
            .partial_totals(boxes_df, "shape_id")
            .count()
        )

    assert count_partial_sums(20_000) < 10**1.75 * count_partial_sums(2_000)


def test_overlap_operators_match_brute_force(spark, any_size):
    boxes = generate_edge_case_boxes(9)
    points = generate_edge_case_points(9)
    boxes_df = create_df_with_ids(spark, boxes, BOX_SCHEMA)
    pairs = nested_loop_join(boxes, boxes, meet)
    assert rows(overlap_join(boxes_df), "left_id", "right_id") == [
        (i, j) for i, j in pairs if i < j
    ]

    groups = expected_components(range(len(boxes)), pairs)
    sizes = Counter(groups.values())
    assert rows(dissolve(boxes_df)) == [
        (i, group, sizes[group]) for i, group in groups.items()
    ]

    uncovered = [
        (i,)
        for i, point in enumerate(points)
        if not any(holds(box, point) for box in boxes)
    ]
    assert (
        rows(
            find_uncovered_points(create_df_with_ids(spark, points, POINTS), boxes_df),
            "point_id",
        )
        == uncovered
    )


def test_great_circle_join_matches_across_antimeridian_and_pole(spark):
    left = create_df_with_ids(
        spark, [(179.99, 0.0), (0.0, 89.99), (10.0, 80.0), (181.0, 0.0)], POINTS
    )
    right = create_df_with_ids(
        spark, [(-179.99, 0.0), (180.0, 89.99), (10.2, 80.0), (-179.0, 0.0)], POINTS
    )
    assert rows(great_circle_join(left, right, 5000)) == [
        (0, 0, pytest.approx(2223.9, abs=0.1)),
        (1, 1, pytest.approx(2223.9, abs=0.1)),
        (2, 2, pytest.approx(3861.8, abs=0.1)),
    ]


@pytest.mark.parametrize("limit", [0.0, 0.1, 1e9])
def test_distance_join_with_sql_functions_matches_brute_force(spark, limit):
    points = generate_edge_case_points(3, 120)
    register_functions(spark)
    lines = [(f"{x!r}, {y!r},name",) for x, y in points]
    text_df = create_df_with_ids(spark, [*lines, ("1",), (None,)], "id long, p string")
    actual = spark.sql(
        """SELECT a.id, b.id
           FROM (SELECT *, explode(cells) AS cell
                 FROM (SELECT *, circle_cells(p, {d}) AS cells FROM {t})) a
           JOIN (SELECT *, point_cell(p, {d}) AS cell FROM {t}) b USING (cell)
           WHERE ST_Within(a.p, b.p, {d})""",
        t=text_df,
        d=limit,
    )
    assert rows(actual) == nested_loop_join(
        points, points, lambda a, b: gap(a, b) <= limit
    )


def test_salted_hot_cell_emits_each_pair_once(spark, tmp_path):
    for name, size in [("site", 3), ("landmark", 2500)]:
        df = spark.range(size).selectExpr(f"id AS {name}_id", "'1,1' AS point_text")
        df.write.parquet(str(tmp_path / f"{name}s.parquet"))
    pairs = rows(sql_distance_join(spark, str(tmp_path)), "site_id", "landmark_id")
    assert pairs == [(site, landmark) for site in range(3) for landmark in range(2500)]
