"""Tests for kNN, clustering and space-time neighbours, checked against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quadrat.operators import encounters, nearest, proximity, search
from tests.plans import recorded_plans
from tests.samples import (
    POINTS,
    generate_edge_case_points,
    gap,
    expected_components,
    create_df_with_ids,
    rows,
)


def rank_by_distance(origin, points):
    return sorted((gap(origin, point), i) for i, point in enumerate(points))


def expected_knn_rows(queries, points, k):
    return [
        (query_id, rank, point_id, distance)
        for query_id, query in enumerate(queries)
        for rank, (distance, point_id) in enumerate(
            rank_by_distance(query, points)[:k], start=1
        )
    ]


def test_rectangle_distance_and_nearest_searches(spark):
    points = [(0, 0), (1, 1), (1, 1), (2, 1), (3, 4), (-0.5, -0.5)]
    points_df = create_df_with_ids(spark, points, POINTS)

    def collect_ids(df):
        return [row.point_id for row in df.collect()]

    assert collect_ids(search.within_rectangle(points_df, (2, 2, 0, 0))) == [0, 1, 2, 3]
    assert collect_ids(
        search.within_rectangle(points_df, (0, 0, 2, 2), strict=True)
    ) == [1, 2]
    assert collect_ids(search.within_distance(points_df, (0, 0), 5)) == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert collect_ids(search.within_distance(points_df, (0, 0), -1)) == []
    assert collect_ids(search.nearest_to(points_df, (0, 0), 3)) == [0, 5, 1]


def test_search_filters_are_pushed_down_to_parquet_scan(spark, tmp_path, capsys):
    create_df_with_ids(spark, generate_edge_case_points(1), POINTS).write.parquet(
        str(tmp_path / "points")
    )
    points_df = spark.read.parquet(str(tmp_path / "points"))
    search.within_distance(points_df, (1, 2), 3).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(x," in plan and "LessThanOrEqual(y," in plan


@pytest.mark.parametrize("k", [3, 20])
def test_knn_join(spark, any_size, k):
    queries = generate_edge_case_points(1, 90)
    points = generate_edge_case_points(2, 600)
    actual = nearest.knn_join(
        create_df_with_ids(spark, queries, POINTS),
        create_df_with_ids(spark, points, POINTS),
        k,
    )
    assert rows(actual) == expected_knn_rows(queries, points, k)


@pytest.mark.parametrize("join", [nearest.knn_join, nearest.approximate_knn_join])
def test_knn_join_with_fewer_than_k_points(spark, join):
    queries = generate_edge_case_points(1, 12)
    points = [(1.0, 1.0), (-5.0, 80.0)]
    actual = join(
        create_df_with_ids(spark, queries, POINTS),
        create_df_with_ids(spark, points, POINTS),
        5,
    )
    assert rows(actual) == expected_knn_rows(queries, points, 5)


def test_single_point_has_no_neighbour(spark):
    assert rows(
        nearest.nearest_other(create_df_with_ids(spark, [(1.0, 1.0)], POINTS))
    ) == [(0, None, None)]


@pytest.mark.parametrize("cell_size", [0.01, 50.0])
def test_nearest_target_is_independent_of_cell_size(spark, cell_size):
    points = generate_edge_case_points(3)
    targets = generate_edge_case_points(4, 60)
    actual = nearest.with_nearest(
        create_df_with_ids(spark, points, POINTS),
        create_df_with_ids(spark, targets, POINTS),
        cell_size,
    )
    expected = [
        (i, *rank_by_distance(point, targets)[0]) for i, point in enumerate(points)
    ]
    assert rows(actual, "point_id", "distance", "nearest_id") == expected


def test_density_clusters(spark, any_size):
    points = generate_edge_case_points(5, 420)
    radius = 0.1
    min_points = 4
    neighbours = [
        [j for j, b in enumerate(points) if gap(a, b) <= radius] for a in points
    ]
    core_ids = {
        i
        for i, neighbour_ids in enumerate(neighbours)
        if len(neighbour_ids) >= min_points
    }
    cluster_by_core = expected_components(
        core_ids, [(i, j) for i in core_ids for j in neighbours[i] if j in core_ids]
    )

    def expected_row(i):
        cluster_id = min(
            (cluster_by_core[j] for j in neighbours[i] if j in core_ids), default=None
        )
        return (
            i,
            "core" if i in core_ids else "noise" if cluster_id is None else "border",
            cluster_id,
        )

    actual = rows(
        proximity.find_density_clusters(
            create_df_with_ids(spark, points, POINTS), radius, min_points
        )
    )
    assert actual == [expected_row(i) for i in range(len(points))]
    assert {role for _, role, _ in actual} == {"core", "border", "noise"}


def test_colocation(spark, any_size):
    rng = random.Random(6)
    points = [
        (*p, rng.choices("abcde", [40, 9, 3, 1, 1])[0])
        for p in generate_edge_case_points(6, 900)
    ]
    expected = Counter(
        (a[2], label)
        for i, a in enumerate(points)
        for label in {
            b[2] for j, b in enumerate(points) if i != j and gap(a, b) <= 0.05
        }
    )
    actual = proximity.compute_colocation(
        create_df_with_ids(spark, points, f"{POINTS}, kind string"), "kind", 0.05
    )
    assert {(a, b): n for a, b, n, _ in rows(actual)} == expected


def test_space_time_neighbours_in_dense_and_sparse_areas(spark, any_size):
    rng = random.Random(7)
    events = [
        (*p, rng.randrange(-900, 900, 5)) for p in generate_edge_case_points(7, 3000)
    ]
    expected = [
        (i, sum(abs(a[2] - b[2]) <= 60 and gap(a, b) <= 0.1 for b in events) - 1)
        for i, a in enumerate(events)
    ]
    records = [
        (x, y, datetime(1970, 1, 1) + timedelta(seconds=second))
        for x, y, second in events
    ]
    events_df = create_df_with_ids(spark, records, f"{POINTS}, ts timestamp_ntz")
    assert (
        rows(encounters.count_space_time_neighbours(events_df, "point_id", 0.1, 60))
        == expected
    )


def test_comparisons_grow_subquadratically_with_density(spark):
    def count_comparisons(size):
        events_df = spark.range(size).selectExpr(
            "id",
            "4 * rand(1) AS x",
            "4 * rand(2) AS y",
            "make_timestamp_ntz(2009, 1, 1, 0, 0, id % 60) AS ts",
        )
        candidates = encounters.candidates(events_df, "id", radius=1.0, seconds=300)
        return candidates.selectExpr(
            "sum(1 + if(in_reach, coalesce(size(rim), 0), 0))"
        ).first()[0]

    assert count_comparisons(20_000) < 10**1.75 * count_comparisons(2_000)


def create_skewed_events(spark, size):
    """Create three groups of `size` events: coincident, within one cell, and isolated."""
    return spark.range(3 * size).selectExpr(
        "id",
        f"array(2D, 42 + id / {size * 100}, 100D * id)[id DIV {size}] AS x",
        "2D AS y",
        "make_timestamp_ntz(2009, 1, 1, 0, 10, id % 60) AS ts",
    )


def test_space_time_neighbours_scans_materialized_events_four_times(spark, monkeypatch):
    original_as_table = encounters.as_table
    tables = []

    def spy_as_table(df):
        tables.append(original_as_table(df))
        return tables[-1]

    monkeypatch.setattr(encounters, "as_table", spy_as_table)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        with recorded_plans() as plans:
            events_df = create_skewed_events(spark, 600)
            actual = rows(
                encounters.count_space_time_neighbours(events_df, "id", 1.0, 300)
            )
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert actual == [(i, 599 if i < 1200 else 0) for i in range(1800)]
    # One scan for sampling, one for events in dense areas, and one for each side of the join.
    assert plans.count_of(tables[0].inputFiles()[0].split("/")[-3]) == 4


def test_coincident_events_are_spread_across_partitions(spark):
    coincident_df = create_skewed_events(spark, 200_000).filter("id < 200000")
    candidates = encounters.candidates(coincident_df, "id", 1.0, 300)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_counts = rows(candidates.groupBy(F.spark_partition_id()).count())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(partition_counts) > 1
        and sum(size for _, size in partition_counts) == 200_000
    )


def test_space_time_neighbours_with_duplicate_ids_nulls_and_empty_input(spark):
    noon = datetime(2009, 1, 1, 12)
    events = [(1, 0.5, 0.5, noon)] * 2 + [(2, 0.5, 0.6, noon), (None, 0.6, 0.5, noon)]
    events += [(3, 0.5, 0.5, None), (4, 90.0, 0.5, noon)]
    events_df = spark.createDataFrame(
        events, "id long, x double, y double, ts timestamp_ntz"
    )
    actual = encounters.count_space_time_neighbours(events_df, "id", 1.0, 60).collect()
    assert dict(actual) == {1: 7, 2: 3, None: 3, 4: 0} and len(actual) == 4
    assert encounters.count_space_time_neighbours(
        events_df.limit(0), "id", 1.0, 60
    ).isEmpty()
