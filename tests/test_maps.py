"""Tests for tiling, sampling and greedy placement."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from quadrat.jobs.derived_tables import write_balanced_tiles
from quadrat.operators.coverage import compute_coverage_by_degree
from quadrat.operators.density import sample_per_cell
from quadrat.operators.paths import compute_through_traffic
from quadrat.operators.placement import greedy_cover
from quadrat.operators.tiling import Tiling
from quadrat.operators.zones import Zones
from quadrat.plans import plain_sql as sql
from quadrat.plans.layout import balanced_tiles
from quadrat.plans.maps import map_thinning_sample, stand_placement
from quadrat.plans.tables import Tables
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.samples import (
    BOX_SCHEMA,
    POINTS,
    generate_edge_case_boxes,
    generate_edge_case_points,
    holds,
    create_df_with_ids,
    rows,
)


def test_balanced_tiles_partition_plane_with_even_counts(spark, data_dir):
    points = rows(Tables(spark, data_dir).landmarks(), "x", "y")
    tiles = rows(balanced_tiles(spark, data_dir))

    def in_range(low, value, high):
        return (low is None or low <= value) and (high is None or value < high)

    def find_tile_ids(x, y):
        return [
            t[0] for t in tiles if in_range(t[1], x, t[3]) and in_range(t[2], y, t[4])
        ]

    assert [tile[0] for tile in tiles] == list(range(64))
    assert all(
        len(find_tile_ids(*point)) == 1
        for point in points + generate_edge_case_points(1)
    )
    assert Counter(find_tile_ids(*point)[0] for point in points) == {
        t[0]: t[5] for t in tiles
    }
    assert max(tile[5] for tile in tiles) <= 1.2 * len(points) / 64


@pytest.mark.parametrize("exact", [False, True])
def test_box_is_assigned_to_tile_of_each_contained_point(spark, tmp_path, exact):
    boxes = generate_edge_case_boxes(2)
    points = generate_edge_case_points(2)
    points_df = create_df_with_ids(spark, points, POINTS)
    Tiling.fit(points_df, 8, 5, exact).save(spark, str(tmp_path / "tiling.json"))
    tiling = Tiling.load(spark, str(tmp_path / "tiling.json"))

    tile_by_point = dict(rows(tiling.assign_points(points_df), "point_id", "tile_id"))
    box_tiles = set(
        rows(
            tiling.assign_boxes(create_df_with_ids(spark, boxes, BOX_SCHEMA)),
            "shape_id",
            "tile_id",
        )
    )
    for (i, box), (j, point) in product(enumerate(boxes), enumerate(points)):
        assert not holds(box, point) or (i, tile_by_point[j]) in box_tiles


def test_per_cell_sampling_is_unbiased_and_deterministic(spark, data_dir):
    pickups = Tables(spark, data_dir).pickups(timed=False)
    cell_trips = defaultdict(list)
    for trip_id, x, y in rows(pickups, "trip_id", "x", "y"):
        cell_trips[math.floor(x / 0.01), math.floor(y / 0.01)].append(trip_id)
    sampled = rows(map_thinning_sample(spark, data_dir))

    assert sampled == rows(sample_per_cell(pickups.repartition(7), "trip_id", 0.01, 20))
    assert Counter(row[1:3] for row in sampled) == {
        c: min(len(t), 20) for c, t in cell_trips.items()
    }
    assert all(
        weight == max(len(cell_trips[cx, cy]) / 20, 1) for _, cx, cy, weight in sampled
    )
    relative_ranks = [
        (cell_trips[x, y].index(t) + 0.5) / len(cell_trips[x, y])
        for t, x, y, w in sampled
        if w > 1
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(relative_ranks))
    )


def greedy_picks(counts, max_picks):
    uncovered = dict(counts)

    def get_neighbourhood(cell):
        return list(product(*(range(index - 2, index + 3) for index in cell)))

    candidates = sorted(uncovered)
    expected = []
    covered = 0
    while uncovered and len(expected) < max_picks:
        best = max(
            candidates,
            key=lambda centre: sum(
                uncovered.get(c, 0) for c in get_neighbourhood(centre)
            ),
        )
        marginal_gain = sum(uncovered.pop(cell, 0) for cell in get_neighbourhood(best))
        covered += marginal_gain
        expected.append((len(expected) + 1, *best, marginal_gain, covered))
    return expected


@pytest.mark.parametrize("side, picks", [(45, 6), (6, 20)])
def test_greedy_cover_matches_reference(spark, side, picks):
    rng = random.Random(side)
    cells = product(range(-3, side), repeat=2)
    counts = {cell: rng.choice([1, 1, 2, 30]) for cell in cells if rng.random() < 0.5}
    records = [(*cell, n) for cell, n in counts.items()]
    counts_df = create_small_df(spark, records, "gx long, gy long, n long")
    assert rows(greedy_cover(counts_df, picks, reach=2)) == greedy_picks(counts, picks)


def test_stand_placement_matches_reference_on_standard_tables(spark, data_dir):
    query = f"""
        WITH {sql.TRIPS} SELECT floor(x / 1e-3)::BIGINT, floor(y / 1e-3)::BIGINT FROM located
        WHERE x BETWEEN -74.5 AND -73.7 AND y BETWEEN 40.5 AND 40.9"""
    counts = Counter(fetch_rows(query, data_dir))
    assert rows(stand_placement(spark, data_dir)) == greedy_picks(counts, 20)


def test_write_balanced_tiles_saves_points_and_boundaries(spark, data_dir, tmp_path):
    tiles = write_balanced_tiles(
        spark, Tables(spark, data_dir).path("landmarks"), str(tmp_path)
    )
    stored_df = spark.read.parquet(str(tmp_path / "points"))
    assert rows(stored_df.groupBy("tile_id").count()) == rows(tiles, "tile_id", "n")
    tiling = Tiling.load(spark, str(tmp_path / "tiling.json"))
    assert rows(tiling.assign_points(Tables(spark, data_dir).landmarks())) == rows(
        stored_df
    )


@pytest.mark.parametrize("cell_pieces", [6, 1000])
def test_coverage_matches_rasterized_reference(spark, cell_pieces):
    rng = random.Random(3)
    corners = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(150)]
    boxes = [(x, y, x + rng.randrange(12), y + rng.randrange(12)) for x, y in corners]
    boxes += [(-64, -64, -2, -5)] * 2 + [(x, 40, x + 1, 64) for x in range(0, 60, 2)]
    depth = np.zeros((128, 128))
    for x1, y1, x2, y2 in np.add(boxes, 64):
        depth[x1:x2, y1:y2] += 1
    tiles = depth.reshape(2, 64, 2, 64)
    expected = [
        (i - 1, j - 1, np.mean(tiles[i, :, j] >= 1), np.mean(tiles[i, :, j] >= 2))
        for i, j in product(range(2), repeat=2)
    ]
    boxes_df = create_df_with_ids(spark, np.divide(boxes, 64).tolist(), BOX_SCHEMA)
    assert (
        rows(
            compute_coverage_by_degree(boxes_df, cell_pieces=cell_pieces).drop("pieces")
        )
        == expected
    )


def test_through_traffic_counts_paths_intersecting_zone(spark):
    zones = Zones(
        create_df_with_ids(
            spark, [(0.0, 0.0, 2.0, 2.0), (8.0, 8.0, 9.0, 9.0)], BOX_SCHEMA
        )
    )
    paths = {
        "across": (-1, 1, 3, 1),
        "over a corner": (1, 3, 3, 1),
        "past a corner": (1.5, 3, 3, 1.5),
        "standing": (1, 1, 1, 1),
        "along an edge": (2, 1, 2, 5),
    }
    trips = create_df_with_ids(
        spark, paths.values(), f"{POINTS}, to_x double, to_y double"
    )
    assert rows(compute_through_traffic(zones, trips)) == [
        (0, 4, 2, 3.0),
        (1, 0, 0, 0.0),
    ]
