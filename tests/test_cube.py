"""Test space-time cube statistics against hand-checked values and brute-force results."""

import heapq
import random
from datetime import date
from itertools import product, repeat

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from quadrat.operators.bursts import scan_bursts
from quadrat.operators.cube import Cube, IndexRange, compute_block_sums, compute_moments
from quadrat.operators.hot_cells import hottest_cells, merge_hot_cells, score_cells
from quadrat.operators.significance import permutation_test
from quadrat.plans import plain_sql as sql
from quadrat.plans.significance import hot_cell_permutation_test, space_time_scan
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.plans import recorded_plans
from tests.samples import COUNT_SCHEMA, rows

SMALL_CUBE = Cube(x=IndexRange(0, 3), y=IndexRange(0, 3), z=IndexRange(1, 4))
SMALL_COUNTS = [(0, 0, 1, 4), (1, 0, 1, 1), (1, 1, 1, 2), (1, 1, 2, 6), (3, 3, 4, 3)]


def to_sparse_counts(spark, dense):
    cells = [(*map(int, cell), int(dense[tuple(cell)])) for cell in np.argwhere(dense)]
    cube = Cube(0.01, *(IndexRange(0, length - 1) for length in dense.shape))
    return create_small_df(spark, cells, COUNT_SCHEMA), cube


def test_scores_count_empty_cells_and_clip_blocks(spark):
    scored_df = score_cells(
        create_small_df(spark, SMALL_COUNTS, COUNT_SCHEMA), SMALL_CUBE
    )
    expected = [
        (0, 0, 1, 4, 8, 13, 4.562587, 4.191004),
        (1, 0, 1, 1, 12, 13, 3.434710, 3.228287),
        (1, 1, 1, 2, 18, 13, 2.499519, 2.382145),
        (1, 1, 2, 6, 27, 13, 1.661339, 1.594636),
        (3, 3, 4, 3, 8, 3, 0.414781, 0.381000),
    ]
    np.testing.assert_allclose(rows(scored_df), expected, atol=1e-6)


@pytest.mark.parametrize("empty_cells_too", [False, True])
def test_block_sums_span_tiles_with_one_shuffle(spark, empty_cells_too):
    dense = np.random.default_rng(3).poisson(0.4, size=(37, 36, 38))
    origin = np.array([-34, -2, 29])
    cube = Cube(
        0.01,
        *(
            IndexRange(int(start), int(start + n - 1))
            for start, n in zip(origin, dense.shape)
        ),
    )
    block_sums = sliding_window_view(np.pad(dense, 1), (3, 3, 3)).sum(axis=(3, 4, 5))

    def to_records(mask, *values):
        cells = np.argwhere(mask) + origin
        return list(
            map(tuple, np.column_stack([cells, *(v[mask] for v in values)]).tolist())
        )

    counts_df = create_small_df(spark, to_records(dense > 0, dense), COUNT_SCHEMA)
    with recorded_plans() as plans:
        actual = rows(
            compute_block_sums(counts_df, cube, empty_cells_too=empty_cells_too).drop(
                "block_size"
            )
        )
    assert actual == to_records((dense > 0) | empty_cells_too, dense, block_sums)
    assert plans.count_of("Exchange") == 1 and not plans.count_of("Join")


def test_block_sums_handle_null_groups_cells_and_counts(spark):
    cells = [
        (0, 0, 1, 4, "a"),
        (0, 0, 2, None, "a"),
        (3, 3, 4, None, "a"),
        (0, 0, 1, 5, "b"),
    ]
    cells += [(0, 1, 1, 7, None), (None, 0, 1, 9, "a")]
    counts_df = create_small_df(spark, cells, f"{COUNT_SCHEMA}, fleet string")
    assert rows(compute_block_sums(counts_df, SMALL_CUBE, ["fleet"])) == [
        ("a", 0, 0, 1, 4, 8, 4),
        ("a", 0, 0, 2, 0, 12, 4),
        ("a", 3, 3, 4, None, 8, None),
        ("b", 0, 0, 1, 5, 8, 5),
    ]
    assert rows(compute_block_sums(counts_df.limit(0), SMALL_CUBE)) == []


def test_uniform_cube_has_null_scores_and_ranks_by_cell(spark):
    hottest_df = hottest_cells(*to_sparse_counts(spark, np.full((4, 4, 4), 2)), k=2)
    assert rows(hottest_df) == [(1, 0, 0, 0, 2, None), (2, 0, 0, 1, 2, None)]


def test_sum_of_squares_does_not_overflow(spark):
    counts_df = create_small_df(spark, [(0, 0, 1, 10**12)], COUNT_SCHEMA)
    assert rows(compute_moments(counts_df, SMALL_CUBE), "sum_squares") == [(1e24,)]


def test_regions_do_not_wrap_around_cube_boundaries(spark):
    cells = [(0, 0, 4, 1), (0, 1, 1, 1), (1, 2, 2, 1), (2, 3, 4, 1), (3, 0, 4, 1)]
    regions_df = merge_hot_cells(
        create_small_df(spark, cells, COUNT_SCHEMA), SMALL_CUBE, least_z=-99
    )
    assert rows(regions_df, "cx", "cy", "cz", "cells") == [
        (0, 0, 4, 1),
        (0, 1, 1, 2),
        (2, 3, 4, 1),
        (3, 0, 4, 1),
    ]


def load_dense_pickup_counts(data_dir, time_index_sql, num_layers):
    """Load the standard pickup counts as a dense array, indexed in time by ``time_index_sql``."""
    statement = f"""
        WITH {sql.TRIPS} SELECT cx + 7450, cy - 4050, {time_index_sql} AS z FROM pickups
        WHERE {sql.IN_AREA} AND z BETWEEN 0 AND {num_layers - 1}"""
    dense = np.zeros((81, 41, num_layers), int)
    np.add.at(dense, tuple(np.array(fetch_rows(statement, data_dir)).T), 1)
    return dense


def assert_agrees_with_simulation(results, dense, origin=(0, 0, 0)):
    rng = np.random.default_rng(1)
    assert len(results) == np.count_nonzero(dense)
    for *cell, n, block_size, block_sum, p_value in random.Random(1).sample(
        results, 25
    ):
        cell = tuple(np.subtract(cell, origin))
        block = dense[tuple(slice(max(index - 1, 0), index + 2) for index in cell)]
        assert (n, block_size, block_sum) == (dense[cell], block.size, block.sum())
        other_counts = np.delete(dense, np.ravel_multi_index(cell, dense.shape))
        simulated_sums = [
            rng.choice(other_counts, block_size - 1, replace=False).sum()
            for _ in range(3000)
        ]
        assert 0 < p_value <= 1
        assert p_value == pytest.approx(
            np.mean(np.array(simulated_sums) >= block_sum - n), abs=0.05
        )


def test_permutation_p_values_match_simulation(spark):
    rng = np.random.default_rng(1)
    dense = rng.poisson(rng.gamma(0.1, 8, size=(14, 12, 10)))
    assert_agrees_with_simulation(
        rows(permutation_test(*to_sparse_counts(spark, dense))), dense
    )


def test_standard_table_p_values_match_simulation(spark, data_dir):
    results = rows(hot_cell_permutation_test(spark, data_dir))
    dense = load_dense_pickup_counts(data_dir, "day(ts) - 1", 31)
    assert_agrees_with_simulation(results, dense, origin=(-7450, 4050, 1))


def find_bursts_brute_force(dense, num_bursts):
    total, candidates = dense.sum(), []
    for side, duration in product((1, 3, 5), range(1, 8)):
        padded = np.pad(dense, [(side // 2,) * 2] * 2 + [(0, 0)])
        spatial_sums = sliding_window_view(padded, (side, side), axis=(0, 1)).sum(
            axis=(3, 4)
        )
        counts = sliding_window_view(spatial_sums, duration, axis=2).sum(axis=3)
        period_sums = sliding_window_view(dense.sum(axis=(0, 1)), duration).sum(axis=1)
        baseline = spatial_sums.sum(axis=2, keepdims=True) * period_sums / total
        n = counts[counts > baseline]
        expected = baseline[counts > baseline]
        llr = n * np.log(n / expected) + (total - n) * np.log(
            (total - n) / (total - expected)
        )
        scored_windows = zip(
            -llr,
            repeat(side),
            repeat(duration),
            *np.nonzero(counts > baseline),
            n,
            expected,
        )
        candidates += scored_windows
    bursts, covered = [], np.zeros(dense.shape, bool)
    heapq.heapify(candidates)
    while len(bursts) < num_bursts:
        negative_llr, side, duration, cx, cy, start, n, expected = heapq.heappop(
            candidates
        )
        spatial_slices = (
            slice(max(c - side // 2, 0), c + side // 2 + 1) for c in (cx, cy)
        )
        cells = (*spatial_slices, slice(start, start + duration))
        if not covered[cells].any():
            covered[cells] = True
            bursts.append(
                (
                    len(bursts) + 1,
                    cx,
                    cy,
                    side,
                    start,
                    duration,
                    n,
                    expected,
                    -negative_llr,
                )
            )
    return bursts


@pytest.mark.parametrize("shortlist_rows", [3, 10_000])
def test_bursts_match_brute_force(spark, shortlist_rows):
    dense = np.random.default_rng(2).poisson(0.7, size=(9, 7, 12))
    dense[0:2, 3:6, 4:6] += 9
    dense[7, 1, 11] += 30
    bursts_df = scan_bursts(
        *to_sparse_counts(spark, dense), picks=6, shortlist_rows=shortlist_rows
    )
    np.testing.assert_allclose(
        rows(bursts_df), find_bursts_brute_force(dense, 6), rtol=1e-9
    )


def test_standard_table_bursts_match_brute_force(spark, data_dir):
    actual = [
        (rank, cx + 7450, cy - 4050, side, (start - date(2009, 1, 1)).days, *rest)
        for rank, cx, cy, side, start, *rest in rows(space_time_scan(spark, data_dir))
    ]
    dense = load_dense_pickup_counts(data_dir, "ts::DATE - DATE '2009-01-01'", 90)
    np.testing.assert_allclose(actual, find_bursts_brute_force(dense, 10), rtol=1e-9)
