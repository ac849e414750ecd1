"""Test column expressions and SQL functions."""

import math
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from quadrat.functions import clock
from quadrat.functions.grid import grid_index, with_curve_key
from quadrat.functions.sql import register_functions
from quadrat.functions.statistics import normal_tail
from quadrat.workspace import create_small_df
from tests.samples import (
    POINTS,
    generate_edge_case_boxes,
    generate_edge_case_points,
    gap,
    holds,
    create_df_with_ids,
    rows,
)


def test_grid_index_uses_double_precision_division(spark):
    indices_df = spark.range(1).select(
        *(grid_index(v, 0.01) for v in (40.51, -73.93, -73.695))
    )
    assert rows(indices_df) == [(4050, -7394, -7370)]


@pytest.mark.parametrize("step", [128.0, 0.25])
def test_consecutive_points_in_curve_order_are_adjacent(spark, step):
    start = -8 if step > 1 else 0
    grid_points = product(
        [(i + 0.5) * step for i in range(start, start + 16)], repeat=2
    )
    sorted_points = rows(
        with_curve_key(create_df_with_ids(spark, grid_points, POINTS)),
        "curve_key",
        "x",
        "y",
    )
    assert {gap(a[1:], b[1:]) for a, b in pairwise(sorted_points)} == {step}


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps_df = create_small_df(
        spark, [(datetime(2009, 3, 8, 2, 30, 5),)], "ts timestamp_ntz"
    )
    result_df = timestamps_df.select(
        clock.hour_start("ts"),
        clock.hours_since(date(2009, 3, 7), "ts"),
        clock.to_epoch_seconds("ts"),
    )
    epoch_seconds = (
        datetime(2009, 3, 8, 2, 30, 5) - datetime(1970, 1, 1)
    ).total_seconds()
    assert rows(result_df) == [(datetime(2009, 3, 8, 2), 26, epoch_seconds)]


def test_normal_tail(spark):
    z_scores_df = spark.range(-60, 300).selectExpr("id / 10 AS z")
    for z, tail in rows(z_scores_df.select("z", normal_tail(F.col("z")))):
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-11, abs=0)


def test_sql_functions(spark):
    register_functions(spark)
    cases = {
        "ST_Contains('2,2,0,0', '0,2')": True,
        "ST_Contains('3,4,3,4', '3,4,extra')": True,
        "ST_Contains('0,0,2,2', '2.1,1')": False,
        "ST_Contains('0,0,2', '1,1')": None,
        "ST_Contains('0,0,2,2', '9,NaN')": None,
        "ST_Contains('0,0,2,2', '1')": None,
        "ST_Within('0,0', '3,4', 5)": True,
        "ST_Within('0,0', '3,4', 4.999)": False,
        "ST_Within(NULL, '3,4', 5)": None,
        "ST_Distance('0,0', '3,4')": 5.0,
        "strip_parens('((1,2)')": "1,2",
        "trim(' (1,2) ')": "(1,2)",
        "cell_x('(-73.93,40.51)')": -7394,
        "cell_y('(-73.93,40.51)')": 4050,
        "cell_x('(-73.93,)')": None,
        "cell_z('2009-02-04 13:05:00')": 4,
        "cell_z('2009-02-30 01:05:00')": None,
        "day_of_year('2009-02-04 13:05:00')": 35,
        "in_cube(0, 1, 0, 1, 1, 31, 1, 0, 31)": True,
        "in_cube(0, 1, 0, 1, 1, 31, 1, NULL, 31)": False,
        "triangle_area(0, 0, 0, 3, 4, 0)": 6.0,
    }
    assert dict(zip(cases, spark.sql(f"SELECT {', '.join(cases)}").first())) == cases


def test_sql_join_keys_match_each_pair_once(spark):
    register_functions(spark)
    boxes = generate_edge_case_boxes(1)
    points = generate_edge_case_points(1)

    def create_text_df(shapes):
        return create_df_with_ids(
            spark, [[",".join(map(repr, s))] for s in shapes], "id long, text string"
        )

    pairs_df = spark.sql(
        """
        SELECT r.id, p.id
        FROM (SELECT id, text, inline(cells) FROM (SELECT *, rect_cells(text) AS cells FROM {r})) r
        JOIN (SELECT id, text, explode(cells) AS cell
              FROM (SELECT *, point_cells(text) AS cells FROM {p})) p USING (cell)
        WHERE inside OR ST_Contains(r.text, p.text)
        """,
        r=create_text_df(boxes),
        p=create_text_df(points),
    )
    assert rows(pairs_df) == [
        (i, j)
        for i, box in enumerate(boxes)
        for j, point in enumerate(points)
        if holds(box, point)
    ]
