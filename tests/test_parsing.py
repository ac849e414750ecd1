"""Tests for the parsing rules. All malformed input is synthetic."""

from datetime import datetime

import pytest

from quadrat.functions.parsing import (
    parse_numbers,
    with_location,
    with_point,
    with_rectangle,
    with_time,
)
from tests.samples import create_df_with_ids, rows

NULL_POINT = (None, None)


def parsed(spark, parser, cases, **options):
    text_df = create_df_with_ids(
        spark, [[text] for text in cases], "id long, text string"
    )
    return {
        text: tuple(values)
        for _, text, *values in rows(parser(text_df, "text", **options))
    }


def test_parses_points(spark):
    cases = {
        "1,2": (1.0, 2.0),
        " +1.5 , -.5 ": (1.5, -0.5),
        "1.,2E+1,a name, with a comma": (1.0, 20.0),
        "1e-999,1.7976931348623157e308": (0.0, 1.7976931348623157e308),
        **dict.fromkeys(
            [None, "", "1", "1,", ",1", "1 2", "a,b", "(1,2)", "1,2°"], NULL_POINT
        ),
        **dict.fromkeys(["NaN,1", "1,Infinity", "-inf,1", "1e999,1"], NULL_POINT),
        **dict.fromkeys(["−1,2", "١,٢", "1_0,2"], NULL_POINT),
    }
    assert parsed(spark, with_point, cases) == cases


def test_parses_points_at_column_offset(spark):
    cases = {"name,7,1,2": (1.0, 2.0), "1,2,3": NULL_POINT}
    assert parsed(spark, with_point, cases, offset=2) == cases


def test_strips_all_parentheses_from_locations(spark):
    cases = {
        **dict.fromkeys(["(1,2)", "((1,2)", "1,2", ")1(,2"], (1.0, 2.0)),
        "()": NULL_POINT,
    }
    assert parsed(spark, with_location, cases) == cases


def test_normalizes_rectangle_corner_order(spark):
    cases = {
        **dict.fromkeys(["0,1,2,3", "2,3,0,1", "0,3,2,1,extra"], (0.0, 1.0, 2.0, 3.0)),
        "1,1,1,1": (1.0,) * 4,
        **dict.fromkeys([None, "0,1,2", "0,,2,3", "0,1,2,NaN"], (None,) * 4),
    }
    assert parsed(spark, with_rectangle, cases) == cases


def test_parses_timestamps(spark):
    invalid = [None, "", "2009-01-01", "2009-1-1 1:02:03", "2009-01-01T10:00:00"]
    invalid += ["0000-00-00 00:00:00", "0000-01-01 00:00:00"]
    invalid += ["2009-02-29 10:00:00", "2009-01-01 24:00:00", "2009-01-01 23:59:60"]
    invalid += ["2009-01-01 10:00:00Z", "2009-01-01 10:00:00.5", "2009-01-01  10:00:00"]
    cases = {
        " 2009-01-04 12:05:00 ": (datetime(2009, 1, 4, 12, 5),),
        "2008-02-29 23:59:59": (datetime(2008, 2, 29, 23, 59, 59),),
        "2009-03-08 02:30:00": (datetime(2009, 3, 8, 2, 30),),
        **dict.fromkeys(invalid, (None,)),
    }
    assert parsed(spark, with_time, cases) == cases


def test_filters_do_not_reparse_input(spark, capsys):
    text_df = spark.range(3).selectExpr("concat(id, ',', id) AS text")
    with_point(text_df, "text").filter("x > 0 AND x < 5 AND y > 0 AND y < 5").explain()
    assert capsys.readouterr().out.count("split(") == 1


@pytest.mark.parametrize("text", ["1", "1,a", "1,nan", "1,1e999", "1,1_0"])
def test_parse_numbers_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="Expected .* number"):
        parse_numbers(text, 2)
