"""Test each built-in analysis against its reference SQL query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from quadrat import plans
from quadrat.workspace import materialise
from tests import odd_tables
from tests.comparison import assert_matches_sql
from tests.plans import NESTED_LOOP_OPERATORS, PYTHON_OPERATORS, recorded_plans


def discover_analyses():
    """Yield each public ``(spark, data_dir)`` function with its matching SQL constant, or None."""
    for module_info in pkgutil.iter_modules(plans.__path__, "quadrat.plans."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                base_names = (
                    name,
                    name.removeprefix("sql_"),
                    name.removesuffix("_indexed"),
                )
                statements = (
                    getattr(module, f"{base_name.upper()}_SQL", None)
                    for base_name in base_names
                )
                yield function, next(filter(None, statements), None)


ANALYSES_WITH_SQL = [
    pytest.param(*pair, id=pair[0].__name__) for pair in discover_analyses() if pair[1]
]
ANALYSES_WITHOUT_SQL = [
    function for function, statement in discover_analyses() if not statement
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, data_dir):
    return odd_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), like=data_dir
    )


@pytest.fixture(scope="module")
def unusable_dir(tmp_path_factory, data_dir):
    return odd_tables.write_null_tables(
        tmp_path_factory.mktemp("unusable"), like=data_dir
    )


@pytest.mark.parametrize("analysis, statement", ANALYSES_WITH_SQL)
def test_matches_sql_on_standard_tables(spark, data_dir, analysis, statement):
    with recorded_plans() as query_plans:
        assert_matches_sql(analysis(spark, data_dir), statement, data_dir)
    assert not query_plans.count_of(*NESTED_LOOP_OPERATORS, *PYTHON_OPERATORS)


def test_detects_nested_loop_join_before_checkpoint(spark):
    with recorded_plans() as query_plans:
        materialise(spark.range(2).crossJoin(spark.range(2).toDF("other"))).count()
    assert query_plans.count_of(*NESTED_LOOP_OPERATORS) == 1


@pytest.mark.exhaustive
@pytest.mark.parametrize("analysis, statement", ANALYSES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(
    spark, awkward_dir, any_size, analysis, statement
):
    assert_matches_sql(analysis(spark, awkward_dir), statement, awkward_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("analysis, statement", ANALYSES_WITH_SQL)
def test_matches_sql_with_no_valid_rows(spark, unusable_dir, analysis, statement):
    assert_matches_sql(analysis(spark, unusable_dir), statement, unusable_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("analysis", ANALYSES_WITHOUT_SQL)
def test_analyses_without_sql_handle_edge_case_and_null_tables(
    spark, awkward_dir, unusable_dir, analysis
):
    assert analysis(spark, awkward_dir).collect()
    assert len(analysis(spark, unusable_dir).collect()) <= 3
