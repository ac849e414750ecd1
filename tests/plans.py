"""Capture the physical plans of DataFrame actions, including intermediate ones."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame

NESTED_LOOP_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("EvalPython", "InArrow", "InPandas")
ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")


class QueryPlans(list):
    """A list of physical plans as strings."""

    def count_of(self, *substrings: str) -> int:
        """Count the total occurrences of the substrings across all plans."""
        return sum(plan.count(substring) for plan in self for substring in substrings)


@contextmanager
def recorded_plans() -> Iterator[QueryPlans]:
    """Record the plan of each DataFrame that the block writes, checkpoints, counts or collects."""
    plans = QueryPlans()

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            with redirect_stdout(io.StringIO()) as buffer:
                df.explain()
            plans.append(buffer.getvalue())
            return action(df, *args, **kwargs)

        return wrapper

    replacements = {name: wrap_action(getattr(DataFrame, name)) for name in ACTIONS}
    replacements["write"] = property(wrap_action(DataFrame.write.fget))
    with ExitStack() as patches:
        for name, replacement in replacements.items():
            patches.enter_context(mock.patch.object(DataFrame, name, replacement))
        yield plans
