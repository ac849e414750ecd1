"""Run a batch of named jobs in one application, each writing to its own numbered directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.parsing import parse_number, parse_numbers
from quadrat.jobs import hot_spots, searches, spatial_queries
from quadrat.workspace import as_table


class UsageError(ValueError):
    """Raised when a job list has an unknown job name or invalid arguments."""


class JobKind(NamedTuple):
    """A job definition: its function, parameter names and supported batch options."""

    run: Callable[..., DataFrame]
    usage: str
    options: Sequence[str]


class Job(NamedTuple):
    """A job name as entered by the user, with its validated arguments."""

    name: str
    arguments: Sequence[Any]


QUERY_OPTIONS = ("on_invalid", "name", "keep")
ANALYSIS_OPTIONS = ("on_invalid",)
SEARCH_OPTIONS = ("reading",)

JOB_KINDS: Mapping[str, JobKind] = {
    "rangequery": JobKind(
        spatial_queries.run_range_query, "POINTS X1,Y1,X2,Y2", QUERY_OPTIONS
    ),
    "rangejoinquery": JobKind(
        spatial_queries.run_range_join, "POINTS RECTANGLES", QUERY_OPTIONS
    ),
    "distancequery": JobKind(
        spatial_queries.run_distance_query, "POINTS X,Y LIMIT", QUERY_OPTIONS
    ),
    "distancejoinquery": JobKind(
        spatial_queries.run_distance_join, "POINTS POINTS LIMIT", QUERY_OPTIONS
    ),
    "hotcellanalysis": JobKind(
        hot_spots.run_hot_cell_analysis, "TRIPS", ANALYSIS_OPTIONS
    ),
    "hotzoneanalysis": JobKind(
        hot_spots.run_hot_zone_analysis, "TRIPS RECTANGLES", ANALYSIS_OPTIONS
    ),
    "envelopequery": JobKind(
        searches.run_envelope_search, "POINTS X1,Y1,X2,Y2", SEARCH_OPTIONS
    ),
    "knnquery": JobKind(searches.run_nearest_search, "POINTS X,Y K", SEARCH_OPTIONS),
    "rectanglemembers": JobKind(
        searches.list_rectangle_members, "POINTS RECTANGLES", SEARCH_OPTIONS
    ),
    "rectanglecounts": JobKind(
        searches.count_rectangle_members, "POINTS RECTANGLES", SEARCH_OPTIONS
    ),
    "circlemembers": JobKind(
        searches.list_circle_members, "POINTS CENTRES LIMIT", SEARCH_OPTIONS
    ),
    "circlecounts": JobKind(
        searches.count_circle_members, "POINTS CENTRES LIMIT", SEARCH_OPTIONS
    ),
}


def parse_jobs(tokens: Sequence[str]) -> list[Job]:
    """Parse a list of case-insensitive job names, each followed by its arguments.

    The whole list is validated up front, so an error in the last job is caught before any job runs.
    """
    jobs: list[Job] = []
    remaining = list(tokens)
    while remaining:
        name, *remaining = remaining
        if name.lower() not in JOB_KINDS:
            hint = f", or too many parameters for {jobs[-1].name}" if jobs else ""
            raise UsageError(
                f"Unknown job {name!r}{hint}. The jobs are: {', '.join(JOB_KINDS)}"
            )
        parameters = JOB_KINDS[name.lower()].usage.split()
        args = list(takewhile(lambda token: token.lower() not in JOB_KINDS, remaining))
        if len(args) < len(parameters):
            raise UsageError(
                f"{name} takes {len(parameters)} parameter(s), {' '.join(parameters)}, "
                f"but got {len(args)}"
            )
        jobs.append(
            Job(name, [_parse_parameter(name, *pair) for pair in zip(parameters, args)])
        )
        remaining = remaining[len(parameters) :]
    return jobs


def run_jobs(
    spark: SparkSession,
    output_prefix: str,
    jobs: Sequence[Job],
    read_options: searches.ReadOptions = searches.ReadOptions(),
    keep_rows: bool = False,
) -> list[str]:
    """Run the jobs in order and return their output paths: the prefix followed by 0, 1, and so on.

    With ``keep_rows``, each job's result rows also overwrite the Parquet table ``<output>-rows``.
    The rows include the matched geometry, and record ids are 0-based input line numbers.
    """
    outputs = [f"{output_prefix}{index}" for index in range(len(jobs))]
    shared_options = {
        "on_invalid": read_options.on_invalid,
        "reading": replace(read_options, traced=keep_rows),
    }
    for job, output in zip(jobs, outputs):
        kind = JOB_KINDS[job.name.lower()]
        result_table = (
            spatial_queries.ResultTableOptions(f"{output}-rows", records=True)
            if keep_rows
            else None
        )
        options = {**shared_options, "name": job.name, "keep": result_table}
        job_kwargs = {option: options[option] for option in kind.options}
        result_df = kind.run(spark, *job.arguments, output, **job_kwargs)
        if result_table and "keep" not in job_kwargs:
            as_table(result_df, result_table.path)
    return outputs


def _parse_parameter(job_name: str, parameter: str, arg: str) -> str | float:
    if parameter == "K":
        if not arg.isdecimal():
            raise UsageError(f"{job_name} needs a whole number for K, not {arg!r}")
        return int(arg)
    try:
        if parameter == "LIMIT":
            return parse_number(arg)
        if "," in parameter:
            parse_numbers(arg, parameter.count(",") + 1)
    except ValueError:
        raise UsageError(
            f"{job_name} needs finite numbers for {parameter}, not {arg!r}"
        ) from None
    return arg
