"""CLI: ``python -m quadrat OUTPUT_PREFIX JOB PARAMETER... [JOB PARAMETER...]...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quadrat.jobs.batch import JOB_KINDS, UsageError, parse_jobs, run_jobs
from quadrat.jobs.searches import ReadOptions
from quadrat.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the jobs given on the command line and print each job's output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        jobs = parse_jobs(args.jobs)
    except UsageError as error:
        parser.error(str(error))
    if not jobs:
        parser.error("name at least one job")

    read_options = ReadOptions(args.offset, args.index, args.on_invalid)
    outputs = run_jobs(
        build_session(), args.output_prefix, jobs, read_options, args.keep_rows
    )
    for job, output in zip(jobs, outputs):
        print(f"{job.name}: {output}")


def _build_parser() -> argparse.ArgumentParser:
    usage_lines = (f"  {name} {kind.usage}" for name, kind in JOB_KINDS.items())
    parser = argparse.ArgumentParser(
        prog="quadrat",
        description="Run spatial queries and hot-spot analyses on Spark.",
        epilog="\n".join(["jobs:", *usage_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--on-invalid",
        choices=["skip", "error"],
        default="skip",
        help="skip malformed records (the default) or stop at one",
    )
    parser.add_argument(
        "--keep-rows",
        action="store_true",
        help="also write each job's result rows as Parquet",
    )
    search_group = parser.add_argument_group(
        "options of the jobs from envelopequery on"
    )
    search_group.add_argument(
        "--index", help="a folder that keeps point files stored by place"
    )
    search_group.add_argument(
        "--offset", type=int, default=0, help="the column of the first x"
    )
    parser.add_argument(
        "output_prefix", help="job number i writes to this prefix followed by i"
    )
    parser.add_argument(
        "jobs", nargs=argparse.REMAINDER, help="job names with their parameters"
    )
    return parser
