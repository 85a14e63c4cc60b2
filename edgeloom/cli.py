"""Run one of the ready-made jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from edgeloom.jobs import Job, get_all_jobs
from edgeloom.plans.scratch import scratch_scope
from edgeloom.session import get_session
from edgeloom.sinks.bundles import VersionedBundleStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, publish its result as a new version and print the output path."""
    args = _build_parser(jobs or get_all_jobs()).parse_args(argv)
    spark = get_session(args.master)
    accepts_out_dir = "out_dir" in inspect.signature(args.job).parameters
    with scratch_scope(spark):
        paths = (args.input, args.output) if accepts_out_dir else (args.input,)
        result = args.job(spark, *paths)
        bundle = VersionedBundleStore(spark, f"{args.output}/results").publish(
            {args.name: result}
        )
    print(f"{bundle.path}/{args.name}")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "input", help="the folder with one <table>.parquet per input table"
        )
        subparser.add_argument(
            "output", help="the folder for the result and all stored tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
        subparser.set_defaults(job=job)
    return parser


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%")
