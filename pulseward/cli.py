"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, time
from types import ModuleType

from pyspark.sql import DataFrame

from pulseward.plans import services
from pulseward.plans.common import SNAPSHOT_TIME
from pulseward.plans.ingest import jobs as ingest
from pulseward.plans.learning import jobs as learning
from pulseward.plans.liveness import jobs as liveness
from pulseward.plans.runs import jobs as runs
from pulseward.plans.stores import jobs as stores
from pulseward.plans.ward import jobs as ward
from pulseward.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs that need only the telemetry tables, keyed by name."""
    return discover_jobs(ingest, stores, ward, liveness, runs, learning)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    """Add the CLI option for a job parameter.

    Job functions default to the snapshot time for reproducibility. The CLI defaults to the current time instead.
    """
    default_overrides = {
        SNAPSHOT_TIME: now,
        learning.LAST_DAY: datetime.combine(now.date(), time(), UTC),
    }
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": datetime.fromisoformat if value_type is datetime else value_type
        }
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {
            "default": default_overrides.get(parameter.default, parameter.default),
            "help": "default: %(default)s",
        }
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs`, which defaults to all telemetry jobs and services."""
    parser = argparse.ArgumentParser(
        prog="pulseward", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    now = datetime.now(UTC)
    for name, job in (jobs or get_all_jobs() | discover_jobs(services)).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder",
            nargs="?",
            default=".",
            help="the folder of <table>.parquet, or of stored state",
        )
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--width",
            type=int,
            default=60,
            help="characters to show of each value; 0 for all",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, now)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output_path, width = map(
        options.pop, ("job", "folder", "save", "width")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pulseward").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=width)
