"""Command-line interface: ``python -m siteloom <job> --input DIR [--output DIR] [job options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from siteloom.plans import (
    forms,
    ingest,
    interactions,
    layout,
    links,
    models,
    pages,
    publishing,
    styles,
    traffic,
    viewports,
)
from siteloom.session import build_session
from siteloom.sources.tables import overwrite_table
from siteloom.streaming import jobs as stream_jobs
from siteloom.streaming.feeds import close_feed
from siteloom.streaming.output import StreamOutput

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


BATCH_JOBS = discover_jobs(
    ingest,
    publishing,
    pages,
    links,
    viewports,
    styles,
    layout,
    forms,
    interactions,
    traffic,
    models,
)
STREAM_JOBS = discover_jobs(stream_jobs)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (default: the site jobs). Without ``--output``, a batch job only prints its first rows."""
    jobs = jobs or {**BATCH_JOBS, **STREAM_JOBS}
    arguments = _build_parser(jobs).parse_args(argv)
    run_job = _run_stream if arguments.job in STREAM_JOBS else _run_batch
    run_job(
        SparkSession.getActiveSession() or build_session(f"siteloom {arguments.job}"),
        jobs[arguments.job],
        arguments,
    )


def _run_batch(spark: SparkSession, job: Job, arguments: argparse.Namespace) -> None:
    options = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    writes_own_output = "out_dir" in inspect.signature(job).parameters
    if writes_own_output:
        options["out_dir"] = arguments.output
    result_df = job(spark, arguments.input, **options)
    if not arguments.output:
        result_df.show(truncate=60)
    elif not writes_own_output:
        overwrite_table(result_df, arguments.output, arguments.job)


def _run_stream(spark: SparkSession, job: Job, arguments: argparse.Namespace) -> None:
    if arguments.close_feed:
        close_feed(spark, arguments.feed, arguments.close_feed)
    source = stream_jobs.StreamInput(
        spark, arguments.input, arguments.feed, arguments.files_per_batch
    )
    job(source, StreamOutput(spark, arguments.output, arguments.every))


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a batch job's parameters, excluding the session and the input and output directories."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [parameter for parameter in parameters if parameter.name != "out_dir"]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siteloom", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables or raw files"
        )
        out_dir = inspect.signature(job).parameters.get("out_dir")
        needs_output = name in STREAM_JOBS or (
            out_dir is not None and out_dir.default is out_dir.empty
        )
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="folder in which the job keeps its tables",
        )
        if name in STREAM_JOBS:
            _add_stream_options(subparser)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        required=True,
        help="folder with one sub-folder of arriving files per log",
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=stream_jobs.StreamInput.files_per_batch
    )
    parser.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    parser.add_argument(
        "--close-feed",
        metavar="TABLE",
        help="first end this feed for good, to release its last rows",
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    is_list = isinstance(default, tuple)
    sample_value = default[0] if is_list else default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=str if sample_value is None else type(sample_value),
        nargs="*" if is_list else None,
        default=default,
        help="default: %(default)s",
    )
