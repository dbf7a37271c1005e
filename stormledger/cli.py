"""Command-line interface: ``python -m stormledger <job> --data-dir <folder> [options]``.

Each job is exposed as a subcommand whose options are derived from the job's parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stormledger.plans import (
    analysis,
    building,
    exploring,
    learning,
    loading,
    preparing,
    publishing,
    quality,
    reporting,
    streams,
)
from stormledger.session import start_session
from stormledger.sources.landing import LandingFolder
from stormledger.sources.layout import DEFAULT_LAYOUT, FileLayout

_JOB_MODULES = (
    loading,
    building,
    publishing,
    preparing,
    reporting,
    analysis,
    exploring,
    quality,
    streams,
    learning,
)


def discover_jobs(
    areas: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by job name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job. The exit code is 1 if any row matches ``--fail-if``, and 2 on a usage error."""
    parser = _build_parser(areas)
    args = parser.parse_args(argv)
    if not (args.data_dir or getattr(args, "landing", None)):
        parser.error("--data-dir is required")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("stormledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        return _run_job(spark, discover_jobs(areas)[args.job], args)
    except (AnalysisException, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: error: {str(exc).strip().splitlines()[0]}\n")


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> int:
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if job_kwargs.get("landing"):
        layout = FileLayout(args.file_prefix, args.file_header.lower().split(","))
        job_kwargs["landing"] = LandingFolder(spark, args.landing, layout)

    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
        result_df = spark.read.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)
    return int(bool(args.fail_if) and not result_df.filter(args.fail_if).isEmpty())


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser(areas: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stormledger", description="Storm-event analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(areas).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", help="folder of input tables, or of built layers"
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_option_parser(parameter.annotation),
                default=parameter.default,
                help="default: %(default)s",
            )
        if "landing" in inspect.signature(job).parameters:
            prefix = DEFAULT_LAYOUT.prefix
            header = DEFAULT_LAYOUT.header
            subparser.add_argument(
                "--file-prefix", default=prefix, help="default: %(default)s"
            )
            subparser.add_argument(
                "--file-header", default=header, help="for another column order"
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        subparser.add_argument(
            "--fail-if", help="exit with 1 if a row meets this SQL condition"
        )
        subparser.add_argument(
            "--spark-log-level", default="ERROR", help="default: %(default)s"
        )
    return parser


def _get_option_parser(annotation) -> Callable[[str], object]:
    """Return an argparse converter for a type. Lists are comma-separated; ``none`` means None."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)

    def option(value: str):
        if origin is UnionType and NoneType in type_args:
            return None if value == "none" else _get_option_parser(type_args[0])(value)
        if origin is Sequence:
            return [type_args[0](item) for item in value.split(",")]
        if origin is Literal or annotation is bool:
            choices = {
                str(choice).lower(): choice for choice in type_args or (True, False)
            }
            if value not in choices:
                raise argparse.ArgumentTypeError(
                    f"expected one of {', '.join(choices)}"
                )
            return choices[value]
        return annotation(value)

    return option
