"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillbook.registry import JOBS
from tillbook.session import build_session
from tillbook.sources.scratch import scratch_scope

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_CLOCK_DEFAULTS = {"today": date.today, "now": datetime.now}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%").replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show (default: 20)"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or show its result, and clean up its scratch directories."""
    job = args.function
    with scratch_scope():
        result_df = job(spark, **_resolve_arguments(job, args))
        if args.output:
            result_df.write.format(args.format).option("header", True).save(args.output)
        else:
            result_df.show(args.show, truncate=80)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(f"tillbook {args.job}")
    try:
        run(spark, args)
    finally:
        spark.stop()


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        name = parameter.name
        flag = "--" + parameter.name.replace("_", "-")
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        converter = _ARG_PARSERS.get(param_type, param_type)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif name == "target" or parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        elif name in _CLOCK_DEFAULTS:
            parser.add_argument(
                flag,
                type=converter,
                default=_CLOCK_DEFAULTS[name](),
                help="default: the clock",
            )
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)r",
            )


def _resolve_arguments(function: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(
                **_resolve_arguments(parameter.annotation, args)
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(function)
    }
