"""CLI for streaming jobs (``stream``), batch queries (``compute``) and dimension queries (``sql``).

Job options are generated from each ``start_...`` function's signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse import catalog
from tallyhouse.session import build_session
from tallyhouse.sources.dimensions import query_dimensions
from tallyhouse.streaming.job import RunConfig

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``2s``, ``30m``, ``1h`` or ``7d``."""
    match = re.fullmatch(r"([0-9]+)(ms|s|m|h|d)", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a span like 500ms, 2s, 30m, 1h or 7d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _parse_optional_duration(text: str) -> timedelta | None:
    return None if text == "unlimited" else duration(text)


# argparse settings by parameter type annotation. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "timedelta": {"type": duration},
    "timedelta | None": {"type": _parse_optional_duration},
    "datetime | None": {"type": datetime.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"nargs": "+", "metavar": "NAME=VALUE"},
    "StructType": {"metavar": "DDL"},
}


def _get_job_parameters(start_job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(start_job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in ("spark", "run")
    ]


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each streaming job and batch query."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    modes = parser.add_subparsers(dest="mode", required=True)

    stream = modes.add_parser("stream", help="run a streaming job")
    jobs = stream.add_subparsers(metavar="JOB", required=True)
    for name, start_job in sorted(catalog.discover_streaming_jobs().items()):
        job = _add_command(jobs, name, start_job)
        for parameter in _get_job_parameters(start_job):
            required = parameter.default is parameter.empty
            job.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
        job.add_argument(
            "--checkpoint", required=True, help="where position and state are kept"
        )
        job.add_argument(
            "--interval", type=duration, help="keep running, a batch this often"
        )
        job.add_argument(
            "--batch-size", type=int, help="most files or Kafka messages per batch"
        )
        job.add_argument(
            "--final", action="store_true", help="the input is complete: close all"
        )
        job.add_argument(
            "--tap", metavar="LABEL", help="also print the records that are written"
        )
        job.add_argument(
            "--tap-rows", type=int, help="print only so many records of each batch"
        )

    compute = modes.add_parser("compute", help="compute one result from a data folder")
    queries = compute.add_subparsers(metavar="NAME", required=True)
    for name, function in sorted(catalog.discover_batch_queries().items()):
        query = _add_command(queries, name, function)
        query.add_argument(
            "--data-dir", required=True, help="the folder of NAME.parquet tables"
        )
        query.add_argument(
            "--output", help="a new Parquet folder; without it, rows are shown"
        )

    sql = modes.add_parser("sql", help="query the stored dimensions by their names")
    sql.add_argument("query")
    sql.add_argument(
        "--dimensions", required=True, help="where the dimensions are kept"
    )
    sql.add_argument(
        "--output", help="a new Parquet folder; without it, rows are shown"
    )
    return parser


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_kwargs = {}
    for parameter in _get_job_parameters(arguments.function):
        if parameter.name in arguments:
            value = getattr(arguments, parameter.name)
            if parameter.annotation == "StructType":
                value = StructType.fromDDL(value)
            elif parameter.annotation == "Mapping[str, str]":
                value = dict(entry.split("=", 1) for entry in value)
            job_kwargs[parameter.name] = value
    config = RunConfig(
        **{field.name: getattr(arguments, field.name) for field in fields(RunConfig)}
    )
    arguments.function(spark, run=config, **job_kwargs).await_termination()


def _run_batch_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.mode == "sql":
        result = query_dimensions(spark, arguments.dimensions, arguments.query)
    else:
        result = arguments.function(spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyhouse {arguments.mode}"
    )
    (_run_streaming_job if arguments.mode == "stream" else _run_batch_query)(
        spark, arguments
    )
