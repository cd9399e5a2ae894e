"""Command-line interface: ``python -m tillbook COMMAND ...``, run directly or via spark-submit.

Paths can be local or any Hadoop-compatible URI, such as ``s3a://bucket/raw``.
Arguments are validated before Spark starts.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from typing import NoReturn

from pyspark.sql import SparkSession

from tillbook.catalog import QUERIES, Query
from tillbook.plans.feeds.generate import Chain, write_dataset
from tillbook.plans.reports.audit import audit_reports
from tillbook.plans.reports.workflow import run_workflow
from tillbook.session import build_session
from tillbook.sources.parquet import publish

Action = Callable[[SparkSession], object]

# argparse settings for a query's optional parameters, keyed by the type of the default value.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int, "help": "default: %(default)s"},
    date: {"type": date.fromisoformat, "help": "default: %(default)s"},
    datetime: {"type": datetime.fromisoformat, "help": "default: %(default)s"},
}
# Commands that take a seed and dataset sizes instead of a data directory.
_GENERATOR_COMMANDS = {"generate": write_dataset, "workflow": run_workflow}


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


def parse_args(argv: Sequence[str] | None = None) -> Action:
    """Parse arguments into an action. Print usage and exit with status 1 if they are invalid."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "audit":
        return lambda spark: audit_reports(spark, **options).show(truncate=False)
    if command in _GENERATOR_COMMANDS:
        output_dir = options.pop("output_dir")
        try:
            return partial(
                _GENERATOR_COMMANDS[command],
                output_dir=output_dir,
                chain=Chain(**options),
            )
        except ValueError as exc:
            parser.error(str(exc))
    return partial(_run_query, QUERIES[command], **options)


def main(argv: Sequence[str] | None = None) -> None:
    action = parse_args(argv)
    with build_session() as spark:
        action(spark)


def _build_parser() -> _Parser:
    parser = _Parser(
        prog="tillbook", description="Retail sales reporting and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    for name, job in _GENERATOR_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("output_dir", type=_location)
        for field in fields(Chain):
            _add_option(subparser, field.name, field.default)

    audit_parser = subparsers.add_parser(
        "audit", help="Describe stored reports; fail if one is unsound."
    )
    audit_parser.add_argument("output_dir", type=_location)

    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", type=_location, help="the folder with the input tables"
        )
        subparser.add_argument(
            "output_dir", type=_location, help="the folder to write results in"
        )
        for parameter in inspect.signature(query).parameters.values():
            if type(parameter.default) in _OPTION_KWARGS_BY_TYPE:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, **_OPTION_KWARGS_BY_TYPE[type(default)])


def _location(text: str) -> str:
    if not text.strip("/ "):
        raise argparse.ArgumentTypeError("a location must name a folder")
    return text.rstrip("/")


def _run_query(
    query: Query, spark: SparkSession, data_dir: str, output_dir: str, **options: object
) -> None:
    """Run a query and publish the result under its name, unless it writes its own outputs."""
    if "output_dir" in inspect.signature(query).parameters:
        result = query(spark, data_dir, output_dir, **options)
    else:
        result = publish(
            query(spark, data_dir, **options), f"{output_dir}/{query.__name__}"
        )
    result.show(5)
