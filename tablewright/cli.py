"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tablewright.commands import COMMANDS
from tablewright.errors import TablewrightError
from tablewright.session import build_session
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import attach_raw, list_delivered_tables
from tablewright.sources.run_folder import RunFolder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, or 1 if the job raised a `TablewrightError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session(f"tablewright {args.command.__name__}")
    try:
        for name, folder in args.attach:
            attach_raw(
                Dataset.open(spark, name), folder, *list_delivered_tables(spark, folder)
            )
        parameters = inspect.signature(args.command).parameters.values()
        args.command(
            *(_resolve_argument(spark, args, parameter) for parameter in parameters)
        )
    except TablewrightError as error:
        print(
            f"error: {error}",
            *getattr(error, "__notes__", ()),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument(
        "--attach",
        nargs=2,
        action="append",
        default=[],
        metavar=("DATASET", "FOLDER"),
        help="first make the raw Parquet tables of a folder available as a dataset",
    )
    parser.add_argument(
        "--no-dumps",
        action="store_true",
        help="write results and reports, but no stage dumps",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_get_argparse_options(parameter),
                )
    return parser


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if parameter.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation is float:
        kwargs["type"] = float
    elif get_origin(parameter.annotation) is Literal:
        kwargs["choices"] = get_args(parameter.annotation)
    elif get_origin(parameter.annotation) is tuple:
        kwargs["nargs"] = "+"
    return kwargs


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is Dataset:
        return Dataset.open(spark, value)
    if parameter.annotation is RunFolder:
        return RunFolder.start(value, dump_stages=not args.no_dumps)
    return value
