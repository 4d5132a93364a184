"""Command-line interface. Each job and query is a subcommand with arguments derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from stocklight import jobs
from stocklight.catalog import discover_all_queries
from stocklight.session import build_session

JOBS = (
    jobs.land,
    jobs.build,
    jobs.refresh,
    jobs.publish,
    jobs.publish_staging,
    jobs.follow,
)
PREVIEW_ROWS = 20

_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        [*JOBS, *discover_all_queries().values()],
        "stocklight",
        "Inventory availability on PySpark.",
        argv,
    )


def run_command(
    functions: Sequence[Callable[..., DataFrame]],
    program: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, dispatch to the matching function, and show or write its result."""
    commands = {function.__name__: function for function in functions}
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=function.__doc__),
            function,
        )

    args = vars(parser.parse_args(argv))
    command = commands[args.pop("command")]
    output = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stocklight").setLevel(logging.INFO)
    result = command(build_session(), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS)


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        annotation = parameter.annotation
        kwargs = _ARGPARSE_OPTIONS_BY_TYPE[
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        ]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
