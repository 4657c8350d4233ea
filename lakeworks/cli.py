"""Command-line interface: ``lakeworks DOMAIN JOB ...`` and ``lakeworks query NAME DATA_DIR``.

Every public function in a ``commands`` or ``queries`` module becomes a subcommand. Its docstring is
the help text; parameters without a default are positional arguments, and the rest are options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from lakeworks.plans.atm import commands as atm_commands
from lakeworks.plans.atm import queries as atm_queries
from lakeworks.plans.clicks import commands as click_commands
from lakeworks.plans.clicks import queries as click_queries
from lakeworks.plans.retail import commands as retail_commands
from lakeworks.plans.retail import queries as retail_queries
from lakeworks.plans.rides import commands as ride_commands
from lakeworks.plans.rides import queries as ride_queries
from lakeworks.session import build_session
from lakeworks.sources.console import print_rows

# Maps each group name to its help summary and the modules that define its commands.
Groups = Mapping[str, tuple[str, Sequence[ModuleType]]]

_COMMAND_GROUPS = {
    "atm": ("Cash machine jobs.", [atm_commands]),
    "rides": ("Cab ride jobs.", [ride_commands]),
    "clicks": ("Clickstream jobs.", [click_commands]),
    "retail": ("Online shop jobs.", [retail_commands]),
    "query": (
        "Reports and models on a folder of Parquet tables.",
        [atm_queries, ride_queries, click_queries, retail_queries],
    ),
}
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if get_origin(parameter.annotation) is Literal:
            options = {"choices": get_args(parameter.annotation)}
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )


def build_parser(groups: Groups = _COMMAND_GROUPS) -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument_group("options of all commands").add_argument
    add("--master", help="the Spark master, unless spark-submit names one")
    add(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="save a report as Parquet instead of showing it",
    )
    add("--rows", type=int, metavar="N", help="show only the first N rows of a report")

    parser = argparse.ArgumentParser(prog="lakeworks")
    group_parsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (summary, modules) in groups.items():
        group_parser = group_parsers.add_parser(group, help=summary)
        command_parsers = group_parser.add_subparsers(required=True, metavar="NAME")
        for module in modules:
            for name, function in get_public_functions(module).items():
                doc = inspect.getdoc(function)
                command_parser = command_parsers.add_parser(
                    name,
                    parents=[common_parser],
                    help=doc.splitlines()[0],
                    description=doc,
                )
                command_parser.set_defaults(function=function)
                _add_parameters(command_parser, function)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    groups: Groups = _COMMAND_GROUPS,
) -> None:
    """Run one command, creating a Spark session if ``spark`` is not provided."""
    arguments = vars(build_parser(groups).parse_args(argv))
    common_keys = ("function", "master", "conf", "save", "rows")
    function, master, conf, output_path, max_rows = map(arguments.pop, common_keys)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeworks").setLevel(logging.INFO)
    # Use the Hive catalog: published tables must outlive the process, unlike the in-memory catalog.
    settings = {"spark.sql.catalogImplementation": "hive"} | dict(
        c.split("=", 1) for c in conf
    )
    spark = spark or build_session(f"lakeworks {function.__name__}", master, settings)

    report = function(spark, **arguments)
    if report is not None and output_path:
        report.write.parquet(output_path)
    elif report is not None:
        print_rows(report, max_rows)
