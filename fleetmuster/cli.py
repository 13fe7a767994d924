"""Command-line interface: `python -m fleetmuster <job> ...` or `spark-submit fleetmuster/__main__.py <job> ...`."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime
from inspect import Parameter, signature
from pathlib import Path

from pyspark.sql import SparkSession

from fleetmuster.commands import COMMANDS, STREAMS
from fleetmuster.operators.constraints import ConstraintError
from fleetmuster.operators.unify import MappingError
from fleetmuster.plans.staging import StagingAheadError
from fleetmuster.queries import QUERIES
from fleetmuster.reports.matching import MISSING_KEYS
from fleetmuster.session import build_session
from fleetmuster.sources.landing import NothingLandedError

# argparse settings for each parameter of the functions in `commands`. Parameters with defaults become options.
_CLI_ARGUMENTS = {
    "landing": {
        "help": "folder of landed files, flat or as <site_id>/<drop_date>/<file>"
    },
    "warehouse": {"help": "folder of the stored tables"},
    "data": {"help": "folder of the input tables, each <name>.parquet"},
    "output": {"help": "folder to write to"},
    "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    "stream": {"choices": STREAMS},
    "night": {"type": date.fromisoformat, "help": "date of the last run to keep"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "score the pairs queued from this time on",
    },
    "url": {"help": "JDBC address of the database"},
    "mapping": {"type": Path, "help": "JSON file of the source-to-target mapping"},
    "sources": {
        "nargs": "+",
        "metavar": "source=path",
        "help": "Parquet table of each source in the mapping",
    },
    "reset": {"action": "store_true", "help": "empty the tables if they exist"},
    "dimension": {"help": "existing Parquet table to start the dimension from"},
    "time": {
        "type": datetime.fromisoformat,
        "help": "time of the run or audit (default: now)",
    },
    "strict": {
        "action": "store_true",
        "help": "stop with exit status 1 if any rule is broken",
    },
    "compare_as": {
        "choices": ["text", "time"],
        "help": "how to compare activity (default: text)",
    },
    "missing_keys": {
        "choices": MISSING_KEYS,
        "help": "whether keyless rows pair (default: separate)",
    },
    "first": {"type": date.fromisoformat, "help": "first night to take"},
    "last": {"type": date.fromisoformat, "help": "last night to take"},
    "every": {
        "help": "keep running, with a batch so often, like '5 minutes' (default: catch up and stop)"
    },
    "flat": {
        "action": "store_true",
        "help": "each site has one undated folder, where exports overwrite each other",
    },
    "staging_only": {
        "action": "store_true",
        "help": "load the staging tables, but leave the dimension as it is",
    },
    "view": {
        "action": "store_true",
        "help": "export the reporting view instead of the dimension",
    },
    "view_name": {"help": "name of the view in the catalog (default: %(default)s)"},
    "properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as credentials",
    },
    "keep": {
        "type": int,
        "help": "how many of each table's versions stay readable (default: %(default)s)",
    },
    "to": {
        "help": "new folder for the whole result as Parquet (default: show its first rows)"
    },
}


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per function in `COMMANDS`."""
    parser = ArgumentParser(
        prog="fleetmuster", description="Reconcile device inventories with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _session, *parameters = signature(command).parameters.values()
        for parameter in parameters:
            if parameter.default is Parameter.empty:
                subparser.add_argument(parameter.name, **_CLI_ARGUMENTS[parameter.name])
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **_CLI_ARGUMENTS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetmuster").setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **args)
    except (
        NothingLandedError,
        ConstraintError,
        MappingError,
        StagingAheadError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
