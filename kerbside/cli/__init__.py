"""CLI for `python -m kerbside`. Each command is a thin wrapper around the library."""

import argparse
import logging
from collections.abc import Sequence

from kerbside.catalog import QUERIES
from kerbside.cli import analysis, core, live, upkeep
from kerbside.cli.options import Command
from kerbside.session import build_session
from kerbside.sources.tables import FORMATS, UnsupportedTableError
from kerbside.sources.versioned import ConcurrentWriteError, SchemaChangeError

_USER_ERRORS = (
    FileNotFoundError,
    SchemaChangeError,
    ConcurrentWriteError,
    UnsupportedTableError,
)

COMMANDS = {
    value.name: value
    for module in (core, live, upkeep, analysis)
    for value in vars(module).values()
    if isinstance(value, Command)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Trip-event tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option, settings in command.options:
            subparser.add_argument(option, **settings)
        subparser.add_argument(
            "--format", choices=FORMATS, default=FORMATS[0], help="of new tables"
        )
        subparser.add_argument(
            "--package",
            action="append",
            default=[],
            help="a connector for Spark to fetch: kafka, delta or Maven coordinates",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = build_session(
        f"kerbside {args.command}", delta=args.format == "delta", packages=args.package
    )
    try:
        return COMMANDS[args.command].run(spark, args) or 0
    except _USER_ERRORS as error:
        raise SystemExit(f"kerbside {args.command}: {error}") from error
