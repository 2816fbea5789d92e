"""Publish, ingest and report on code-repository metadata: one command per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from repotally.cli import options
from repotally.cli.commands import COMMANDS
from repotally.session import build_session
from repotally.sinks.tables import TableError
from repotally.warehouse import open_database
from repotally.workspace import temporary_scratch

logger = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected subcommand in ``args.command``."""
    parser = argparse.ArgumentParser(prog="repotally", description=__doc__)
    options.session(parser)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in command.options:
            add_options(subparser)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code, logging input errors without a traceback."""
    try:
        with temporary_scratch(spark):
            if args.warehouse:
                open_database(spark, args.warehouse, args.database)
            args.command.run(spark, args)
    except (AnalysisException, TableError, options.UsageError) as error:
        logger.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the command in a dedicated Spark session, then stop the session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("repotally").setLevel(logging.INFO)
    with build_session(
        f"repotally {args.command.name}",
        args.master,
        settings=dict(args.conf),
        lasting_catalog=args.command.keeps_tables and not args.warehouse,
        metastore_uri=args.metastore,
    ) as spark:
        return run_command(spark, args)
