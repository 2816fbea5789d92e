"""Apply one corpus operator to a dataset folder and write the result as Parquet."""

import argparse
import inspect

from pyspark.sql import SparkSession

from repotally.llm.queries import QUERIES
from repotally.session import build_session
from repotally.workspace import temporary_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its function in ``args.query``."""
    parser = argparse.ArgumentParser(
        prog="python -m repotally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="dataset folder with the text tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query, write its output and clean up scratch data."""
    with temporary_scratch(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session(f"repotally {arguments.query.__name__}") as session:
        run(session, arguments)
