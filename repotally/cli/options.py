"""Shared CLI option groups and helpers for resolving their values."""

from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable
from typing import Any

from repotally.jobs.end_to_end import DEFAULT_TABLE
from repotally.plans.catalogue import get_all_queries, get_query_summary
from repotally.sources.messages import KafkaTopic, LandingFolder, MessageChannel

Options = Callable[[ArgumentParser], object]


class UsageError(ValueError):
    """Raised when the options for an input source are missing or conflicting."""


def option(name: str, **kwargs: Any) -> Options:
    """Define a single option; arguments are forwarded to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


archive = option(
    "--archive", required=True, help="Parquet folder of repository sightings"
)
responses = option(
    "--responses", required=True, help="Parquet folder of landed responses"
)
table = option(
    "--table", default=DEFAULT_TABLE, help="repository table (default: %(default)s)"
)
into = option("--into", required=True, metavar="TABLE", help="table to write")
checkpoint = option(
    "--checkpoint", help="folder for progress; without it a run starts afresh"
)
follow = option(
    "--follow", action="store_true", help="keep running after the backlog is consumed"
)
key_filter = option(
    "--key-filter",
    metavar="TABLE",
    help="Bloom filter of the stored keys; use it for every load",
)
warehouse = option(
    "--warehouse",
    metavar="FOLDER",
    help="keep the --database in this folder, without a metastore",
)
quiet = option("--quiet", action="store_true", help="print no previews")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def session(parser: ArgumentParser) -> None:
    """Add options for the Spark session, the catalog and the file limit per micro-batch."""
    parser.set_defaults(warehouse=None)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--metastore",
        metavar="URI",
        help="Hive metastore, if Spark is not set up with one",
    )
    parser.add_argument("--database", default="default", help="database of all tables")
    parser.add_argument(
        "--max-batch-files",
        type=int,
        metavar="N",
        help="most files of a folder per micro-batch",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def org_list(parser: ArgumentParser) -> None:
    """Add options for the organisation list file."""
    parser.add_argument(
        "--list", required=True, help="text file with one organisation per line"
    )
    parser.add_argument(
        "--numbered",
        action="store_true",
        help="list lines start with a number and a tab",
    )


def monitor_output(parser: ArgumentParser) -> None:
    """Add the output table, checkpoint and follow options for a streaming monitor."""
    into(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="lasting folder for progress and state"
    )
    follow(parser)


def channel(parser: ArgumentParser) -> None:
    """Add options for a landing folder or Kafka topic; see :func:`resolve_channel`."""
    group = parser.add_argument_group(
        "messages", "either --folder, or --kafka and --topic"
    )
    group.add_argument("--folder", help="landing folder of messages")
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    group.add_argument("--topic", help="Kafka topic")
    group.add_argument(
        "--max-batch-messages",
        type=int,
        metavar="N",
        help="most Kafka messages per micro-batch",
    )


def query_name(parser: ArgumentParser) -> None:
    """Add the query name argument and list the queries with their summaries in the help text."""
    queries = get_all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {get_query_summary(query)}" for name, query in queries.items()
    )


def resolve_channel(args: Namespace) -> MessageChannel:
    """Return the landing folder or Kafka topic specified by the options."""
    if args.folder and not args.kafka:
        return LandingFolder(args.folder, args.max_batch_files)
    if args.kafka and args.topic and not args.folder:
        return KafkaTopic(args.kafka, args.topic, args.max_batch_messages)
    raise UsageError("give either --folder, or --kafka and --topic")
