"""CLI commands. Each one reads its inputs and passes them to a single job."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from repotally.cli import options
from repotally.cli.options import resolve_channel, option
from repotally.jobs import loads, upkeep
from repotally.jobs.end_to_end import SKIPPED_TABLE, run_all_stages
from repotally.jobs.incremental_reports import IncrementalReports
from repotally.jobs.publish import publish_payloads
from repotally.jobs.quarantine import quarantine, rejected_messages, rejected_records
from repotally.jobs.refetch import pending_fetches
from repotally.jobs.reports import refresh_reports
from repotally.jobs.salvage import recover_truncated_messages
from repotally.jobs.widen import add_detail_columns
from repotally.operators.sightings import deduplicate_snapshots
from repotally.plans.catalogue import get_all_queries
from repotally.schemas import (
    RECORD_FIELDS,
    REPOSITORY_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from repotally.sinks.console import show_report
from repotally.sinks.exports import export_by_year, export_records
from repotally.sinks.tables import replace_table
from repotally.sources.messages import (
    LandingFolder,
    file_limit_options,
    read_payload_files,
)
from repotally.sources.org_list import read_org_lines
from repotally.streaming.base import StreamJob
from repotally.streaming.deliveries import DeliveryCheck, build_payload_events
from repotally.streaming.ingest import IngestJob
from repotally.streaming.live_report import LiveLanguageReport
from repotally.streaming.monitors import FetchErrorRate, HourlyVolume
from repotally.streaming.sessions import FetchSessions
from repotally.streaming.sightings import BoundedDedup, LatestSightings, StarSurges

CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A CLI command. If ``keeps_tables`` is set, it requires a persistent catalog."""

    name: str
    run: CommandHandler
    options: tuple[options.Options, ...]
    keeps_tables: bool


COMMANDS: list[Command] = []


def command(
    *option_groups: options.Options, keeps_tables: bool = True
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a command named after it, with its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS.append(
            Command(
                handler.__name__.replace("_", "-"), handler, option_groups, keeps_tables
            )
        )
        return handler

    return register


def _table_name(args: Namespace) -> str:
    return f"{args.database}.{args.table}"


def _target_table_name(args: Namespace) -> str:
    return f"{args.database}.{args.into}"


def _optional_table_name(args: Namespace, table: str | None) -> str | None:
    return table and f"{args.database}.{table}"


def _stream_reader(spark: SparkSession, args: Namespace) -> DataStreamReader:
    return spark.readStream.options(**file_limit_options(args.max_batch_files))


def _read_responses(
    reader: DataFrameReader | DataStreamReader, args: Namespace
) -> DataFrame:
    return reader.schema(RESPONSE_SCHEMA).parquet(args.responses)


def _read_archive(
    reader: DataFrameReader | DataStreamReader, args: Namespace
) -> DataFrame:
    return reader.schema(SNAPSHOT_SCHEMA).parquet(args.archive)


def _run_monitor(
    job_class: type[StreamJob], stream_df: DataFrame, args: Namespace
) -> None:
    monitor = job_class(
        stream_df.sparkSession, _target_table_name(args), args.checkpoint
    )
    monitor.start(stream_df, args.follow).awaitTermination()


@command(options.org_list, options.responses, options.channel)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each listed organisation's latest payload as one message."""
    skipped_table = f"{args.database}.{SKIPPED_TABLE}"
    responses_df = _read_responses(spark.read, args)
    publish_payloads(
        spark,
        args.list,
        responses_df,
        resolve_channel(args),
        skipped_table,
        args.numbered,
    )


@command(options.org_list, options.responses, options.into)
def refetch(spark: SparkSession, args: Namespace) -> None:
    """List the organisations that the crawler should refetch, and when."""
    org_lines_df = read_org_lines(spark, args.list, args.numbered)
    replace_table(
        pending_fetches(org_lines_df, _read_responses(spark.read, args)),
        _target_table_name(args),
    )


@command(
    options.channel,
    options.table,
    options.checkpoint,
    options.follow,
    option(
        "--metrics-table",
        metavar="TABLE",
        help="table that gets one row of counts per batch",
    ),
    option(
        "--ledger-table",
        metavar="TABLE",
        help="table that gets the decision on each id",
    ),
    options.warehouse,
    options.quiet,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into the repository table."""
    messages_df = resolve_channel(args).stream(spark)
    job = IngestJob(
        spark,
        _table_name(args),
        args.checkpoint,
        preview=not args.quiet,
        metrics_table=_optional_table_name(args, args.metrics_table),
        ledger_table=_optional_table_name(args, args.ledger_table),
    )
    job.start(messages_df, args.follow).awaitTermination()


@command(options.table, options.warehouse, options.quiet)
def reports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six report tables from the repository table."""
    refresh_reports(spark, args.database, args.table, preview=not args.quiet)


@command(
    options.org_list,
    options.responses,
    options.channel,
    options.table,
    options.checkpoint,
    options.warehouse,
    options.quiet,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the publish, ingest and report stages in sequence."""
    run_all_stages(
        spark,
        args.list,
        _read_responses(spark.read, args),
        resolve_channel(args),
        args.database,
        args.table,
        checkpoint=args.checkpoint,
        numbered_list=args.numbered,
        preview=not args.quiet,
    )


@command(
    option(
        "--payload-files",
        metavar="FOLDER",
        help="one raw payload per file, not messages",
    ),
    options.channel,
    options.table,
    options.key_filter,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a backlog of messages or raw payload files in one batch."""
    if args.payload_files:
        backlog_df = read_payload_files(spark, args.payload_files)
    else:
        backlog_df = resolve_channel(args).read(spark)
    loads.backfill(
        backlog_df, _table_name(args), _optional_table_name(args, args.key_filter)
    )


@command(
    options.channel,
    option("--output", required=True, help="landing folder to publish to"),
)
def salvage_cut(spark: SparkSession, args: Namespace) -> None:
    """Republish the complete records from truncated messages."""
    order_column = "msg_offset" if args.kafka else "msg_seq"
    destination = LandingFolder(args.output, args.max_batch_files)
    recover_truncated_messages(
        resolve_channel(args).read(spark), destination, order_column
    )


@command(options.archive, options.table)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the repository table from the earliest snapshots in the archive."""
    loads.rebuild_from_archive(_read_archive(spark.read, args), _table_name(args))


@command(options.archive, options.table, options.key_filter)
def top_up(spark: SparkSession, args: Namespace) -> None:
    """Append archive records whose (id, owner) key is missing from the repository table."""
    key_filter_table = _optional_table_name(args, args.key_filter)
    loads.append_missing_from_archive(
        _read_archive(spark.read, args), _table_name(args), key_filter_table
    )


@command(options.archive, options.table)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the archive's latest snapshots into the repository table."""
    loads.upsert_latest(_read_archive(spark.read, args), _table_name(args))


@command(options.table)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the repository table into large files, deduplicating by id and owner."""
    upkeep.compact(spark, _table_name(args))


@command(options.org_list, options.table)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete repositories whose owner is not on the organisation list."""
    upkeep.purge_unlisted(
        read_org_lines(spark, args.list, args.numbered), _table_name(args)
    )


@command(options.channel, options.table)
def widen(spark: SparkSession, args: Namespace) -> None:
    """Add description, fork flag, licence and topics columns to the repository table."""
    add_detail_columns(resolve_channel(args).read(spark), _table_name(args))


@command(
    option(
        "--increment",
        metavar="FOLDER",
        help="new repository rows; the path identifies them",
    ),
    options.table,
)
def merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Merge an increment into the reports, or initialise their running totals if none is given."""
    incremental_reports = IncrementalReports(spark, args.database)
    if args.increment:
        incremental_reports.merge(
            spark.read.schema(REPOSITORY_SCHEMA).parquet(args.increment), args.increment
        )
    else:
        incremental_reports.rebuild(spark.table(_table_name(args)))


@command(options.channel, options.into)
def quarantine_messages(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that identify no repository, with the rejection reason."""
    quarantine(
        rejected_messages(resolve_channel(args).read(spark)), _target_table_name(args)
    )


@command(options.archive, options.into)
def quarantine_records(spark: SparkSession, args: Namespace) -> None:
    """Quarantine archive records dropped during cleaning, with the rejection reason."""
    quarantine(
        rejected_records(_read_archive(spark.read, args)), _target_table_name(args)
    )


@command(options.table, options.into)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the repository table with parsed timestamps, partitioned by creation year."""
    export_by_year(spark.table(_table_name(args)), _target_table_name(args))


@command(
    options.archive,
    option("--output", required=True, help="new folder for the JSON files"),
)
def export_json(spark: SparkSession, args: Namespace) -> None:
    """Export the archive's raw records as JSON lines."""
    export_records(
        deduplicate_snapshots(_read_archive(spark.read, args), *RECORD_FIELDS),
        args.output,
    )


@command(options.channel, options.monitor_output)
def watch_languages(spark: SparkSession, args: Namespace) -> None:
    """Track repository counts and maximum stars per language from the message stream."""
    _run_monitor(LiveLanguageReport, resolve_channel(args).stream(spark), args)


@command(options.channel, options.monitor_output)
def watch_volume(spark: SparkSession, args: Namespace) -> None:
    """Count messages, bytes and records per hour."""
    _run_monitor(HourlyVolume, resolve_channel(args).stream(spark), args)


@command(options.responses, options.monitor_output)
def watch_errors(spark: SparkSession, args: Namespace) -> None:
    """Monitor the fetch error rate over a one-hour sliding window."""
    _run_monitor(
        FetchErrorRate, _read_responses(_stream_reader(spark, args), args), args
    )


@command(options.responses, options.monitor_output)
def watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each organisation's fetches and retries into sessions."""
    _run_monitor(
        FetchSessions, _read_responses(_stream_reader(spark, args), args), args
    )


@command(options.responses, options.channel, options.monitor_output)
def watch_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Check that every fetched payload is published exactly once and on time."""
    responses_df = _read_responses(_stream_reader(spark, args), args)
    _run_monitor(
        DeliveryCheck,
        build_payload_events(responses_df, resolve_channel(args).stream(spark)),
        args,
    )


@command(options.archive, options.monitor_output)
def watch_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest snapshot of each repository."""
    _run_monitor(
        LatestSightings, _read_archive(_stream_reader(spark, args), args), args
    )


@command(options.archive, options.monitor_output)
def watch_weekly(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate snapshots, emitting at most one per repository every seven days."""
    _run_monitor(BoundedDedup, _read_archive(_stream_reader(spark, args), args), args)


@command(options.archive, options.monitor_output)
def watch_surges(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a repository's star count rises or drops sharply."""
    _run_monitor(StarSurges, _read_archive(_stream_reader(spark, args), args), args)


@command(
    options.query_name,
    option("--data", required=True, help="dataset folder with the five Parquet tables"),
    option(
        "--output",
        help="new Parquet folder for the result; without it a preview is printed",
    ),
    keeps_tables=False,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show_report(args.name, result_df)
