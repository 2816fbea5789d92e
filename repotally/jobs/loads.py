"""Batch loads into the repository table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from repotally.functions.responses import HTTP_OK
from repotally.operators.cleaning import clean_records, is_valid_record, to_table_rows
from repotally.operators.dedup import first_per_key
from repotally.operators.joins import (
    anti_join,
    with_match_flag,
    skew_safe_join,
    prefilter,
)
from repotally.operators.key_filter import add_keys, probe_key_filter, store_key_filter
from repotally.operators.records import parse_messages
from repotally.operators.sightings import get_latest_snapshots
from repotally.schemas import (
    RECORD_FIELDS,
    REPOSITORY_COLUMNS,
    REPOSITORY_KEY,
    REPOSITORY_SCHEMA,
)
from repotally.sinks.tables import (
    append_by_name,
    find_new_rows,
    read_table,
    rewrite_table,
)
from repotally.sources.messages import LandingFolder
from repotally.workspace import materialise, materialise_with_metrics

logger = logging.getLogger(__name__)


def _missing_rows_with_prefilter(
    candidates: DataFrame, table: str, key_filter: str
) -> DataFrame:
    """Like :func:`find_new_rows`, but only look up keys that pass the Bloom filter."""
    spark = candidates.sparkSession
    existing = read_table(spark, table, REPOSITORY_SCHEMA)
    if not spark.catalog.tableExists(key_filter):
        store_key_filter(existing, REPOSITORY_KEY, key_filter)
    probed, metrics = materialise_with_metrics(
        probe_key_filter(candidates, REPOSITORY_KEY, spark.table(key_filter)),
        doubtful=count_if("maybe_stored"),
    )
    if metrics["doubtful"]:
        matching = prefilter(
            existing, probed.filter("maybe_stored"), ["id"], metrics["doubtful"]
        )
        probed = anti_join(probed, matching, REPOSITORY_KEY)
    return probed.drop("maybe_stored")


def _append_missing(
    candidates: DataFrame, table: str, key_filter: str | None
) -> DataFrame:
    """Append candidates with a new (id, owner) key and return them with all their columns."""
    if key_filter:
        new_rows = _missing_rows_with_prefilter(candidates, table, key_filter)
    else:
        new_rows = find_new_rows(candidates, table, REPOSITORY_KEY)
    # Materialise first: re-evaluating the anti-join after the append would return no rows.
    new_rows, metrics = materialise_with_metrics(new_rows)
    if key_filter and metrics["rows"]:
        # Update the Bloom filter before appending so it never has false negatives.
        add_keys(new_rows, REPOSITORY_KEY, key_filter)
    if metrics["rows"] or not candidates.sparkSession.catalog.tableExists(table):
        append_by_name(new_rows.select(*REPOSITORY_COLUMNS), table)
    logger.info("appended %d rows to %s", metrics["rows"], table)
    return new_rows


def land_responses(responses: DataFrame, backlog: LandingFolder) -> None:
    """Write the body of each successful response to the landing folder in arrival order."""
    successful = responses.filter(col("status_code") == HTTP_OK)
    backlog.send(
        successful.select("fetch_id", col("body").alias("payload")), "fetch_id"
    )


def backfill(
    messages: DataFrame, table: str, key_filter: str | None = None
) -> DataFrame:
    """Load a backlog in one batch, appending the same rows as the streaming job would.

    Returns the appended rows with their source ``msg_seq``. ``key_filter`` names a Bloom filter of
    the table's keys, which is created if missing and kept up to date. It avoids table lookups for
    new keys, but is only correct if every load into the table uses it.
    """
    records = parse_messages(messages.select("msg_seq", "msg_value"))
    candidates = clean_records(records, ["msg_seq", "position"], keep=["msg_seq"])
    return _append_missing(candidates, table, key_filter)


def rebuild_from_archive(snapshots: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the cleaned first snapshot of each id and return the result."""
    return rewrite_table(clean_records(snapshots, ["snapshot_id"]), table)


def get_first_valid_records(snapshots: DataFrame) -> DataFrame:
    """Return the first valid snapshot per (id, owner), with its ``snapshot_id`` and ``seen_at``.

    Unlike the streaming job, this keeps a row even if an earlier record with the same id was
    invalid or had a different owner.
    """
    valid_rows = to_table_rows(
        snapshots.filter(is_valid_record()), keep=["snapshot_id", "seen_at"]
    )
    return first_per_key(valid_rows, REPOSITORY_KEY, ["snapshot_id"])


def append_missing_from_archive(
    snapshots: DataFrame, table: str, key_filter: str | None = None
) -> DataFrame:
    """Append and return the first valid snapshot of each (id, owner) missing from the table."""
    return _append_missing(get_first_valid_records(snapshots), table, key_filter)


def upsert_latest(snapshots: DataFrame, table: str) -> DataFrame:
    """Upsert the latest valid snapshot of each id, replacing all existing rows with that id.

    Returns the new table contents with an ``action`` column: ``updated``, ``inserted`` or ``kept``.
    """
    existing = snapshots.sparkSession.table(table).select(*REPOSITORY_COLUMNS)
    latest = get_latest_snapshots(snapshots.filter(is_valid_record()), *RECORD_FIELDS)
    incoming = materialise(to_table_rows(latest))
    upserts = with_match_flag(incoming, existing, ["id"], "was_stored").select(
        *REPOSITORY_COLUMNS,
        when(col("was_stored"), "updated").otherwise("inserted").alias("action"),
    )
    unchanged = skew_safe_join(existing, incoming.select("id"), ["id"], "left_anti")
    return rewrite_table(
        upserts.unionByName(unchanged.withColumn("action", lit("kept"))), table
    )
