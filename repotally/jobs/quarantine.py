"""Quarantine tables for rows dropped by parsing or cleaning, with the rejection reason."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    isnotnull,
    octet_length,
    size,
    transform,
    when,
    zeroifnull,
)

from repotally.functions.payloads import parse_payload_records
from repotally.operators.cleaning import has_required_fields
from repotally.operators.joins import skew_safe_join
from repotally.operators.sightings import deduplicate_snapshots
from repotally.sinks.tables import replace_table

logger = logging.getLogger(__name__)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages in which no record has an id, adding ``reason`` and ``value_bytes``.

    The reason is ``no_value``, ``empty_list``, ``malformed`` or ``no_id``.
    """

    def rejection_reason(records: Column) -> Column:
        return (
            when(col("value_bytes") == 0, "no_value")
            .when(records.isNull(), "malformed")
            .when(size(records) == 0, "empty_list")
            .when(array_max(records["id"]).isNull(), "no_id")
        )

    # Exploding an array of zero or one reasons filters and labels rows with one parse per payload.
    parsed = array(parse_payload_records(col("msg_value"), ["id"]))
    reasons = F.filter(transform(parsed, rejection_reason), isnotnull)
    value_bytes = zeroifnull(octet_length("msg_value")).cast("bigint")
    return messages.withColumn("value_bytes", value_bytes).withColumn(
        "reason", explode(reasons)
    )


def rejected_records(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated archive records that cleaning drops, with the first matching ``reason``.

    For ``repeat_id`` rows, ``first_snapshot_id`` identifies the first occurrence.
    """
    records = deduplicate_snapshots(snapshots, *snapshots.drop("snapshot_id").columns)
    first_snapshots = (
        snapshots.filter(has_required_fields())
        .groupBy("id")
        .agg(F.min("snapshot_id").alias("first_copy"))
    )
    reason = (
        when(col("id").isNull(), "null_id")
        .when(col("html_url").isNull(), "null_url")
        .when(col("first_copy") < col("snapshot_id"), "repeat_id")
        .when(col("size").isNull(), "null_size")
        .when(col("size") < 0, "negative_size")
    )
    return (
        skew_safe_join(records, first_snapshots, ["id"], "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn(
            "first_snapshot_id", expr("if(reason = 'repeat_id', first_copy, NULL)")
        )
        .drop("first_copy")
    )


def quarantine(rejected: DataFrame, table: str) -> dict[str, int]:
    """Overwrite ``table`` with the rejected rows, then log and return the row count per reason."""
    counts = dict(replace_table(rejected, table).groupBy("reason").count().collect())
    for reason, count in sorted(counts.items()):
        logger.info("%s: %d rows for %s", table, count, reason)
    return counts
