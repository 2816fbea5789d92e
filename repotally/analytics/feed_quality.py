"""Data quality checks for crawler responses and topic messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    when,
    zeroifnull,
)

from repotally.functions.payloads import json_type, parse_tagged_objects
from repotally.functions.responses import HTTP_OK, PAGE_SIZE
from repotally.functions.times import MICROS_PER_SECOND, micros_between
from repotally.operators.ordered import KeyOrder, running_max
from repotally.operators.records import parse_messages
from repotally.operators.sightings import deduplicate_snapshots
from repotally.schemas import RECORD_FIELDS

# No delay, 1 minute, 1 hour, 1 day, 1 week and 30 days.
DELAYS_IN_SECONDS = (0, 60, 3_600, 86_400, 604_800, 2_592_000)


def _deduplicate_entries(map_col: Column) -> Column:
    """Return a parsed JSON object's entries, keeping only the last occurrence of each key."""
    keys = map_keys(map_col)
    entries = map_entries(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    return when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the record count and first/last seen times for each top-level key and JSON type."""
    json_objects = messages.select(
        "msg_time", explode(parse_tagged_objects(col("msg_value"))).alias("members")
    )
    return (
        json_objects.select("msg_time", inline(_deduplicate_entries(col("members"))))
        .groupBy(col("key").alias("field"), json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*RECORD_FIELDS))
        .select("field", "json_type", "declared", "records", "first_seen", "last_seen")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    offsets = messages.select("msg_partition", "msg_offset", "msg_time")
    order = KeyOrder.probe(offsets, ["msg_partition"], ["msg_offset"])
    return (
        order.with_previous(offsets, "msg_time")
        .filter("previous.msg_offset + 1 < msg_offset")
        .selectExpr(
            "msg_partition",
            "previous.msg_offset + 1 AS gap_start",
            "msg_offset - 1 AS gap_end",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def detect_page_truncation(responses: DataFrame) -> DataFrame:
    """Count pages and distinct ids per organisation, flagging full pages as likely truncated."""
    pages = responses.filter(col("status_code") == HTTP_OK).selectExpr(
        "org", "body AS msg_value"
    )
    return (
        parse_messages(pages, ["id"], keep_barren=True)
        .groupBy("org")
        .agg(
            count_if(zeroifnull("position") == 0).alias("pages"),
            zeroifnull(F.max("position") + 1).cast("bigint").alias("largest_page"),
            count_distinct("id").alias("distinct_ids"),
        )
        .withColumn("page_full", col("largest_page") >= PAGE_SIZE)
    )


def lateness_profile(
    snapshots: DataFrame, delays: Sequence[int] = DELAYS_IN_SECONDS
) -> DataFrame:
    """Count late records and affected organisations for each watermark delay, in seconds.

    Lateness is how far a record's poll time lags the maximum poll time of earlier arrivals.
    """
    order = KeyOrder.probe(snapshots, [], ["snapshot_id"])
    arrivals = order.scan(
        deduplicate_snapshots(snapshots, "org", "seen_at"),
        before={"newest": running_max("seen_at")},
    )
    lateness = micros_between("seen_at", "newest")
    late_counts = [
        count_if(lateness > delay * MICROS_PER_SECOND).alias(f"over_{delay}")
        for delay in delays
    ]
    per_org = arrivals.groupBy("org").agg(count("*").alias("records"), *late_counts)
    per_delay = [
        struct(
            lit(delay).cast("bigint").alias("delay_seconds"),
            zeroifnull(F.sum(f"over_{delay}")).alias("late_records"),
            count_if(col(f"over_{delay}") > 0).alias("late_orgs"),
            zeroifnull(F.sum("records")).alias("records"),
        )
        for delay in delays
    ]
    return per_org.agg(array(*per_delay).alias("delays")).select(inline("delays"))
