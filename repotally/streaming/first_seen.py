"""Deduplicate a stream by repository id, keeping the first record.

``dropDuplicates`` would keep an arbitrary record within a micro-batch and shuffle all duplicates
of an id to one task. A streaming aggregation picks the earliest record, pre-aggregates hot keys
before the shuffle, and looks up only the batch's ids in Spark's state store.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from repotally.functions.payloads import parse_payload_records
from repotally.functions.times import utc_date
from repotally.operators.cleaning import has_valid_size, has_required_fields
from repotally.schemas import RECORD_FIELDS
from repotally.workspace import materialise_with_metrics


def stream_first_seen_records(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return an update-mode stream of the first record per id; see :func:`filter_new_records`.

    Each record includes its ``position`` and the message columns listed in ``carried``. One extra
    row per batch, with a null id, holds the counts read by :func:`stage_new_records`.
    """
    parsed = coalesce(parse_payload_records(col("msg_value"), fields), array())
    # A null sentinel record is prepended at position -1 so that every message is counted.
    is_sentinel = col("position") < 0
    records = (
        messages.select("*", explode(array(parsed)).alias("parsed"))
        .select(
            "msg_seq",
            *carried,
            # In a streaming query this is the batch timestamp, which is stable across retries.
            current_timestamp().alias("batch"),
            utc_date("msg_time").alias("day"),
            size("parsed").alias("records"),
            posexplode(array_prepend("parsed", None)).alias("place", "record"),
        )
        .select("*", (col("place") - 1).alias("position"), "record.*")
        .filter(is_sentinel | has_required_fields())
    )
    record_struct = struct(
        "msg_seq", "position", *carried, *[name for name in fields if name != "id"]
    )
    return records.groupBy(
        "id", when(is_sentinel, col("batch")).alias("counted_batch")
    ).agg(
        F.min(record_struct).alias("first"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
        count_if(is_sentinel).alias("messages"),
        F.sum(when(is_sentinel, col("records"))).alias("records"),
        F.min("day").alias("batch_day"),
    )


def filter_new_records(batch: DataFrame) -> DataFrame:
    """Filter a :func:`stream_first_seen_records` batch to new ids and the batch counts row."""
    return batch.filter("is_new").select(
        "id", "first.*", "messages", "records", "batch_day"
    )


class BatchStats(NamedTuple):
    """Micro-batch statistics. A new entry is the first record for an id, if its size is valid.

    ``batch_day`` is the UTC date on which the oldest message was sent.
    """

    messages: int
    records: int
    batch_day: date | None
    new_entries: int
    least_id: int | None
    greatest_id: int | None


def stage_new_records(batch: DataFrame) -> tuple[DataFrame, BatchStats]:
    """Stage the :func:`filter_new_records` output in shared storage and return it with its stats.

    Caching is not enough: Spark does not recognise a cached stateful batch on the second side of a
    join, and every cache miss or lost block reruns the stateful operator.
    """
    valid_id = when(has_valid_size(), col("id"))
    new_records, metrics = materialise_with_metrics(
        filter_new_records(batch),
        messages=zeroifnull(F.sum("messages")),
        records=zeroifnull(F.sum("records")),
        batch_day=F.min("batch_day"),
        new_entries=count(valid_id),
        least_id=F.min(valid_id),
        greatest_id=F.max(valid_id),
    )
    return new_records, BatchStats(*[metrics[name] for name in BatchStats._fields])
