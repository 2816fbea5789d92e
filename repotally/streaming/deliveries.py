"""Reconcile fetches with topic messages to check for timely, exactly-once delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

from repotally.functions.responses import is_publishable
from repotally.functions.times import MICROS_PER_MINUTE, utc_date, whole_periods
from repotally.operators.joins import anti_join, skew_safe_join, filter_by_batch_keys
from repotally.operators.ordered import KeyOrder, running_min, running_sum
from repotally.sinks.merges import MergedTable, build_partition_predicate
from repotally.streaming.base import ForeachBatchJob, get_batch_key
from repotally.workspace import cached

# A message matches a fetch if it has the same payload and is sent within this window (inclusive).
DELIVERY_WINDOW_MICROS = 10 * MICROS_PER_MINUTE

_STATUS_SQL = "CASE deliveries WHEN 0 THEN 'undelivered' WHEN 1 THEN 'delivered' ELSE 'repeated' END"
_SLOT_KEYS = ("digest", "slot")


def build_payload_events(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Union fetches and messages and hash each payload; ``fetch_id`` is null for messages."""
    fetch_events = responses.filter(is_publishable()).select(
        col("body").cast("binary").alias("payload"),
        col("fetched_at").alias("event_time"),
        "fetch_id",
        "org",
    )
    message_events = messages.selectExpr(
        "msg_value AS payload", "msg_time AS event_time", "string(msg_seq) AS message"
    )
    events = fetch_events.unionByName(
        message_events.filter("payload IS NOT NULL"), allowMissingColumns=True
    )
    return events.withColumn("digest", unhex(sha2("payload", 256))).drop("payload")


def _assign_time_slots(events: DataFrame) -> DataFrame:
    """Bucket events into slots of one delivery window, copying messages to the previous slot."""
    event_micros = unix_micros("event_time")
    slot_offsets = when(col("fetch_id").isNull(), lit([0, 1])).otherwise(lit([0]))
    return events.withColumn("slots_back", explode(slot_offsets)).withColumns(
        {
            "slot": whole_periods(event_micros, DELIVERY_WINDOW_MICROS)
            - col("slots_back"),
            "phase": pmod(event_micros, lit(DELIVERY_WINDOW_MICROS)),
        }
    )


def _count_deliveries(slotted_events: DataFrame) -> DataFrame:
    """Count deliveries per fetch using running sums instead of a fetch-to-message join.

    ``phase`` is the time offset within a slot. A fetch matches messages at or after its phase in
    the same slot, and at or before its phase in the next slot. This avoids a join explosion on
    common payloads such as ``[]``.
    """
    is_same_slot_message = col("fetch_id").isNull() & (col("slots_back") == 0)
    is_next_slot_message = col("slots_back") == 1
    phase_counts = slotted_events.groupBy(*_SLOT_KEYS, "phase").agg(
        count_if(is_same_slot_message).alias("own"),
        F.min(when(is_same_slot_message, col("event_time"))).alias("own_at"),
        count_if(is_next_slot_message).alias("next"),
        F.min(when(is_next_slot_message, col("event_time"))).alias("next_at"),
    )
    running_totals = KeyOrder.probe(slotted_events, _SLOT_KEYS, ["phase"]).scan(
        phase_counts,
        before={
            "next_before": running_sum("next"),
            "next_before_at": running_min("next_at"),
        },
        after={"own_after": running_sum("own"), "own_after_at": running_min("own_at")},
    )
    delivery_counts = running_totals.selectExpr(
        *_SLOT_KEYS,
        "phase",
        "own + own_after + next_before + next AS deliveries",
        "least(own_at, own_after_at, next_before_at, next_at) AS first_delivery",
    )
    return skew_safe_join(
        slotted_events.filter("fetch_id IS NOT NULL"),
        delivery_counts,
        [*_SLOT_KEYS, "phase"],
    ).selectExpr(
        "fetch_id",
        "org",
        "deliveries",
        "first_delivery",
        f"{_STATUS_SQL} AS status",
        "day",
    )


class DeliveryCheck(ForeachBatchJob):
    """Maintain delivery counts per successful fetch from a :func:`build_payload_events` stream.

    Fetches and messages can arrive arbitrarily late, so events are stored in ``<table>_events``.
    Both tables are partitioned by ``day``. Each batch reads only the affected partitions and
    recomputes only the affected slots. Duplicate events are counted once.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("day", utc_date("event_time"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events_table = f"{self.table}_events"
        with cached(batch.hint("rebalance", "day")) as events:
            events.write.saveAsTable(events_table, "parquet", "append", "day")
            batch_events = _assign_time_slots(events)
            slot_day = utc_date(timestamp_micros(col("slot") * DELIVERY_WINDOW_MICROS))
            row_count, affected_days = batch_events.agg(
                count("*"), collect_set(slot_day)
            ).first()

            # Also read the next day, whose first messages can match fetches in a day's last slot.
            partition_predicate = build_partition_predicate(
                "day",
                {*affected_days, *(day + timedelta(days=1) for day in affected_days)},
            )
            stored_events = _assign_time_slots(
                spark.table(events_table).filter(partition_predicate)
            )
            with (
                cached(
                    filter_by_batch_keys(
                        stored_events, batch_events, _SLOT_KEYS, row_count
                    ).distinct()
                ) as slotted_events,
                cached(_count_deliveries(slotted_events)) as delivery_counts,
            ):
                MergedTable(spark, self.table, delivery_counts.schema, "day").merge(
                    get_batch_key(batch, batch_id),
                    lambda existing_df: anti_join(
                        existing_df, delivery_counts, ["fetch_id"]
                    ).union(delivery_counts),
                    build_partition_predicate("day", affected_days),
                )
