"""Shared views of the snapshot archive, which may contain duplicate, resent or late rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from repotally.operators.dedup import first_per_key, last_per_key
from repotally.operators.ordered import KeyOrder

# Snapshots are ordered by poll time, with arrival order as the tie-breaker.
RECENCY_ORDER = ("seen_at", "snapshot_id")


def deduplicate_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return ``snapshot_id`` and ``columns``, deduplicated by ``snapshot_id``.

    Duplicates are identical, so it does not matter which one is kept.
    """
    projected = snapshots.select("snapshot_id", *columns)
    return first_per_key(projected, ["snapshot_id"], ["snapshot_id"])


def get_latest_snapshots(
    snapshots: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest snapshot per id, plus any aggregates over all of its snapshots."""
    required_columns = dict.fromkeys(["id", *RECENCY_ORDER, *columns])
    projected = snapshots.filter(col("id").isNotNull()).select(*required_columns)
    return last_per_key(projected, ["id"], RECENCY_ORDER, **aggregates)


def build_timelines(snapshots: DataFrame, *columns: str) -> tuple[DataFrame, KeyOrder]:
    """Return the last snapshot to arrive per id and poll time, and the ordering within each id."""
    projected = snapshots.filter(col("id").isNotNull()).select(
        "id", *RECENCY_ORDER, *columns
    )
    order = KeyOrder.probe(projected, ["id"], ["seen_at"])
    if not order.cuts:
        # With no hot keys, one shuffle by id serves both the deduplication and the later scans.
        projected = projected.repartition("id")
    return (
        last_per_key(projected, ["id", "seen_at"], ["snapshot_id"]).drop("snapshot_id"),
        order,
    )


def pair_consecutive_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Add each snapshot's predecessor as ``previous``, dropping the first snapshot per id."""
    timelines, order = build_timelines(snapshots, *columns)
    return order.with_previous(timelines, *columns).filter(col("previous").isNotNull())
