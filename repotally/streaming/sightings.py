"""Streaming jobs for repository snapshots: upserts, watermarked deduplication and alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from repotally.operators import kernels
from repotally.operators.cleaning import fill_defaults, is_valid_record
from repotally.operators.dedup import last_per_key
from repotally.operators.joins import split_by_match
from repotally.operators.sightings import RECENCY_ORDER
from repotally.schemas import RECORD_FIELDS
from repotally.sinks.merges import MergedTable, build_partition_predicate
from repotally.streaming.base import ForeachBatchJob, StreamJob, get_batch_key
from repotally.workspace import cached

# How long, in event time, an id is retained in the deduplication state.
DEDUP_WATERMARK_DELAY = "7 days"

# Minimum absolute change in star count that triggers an alert.
SURGE_STAR_THRESHOLD = 50

# Number of id hash buckets for the alert state. Changing it requires a new checkpoint.
SURGE_BUCKETS = 2048

LATEST_BUCKETS = 16


class LatestSightings(ForeachBatchJob):
    """Upsert each repository's latest valid snapshot and first-seen timestamp.

    Snapshots are compared by event time, so stale or duplicate ones never overwrite newer data,
    even after checkpoint loss. The table is partitioned by id hash into a fixed number of
    ``buckets``, and each batch rewrites only those containing its ids. Use about one bucket per
    100 MB of expected table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        checkpoint: str | None = None,
        buckets: int = LATEST_BUCKETS,
    ) -> None:
        super().__init__(spark, table, checkpoint)
        self._buckets = buckets
        # The column name includes the bucket count, so a table with a different count is rejected.
        self._bucket = f"bucket_of_{buckets}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("id"), lit(self._buckets))
        return fill_defaults(stream.where(is_valid_record())).select(
            *RECORD_FIELDS,
            "org",
            "seen_at",
            col("seen_at").alias("first_seen_at"),
            "snapshot_id",
            bucket.alias(self._bucket),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
            latest_df = last_per_key(
                snapshots, ["id"], RECENCY_ORDER, earliest=F.min("first_seen_at")
            )
            return latest_df.withColumn("first_seen_at", col("earliest")).drop(
                "earliest"
            )

        def upsert_snapshots(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = split_by_match(existing_df, updates_df, ["id"])
            merged_df = unmatched_df.unionByName(
                get_latest_snapshots(matched_df.unionByName(updates_df))
            )
            return merged_df.hint("rebalance", self._bucket)

        with cached(get_latest_snapshots(batch)) as updates_df:
            partition_predicate = build_partition_predicate(
                self._bucket, updates_df.agg(collect_set(self._bucket)).first()[0]
            )
            table = MergedTable(
                batch.sparkSession, self.table, batch.schema, self._bucket
            )
            table.merge(
                get_batch_key(batch, batch_id), upsert_snapshots, partition_predicate
            )


class BoundedDedup(StreamJob):
    """Emit each id at most once per :data:`DEDUP_WATERMARK_DELAY`, then evict it from state.

    Rows that lag the latest snapshot by more than this delay may be dropped.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots = stream.where("id IS NOT NULL").select(
            "snapshot_id", "id", "org", "seen_at", "stargazers_count"
        )
        # Spark's streaming deduplication shuffles every row, so deduplicate each Arrow batch first
        # to limit hot-key skew. An id's latest row is within the watermark if any of its rows is.
        deduplicate_batches = partial(kernels.newest_per_key, key="id", time="seen_at")
        return (
            snapshots.mapInArrow(deduplicate_batches, snapshots.schema)
            .withWatermark("seen_at", DEDUP_WATERMARK_DELAY)
            .dropDuplicatesWithinWatermark(["id"])
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(self.table, format="parquet")


class StarSurges(ForeachBatchJob):
    """Append an alert when a repository's stars change by :data:`SURGE_STAR_THRESHOLD` or more.

    A snapshot is accepted only if it is newer than all earlier arrivals for its id. It is compared
    with the last accepted snapshot, which is held in state. Each task drops the stale rows it can
    detect before the shuffle, so it keeps one row per id and poll regardless of input volume.

    Spark calls Python once per key and batch, which costs far more than the comparisons. Ids are
    therefore hashed into :data:`SURGE_BUCKETS` buckets, and each call processes a whole bucket.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots = stream.where("id IS NOT NULL AND stargazers_count >= 0").selectExpr(
            "snapshot_id",
            "id",
            "org",
            "unix_micros(seen_at) seen_at",
            "stargazers_count stars",
        )
        bucket = pmod(F.hash(col("id").cast("bigint")), lit(SURGE_BUCKETS))
        alerts = (
            snapshots.mapInArrow(kernels.drop_overtaken, snapshots.schema)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInPandasWithState(
                kernels.make_surge_detector(SURGE_STAR_THRESHOLD, snapshots.columns),
                f"{snapshots.schema.toDDL()}, previous_seen_at bigint, previous_stars int",
                "last_accepted binary",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )
        timestamp_columns = {
            name: timestamp_micros(name) for name in ("seen_at", "previous_seen_at")
        }
        star_change = expr("bigint(stars) - previous_stars")
        return alerts.withColumns({**timestamp_columns, "star_change": star_change})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.append_once(batch, self.table, ["snapshot_id"], batch_id)
