"""Event-time window aggregations over topic messages and crawler fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from repotally.functions.payloads import record_count
from repotally.functions.responses import RATE_LIMIT_CODES, is_publishable
from repotally.operators.joins import anti_join
from repotally.session import session_setting
from repotally.sinks.merges import MergedTable
from repotally.streaming.base import ForeachBatchJob, get_batch_key
from repotally.workspace import materialise_with_metrics, temporary_scratch

# Partial aggregation runs before the shuffle, so the state stores receive few rows at any scale.
WINDOW_STATE_PARTITIONS = 4


class WindowMonitor(ForeachBatchJob):
    """Upsert windowed aggregates into a table, using the first column as the window key.

    There is no watermark, so late data always updates its window. The state holds one row per
    window and grows with the time range covered, not with data volume.
    """

    output_mode = "update"

    def start(self, stream: DataFrame, follow: bool = False) -> StreamingQuery:
        spark = stream.sparkSession
        with session_setting(
            spark, "spark.sql.shuffle.partitions", WINDOW_STATE_PARTITIONS
        ):
            return super().start(stream, follow)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            # Materialise the batch: the merge reads it twice and would miss a cache the second time.
            updates_df, metrics = materialise_with_metrics(batch)
            if metrics["rows"] or batch_id == 0:
                MergedTable(batch.sparkSession, self.table, batch.schema).merge(
                    get_batch_key(batch, batch_id),
                    lambda existing_df: anti_join(
                        existing_df, updates_df, batch.columns[:1]
                    ).union(updates_df),
                )


class HourlyVolume(WindowMonitor):
    """Count the messages, bytes and records sent to the topic per UTC hour."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        message_sizes = stream.select(
            "msg_time",
            zeroifnull(octet_length("msg_value")).alias("value_bytes"),
            record_count(col("msg_value")).alias("records"),
        )
        return message_sizes.groupBy(
            window("msg_time", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.sum("records").alias("records"),
            count_if(col("records") == 0).alias("barren_messages"),
        )


class FetchErrorRate(WindowMonitor):
    """Compute the fraction of fetches with no payload per one-hour window, sliding by 15 minutes."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        fetches = stream.select(
            "fetched_at", "status_code", (~is_publishable()).alias("failed")
        )
        sliding_window = window("fetched_at", "60 minutes", "15 minutes")
        return (
            fetches.groupBy(sliding_window["start"].alias("window_start"))
            .agg(
                count("*").alias("fetches"),
                count_if("failed").alias("failures"),
                count_if(col("status_code").isin(*RATE_LIMIT_CODES)).alias(
                    "rate_limited"
                ),
            )
            .withColumn("failure_rate", col("failures") / col("fetches"))
        )
