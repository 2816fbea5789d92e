"""Streaming ingestion: parse, clean and deduplicate messages into the repository table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from repotally.operators.cleaning import has_valid_size, to_table_rows
from repotally.operators.frames import create_empty_df
from repotally.operators.joins import with_match_flag, prefilter
from repotally.schemas import REPOSITORY_COLUMNS, REPOSITORY_KEY, REPOSITORY_SCHEMA
from repotally.sinks.console import show_batch
from repotally.sinks.tables import append_by_name, read_table, validate_schema
from repotally.streaming.base import ForeachBatchJob
from repotally.streaming.first_seen import (
    BatchStats,
    stream_first_seen_records,
    stage_new_records,
)
from repotally.workspace import cached, temporary_scratch

logger = logging.getLogger(__name__)


def get_candidate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, arrived: BatchStats
) -> DataFrame:
    """Return the existing keys that could match the incoming records.

    The batch's id range is pushed down to the scan. The job writes files sorted by id, so
    Parquet skips the row groups and pages outside that range.
    """
    in_range_df = existing_df.filter(
        col("id").between(arrived.least_id, arrived.greatest_id)
    )
    return prefilter(
        in_range_df.select(*REPOSITORY_KEY), incoming_df, ["id"], arrived.new_entries
    )


def _build_batch_metrics(arrived: BatchStats, inserted: int) -> dict[str, int]:
    return {
        "messages": arrived.messages,
        "records": arrived.records,
        "new_entries": arrived.new_entries,
        "inserted": inserted,
    }


class IngestJob(ForeachBatchJob):
    """Append each repository when first seen, unless it already exists under the same owner.

    Deduplication has two stages. The streaming state tracks every id seen so far, and new entries
    are checked against the target table, which also covers a restart without a checkpoint. A batch
    without new entries does not touch the table. Existing rows are never updated. The table is
    created on the first insert.

    ``preview`` prints each batch's schema and first rows. ``metrics_table`` gets one row per batch,
    which requires a row count of the target table. ``ledger_table`` gets one row per id, with its
    outcome and source message. ``stamp`` adds constant columns to every inserted row.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        checkpoint: str | None = None,
        *,
        preview: bool = False,
        metrics_table: str | None = None,
        ledger_table: str | None = None,
        stamp: Mapping[str, int | str] | None = None,
    ) -> None:
        super().__init__(spark, table, checkpoint)
        self._preview = preview
        self._metrics_table = metrics_table
        self._ledger_table = ledger_table
        self._stamp = [lit(value).alias(name) for name, value in (stamp or {}).items()]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream_first_seen_records(
            stream, carried=["msg_partition", "msg_offset"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            new_records, batch_stats = stage_new_records(batch)
            with cached(self._decide(new_records, batch_stats)) as outcomes_df:
                inserts_df = outcomes_df.filter("outcome = 'inserted'")
                insert_count = inserts_df.count() if batch_stats.new_entries else 0
                # Record these first: a batch retried after the append finds nothing to insert.
                if self._metrics_table:
                    self._record_metrics(
                        batch.sparkSession, batch_id, batch_stats, insert_count
                    )
                if self._ledger_table:
                    self._record_decisions(outcomes_df, batch_id)
                if self._preview and batch_stats.new_entries:
                    valid_df = self._as_stored(outcomes_df.filter(has_valid_size()))
                    show_batch(f"batch {batch_id}", valid_df)
                if insert_count:
                    append_by_name(
                        self._as_stored(inserts_df).sortWithinPartitions("id"),
                        self.table,
                    )
        summary = ", ".join(
            f"{name}={count}"
            for name, count in _build_batch_metrics(batch_stats, insert_count).items()
        )
        logger.info("batch %d into %s: %s", batch_id, self.table, summary)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(*REPOSITORY_COLUMNS, *self._stamp)

    def _decide(self, new_records: DataFrame, arrived: BatchStats) -> DataFrame:
        """Convert each new id's first record to a table row with source columns and ``outcome``."""
        spark = new_records.sparkSession
        source_columns = ["msg_partition", "msg_offset", "position"]
        incoming_df = to_table_rows(
            new_records.filter("id IS NOT NULL"), keep=source_columns
        )
        existing_keys = create_empty_df(spark, REPOSITORY_SCHEMA)
        if arrived.new_entries:
            valid_df = self._as_stored(incoming_df.filter(has_valid_size()))
            existing_df = read_table(spark, self.table, valid_df.schema)
            validate_schema(valid_df, self.table, existing_df.schema)
            existing_keys = get_candidate_keys(existing_df, valid_df, arrived)
        outcome = when(col("is_stored"), "already_stored").otherwise("inserted")
        return with_match_flag(
            incoming_df, existing_keys, REPOSITORY_KEY, "is_stored"
        ).withColumn("outcome", when(has_valid_size(), outcome).otherwise("bad_size"))

    def _record_metrics(
        self, spark: SparkSession, batch_id: int, arrived: BatchStats, inserted: int
    ) -> None:
        counts = _build_batch_metrics(arrived, inserted)
        metrics_df = read_table(spark, self.table, REPOSITORY_SCHEMA).agg(
            lit(self.checkpoint).alias("checkpoint"),
            lit(batch_id).cast("bigint").alias("batch_id"),
            lit(arrived.batch_day).cast("date").alias("batch_day"),
            *[lit(count).cast("bigint").alias(name) for name, count in counts.items()],
            (F.count("*") + inserted).alias("table_rows"),
        )
        self.append_once(
            metrics_df, self._metrics_table, ["checkpoint", "batch_id"], batch_id
        )

    def _record_decisions(self, outcomes_df: DataFrame, batch_id: int) -> None:
        ledger_df = outcomes_df.select(
            "id", "msg_partition", "msg_offset", "position", "owner", "outcome"
        )
        self.append_once(ledger_df, self._ledger_table, ["id"], batch_id)
