"""Sessionise fetches and retries by organisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)

from repotally.functions.responses import is_publishable
from repotally.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
    whole_periods,
)
from repotally.sinks.merges import MergedTable
from repotally.streaming.base import ForeachBatchJob, get_batch_key
from repotally.workspace import cached

# A gap longer than this between consecutive fetches starts a new session.
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_SPAN_COLUMNS = ("org", "session_start", "session_end", "fetches", "failures")


def _aggregate_spans(fetches: DataFrame) -> DataFrame:
    """Pre-aggregate fetches to at most one row per organisation and time slot.

    Each slot is one session gap long, so its fetches always belong to the same session.
    """
    slot = whole_periods(unix_micros("fetched_at"), SESSION_GAP_MICROS)
    return (
        fetches.groupBy("org", slot)
        .agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            count("*").alias("fetches"),
            count_if("failed").alias("failures"),
        )
        .select(*_SPAN_COLUMNS)
    )


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge each organisation's spans that are at most one session gap apart."""
    org_window = Window.partitionBy("org").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        org_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, "session_start") <= SESSION_GAP_MICROS
    )
    return (
        spans.withColumn(
            "opening", when(is_same_session, None).otherwise(col("session_start"))
        )
        .withColumn("opened_at", F.max("opening").over(org_window))
        .groupBy("org", col("opened_at").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
        )
        .withColumns(
            {"succeeded": expr("failures < fetches"), "day": utc_date("session_end")}
        )
    )


class FetchSessions(ForeachBatchJob):
    """Maintain a table of fetch sessions; a late fetch can extend a session or merge two.

    Spark's session windows either drop late rows or emit every session in every batch. This table
    is partitioned by session end date (``day``), and each batch reads and rewrites only the
    partitions from one session gap before its oldest fetch onwards. A new checkpoint reprocesses
    the input from the beginning and rebuilds the table.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("org", "fetched_at", (~is_publishable()).alias("failed"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_key = get_batch_key(batch, batch_id)
        with cached(_aggregate_spans(batch)) as new_spans:
            table = MergedTable(
                batch.sparkSession,
                self.table,
                _merge_spans_into_sessions(new_spans).schema,
                "day",
            )
            earliest_end = timestamp_micros(
                unix_micros("session_start") - SESSION_GAP_MICROS
            )
            if batch_id == 0:
                table.merge(
                    batch_key, lambda existing_df: _merge_spans_into_sessions(new_spans)
                )
            elif first_day := new_spans.agg(F.min(utc_date(earliest_end))).first()[0]:
                table.merge(
                    batch_key,
                    lambda existing_df: _merge_spans_into_sessions(
                        existing_df.select(*_SPAN_COLUMNS).union(new_spans)
                    ),
                    f"day >= '{first_day}'",
                )
