"""Incrementally update the two language reports directly from the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotally.operators.cleaning import fill_defaults, has_valid_size
from repotally.sinks.merges import MergedTable
from repotally.streaming.base import ForeachBatchJob, get_batch_key
from repotally.streaming.first_seen import stream_first_seen_records, filter_new_records
from repotally.workspace import cached


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy("language").agg(
        F.sum("count").alias("count"), F.max("maxStars").alias("maxStars")
    )


class LiveLanguageReport(ForeachBatchJob):
    """Track the count and maximum stars per language of repositories the ingest job would store.

    A new checkpoint reprocesses the input from the beginning and resets the counts.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream_first_seen_records(
            stream, ["id", "size", "html_url", "stargazers_count", "language"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = fill_defaults(
            filter_new_records(batch).filter(has_valid_size())
        ).selectExpr("language", "1L AS count", "stargazers_count AS maxStars")
        with cached(_totals(new_records)) as batch_totals:
            if batch_totals.count() or batch_id == 0:
                MergedTable(batch.sparkSession, self.table, batch_totals.schema).merge(
                    get_batch_key(batch, batch_id),
                    lambda existing_df: (
                        _totals(existing_df.unionByName(batch_totals))
                        if batch_id
                        else batch_totals
                    ),
                )
