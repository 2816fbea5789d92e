"""End-to-end pipeline: publish listed organisations' payloads, ingest them, refresh reports."""

from pyspark.sql import DataFrame, SparkSession

from repotally.jobs.publish import publish_payloads
from repotally.jobs.reports import refresh_reports
from repotally.schemas import REPOSITORY_SCHEMA
from repotally.sources.messages import MessageChannel
from repotally.streaming.ingest import IngestJob

DEFAULT_TABLE = "repositories"
SKIPPED_TABLE = "skipped_orgs"


def run_all_stages(
    spark: SparkSession,
    org_list_path: str,
    responses_df: DataFrame,
    channel: MessageChannel,
    database: str,
    table: str = DEFAULT_TABLE,
    checkpoint: str | None = None,
    numbered_list: bool = False,
    preview: bool = True,
) -> dict[str, DataFrame]:
    """Publish payloads, stream until the backlog is consumed, then refresh and return the reports.

    The stages share only the channel and the table, so each can also be run independently.
    """
    target_table = f"{database}.{table}"
    skipped_table = f"{database}.{SKIPPED_TABLE}"
    publish_payloads(
        spark, org_list_path, responses_df, channel, skipped_table, numbered_list
    )
    ingest_job = IngestJob(spark, target_table, checkpoint, preview=preview)
    ingest_job.start(channel.stream(spark, "line_no")).awaitTermination()
    if not spark.catalog.tableExists(target_table):
        # The stream only creates the table once it has rows; with none, produce empty reports.
        spark.catalog.createTable(
            target_table, source="parquet", schema=REPOSITORY_SCHEMA
        )
    return refresh_reports(spark, database, table, preview)
