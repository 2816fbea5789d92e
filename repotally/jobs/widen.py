"""Schema migration that adds columns to the repository table and backfills them from messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from repotally.functions.payloads import parse_payload_details
from repotally.operators.dedup import last_per_key
from repotally.operators.joins import skew_safe_join
from repotally.schemas import DETAIL_SCHEMA, REPOSITORY_COLUMNS
from repotally.sinks.tables import rewrite_table


def add_detail_columns(messages: DataFrame, table: str) -> DataFrame:
    """Add the description, fork flag, licence and topics from the latest record for each id.

    Values never fall back to older records, and ids without a record get nulls. Rerunning
    refreshes the four columns. Returns the rewritten table.
    """
    spark = messages.sparkSession
    records = posexplode(parse_payload_details(col("msg_value"))).alias(
        "position", "record"
    )
    details = (
        messages.select("msg_time", "msg_seq", records)
        .select("*", "record.*")
        .drop("record")
    )
    latest = last_per_key(
        details.dropna(subset="id"), ["id"], ["msg_time", "msg_seq", "position"]
    )
    enriched = skew_safe_join(
        spark.table(table).select(*REPOSITORY_COLUMNS), latest, ["id"], "left"
    )
    rows = enriched.select(*REPOSITORY_COLUMNS, *DETAIL_SCHEMA.fieldNames())
    rewrite_table(rows, table, add_columns=True)
    return spark.table(table)
