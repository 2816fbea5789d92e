"""Readers for a dataset's five Parquet tables, each a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from repotally import folders, schemas
from repotally.sources.replay import Replay

# Hive lowercases column names, so exports of the stored table have lowercase names too.
_STORED_SCHEMA = StructType(
    [
        StructField(field.name.lower(), field.dataType)
        for field in schemas.REPOSITORY_SCHEMA
    ]
)


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return spark.readStream.schema(schema).parquet(
        _table_path(data_dir, f"{{{table}}}")
    )


def org_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the organisation list, one row per line."""
    return spark.read.schema(schemas.ORG_LINE_SCHEMA).parquet(
        _table_path(data_dir, "org_lines")
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hosting service's API responses, one row per ingested response."""
    return spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(
        _table_path(data_dir, "api_responses")
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained topic messages, one row per message."""
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
        _table_path(data_dir, "topic_messages")
    )


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic messages in place; the first micro-batch contains all of them."""
    return _read_table_stream(spark, data_dir, "topic_messages", schemas.MESSAGE_SCHEMA)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled repository snapshots. Rows sharing a ``snapshot_id`` are duplicates."""
    return spark.read.schema(schemas.SNAPSHOT_SCHEMA).parquet(
        _table_path(data_dir, "repo_snapshots")
    )


def replay_responses(spark: SparkSession, data_dir: str) -> Replay:
    """Build a streaming replay of the API responses in ingestion order."""
    stream_df = _read_table_stream(
        spark, data_dir, "api_responses", schemas.RESPONSE_SCHEMA
    )
    return Replay.in_order(responses(spark, data_dir), stream_df, "fetch_id")


def replay_messages(spark: SparkSession, data_dir: str) -> Replay:
    """Build a streaming replay of the retained topic messages in consumption order."""
    return Replay.in_order(
        messages(spark, data_dir), message_stream(spark, data_dir), "msg_seq"
    )


def replay_snapshots(spark: SparkSession, data_dir: str, batches: int = 2) -> Replay:
    """Build a replay of the snapshots in arrival order, in ``batches`` or more micro-batches."""
    stream_df = _read_table_stream(
        spark, data_dir, "repo_snapshots", schemas.SNAPSHOT_SCHEMA
    )
    return Replay.in_order(
        snapshots(spark, data_dir), stream_df, "snapshot_id", batches
    )


def stored_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the repository table written by previous runs, restoring camelCase column names."""
    stored_df = spark.read.schema(_STORED_SCHEMA).parquet(
        _table_path(data_dir, "stored_repos")
    )
    return stored_df.toDF(*schemas.REPOSITORY_COLUMNS)


def register_stored_repos(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register the stored repositories as an external table for reading in place."""
    location = folders.qualify_path(spark, _table_path(data_dir, "stored_repos"))
    spark.catalog.createTable(
        table, path=location, source="parquet", schema=_STORED_SCHEMA
    )
    return table


def copy_stored_repos(spark: SparkSession, data_dir: str, table: str) -> str:
    """Copy the stored repositories to a new managed table that jobs can modify."""
    stored_repos(spark, data_dir).write.format("parquet").saveAsTable(table)
    return table
