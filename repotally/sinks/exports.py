"""Exports for downstream consumers outside the reporting jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from repotally.functions.times import parse_timestamp, utc_date
from repotally.operators.records import to_export_records
from repotally.schemas import REPOSITORY_COLUMNS
from repotally.sinks.tables import replace_table

TIME_COLUMNS = ("createdAt", "updatedAt", "pushedAt")


def export_records(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write raw records to a new directory as JSON Lines with explicit nulls and read them back."""
    export_df = to_export_records(records_df)
    export_df.write.json(output_dir, ignoreNullFields=False)
    return records_df.sparkSession.read.json(
        output_dir, export_df.schema, mode="FAILFAST"
    )


def with_parsed_timestamps(repos_df: DataFrame) -> DataFrame:
    """Parse the timestamp columns and add ``created_year`` and ``bad_times``.

    ``bad_times`` counts the non-null timestamp strings in each row that fail to parse.
    """

    def count_non_null() -> Column:
        return sum(col(name).isNotNull().cast("int") for name in TIME_COLUMNS)

    return (
        repos_df.withColumn("time_texts", count_non_null())
        .withColumns({name: parse_timestamp(name) for name in TIME_COLUMNS})
        .select(
            *REPOSITORY_COLUMNS,
            year(utc_date("createdAt")).alias("created_year"),
            (col("time_texts") - count_non_null()).alias("bad_times"),
        )
    )


def export_by_year(repos_df: DataFrame, table: str) -> DataFrame:
    """Parse timestamps and overwrite ``table`` as Parquet partitioned by creation year.

    Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
    """
    parsed_df = with_parsed_timestamps(repos_df)
    rebalanced_df = parsed_df.hint("rebalance", "created_year")
    return replace_table(rebalanced_df, table, partition_by=["created_year"]).select(
        *parsed_df.columns
    )
