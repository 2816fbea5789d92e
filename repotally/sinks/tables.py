"""Catalog table operations: read, replace, append by name, and rewrite in place.

Tables are always accessed through the input DataFrame's session. Inside ``foreachBatch`` that is
the streaming query's session, the only one whose file listing includes previous micro-batches.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repotally import folders
from repotally.operators.frames import create_empty_df
from repotally.operators.joins import anti_join

logger = logging.getLogger(__name__)

_VERSION_MARKER = ".version-"


class TableError(Exception):
    """A write was rejected, leaving the table unchanged."""


class TableMismatchError(TableError):
    """A table's schema or storage layout is incompatible with the requested write."""


class ConcurrentWriteError(TableError):
    """Another job wrote to a table while it was being rewritten."""


def read_table(
    spark: SparkSession, table: str, fallback_schema: StructType
) -> DataFrame:
    """Refresh and read ``table``, or return an empty DataFrame if it does not exist."""
    if not spark.catalog.tableExists(table):
        return create_empty_df(spark, fallback_schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``table`` with ``df`` and read it back. ``df`` must not depend on the table.

    Spark drops the existing data first, so use this only for tables that can be recomputed.
    An external table with a matching schema keeps its location unless ``partition_by`` is given.
    """
    spark = df.sparkSession
    table_type = _get_table_type(df.sparkSession, table)
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {table}")
    if (
        table_type == "EXTERNAL"
        and not partition_by
        and spark.table(table).dtypes == df.dtypes
    ):
        df.write.insertInto(table, overwrite=True)
    else:
        df.write.saveAsTable(table, "parquet", "overwrite", list(partition_by) or None)
    return spark.table(table)


def replace_with_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view ``name``, replacing any derived table or view with that name."""
    if _get_table_type(spark, name) not in (None, "VIEW"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _get_table_type(spark: SparkSession, table: str) -> str | None:
    return (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def validate_schema(df: DataFrame, table: str, schema: StructType) -> None:
    """Raise if column names or types differ from ``schema``, ignoring column order and case."""
    if _get_column_types(df.schema) != _get_column_types(schema):
        raise TableMismatchError(
            f"rows of {df.schema.simpleString()} do not fit {table}: {schema.simpleString()}"
        )


def append_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name and creating the table if needed."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        logger.info("creating %s", table)
        df.write.saveAsTable(table, "parquet")
        return
    schema = spark.table(table).schema
    logger.info("appending to %s with schema %s", table, schema.simpleString())
    validate_schema(df, table, schema)
    df.select(*schema.fieldNames()).write.insertInto(table)


def find_new_rows(df: DataFrame, table: str, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not yet in ``table``. Expects one row per key in ``df``."""
    return anti_join(df, read_table(df.sparkSession, table, df.schema), join_keys)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    return _describe_table(spark, table)["Location"]


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {row.col_name: row.data_type for row in metadata_rows}


def rewrite_table(df: DataFrame, table: str, add_columns: bool = False) -> DataFrame:
    """Create or overwrite ``table`` with ``df``, which may be derived from the table itself.

    Data is staged alongside the table and swapped in only after the write completes. If the write
    fails or a concurrent write is detected, the staged data is removed and the table is unchanged.
    A managed table is replaced in the catalog, which deletes its old files. An external table is
    pointed at the new directory; the old one is externally owned and is not deleted. Extra columns
    in ``df`` are kept in the files as an audit trail and included in the returned DataFrame. With
    ``add_columns`` they are also added to the table schema.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return replace_table(df, table)
    metadata = _describe_table(spark, table)
    is_partitioned_or_bucketed = (
        "# Partition Information" in metadata or "Num Buckets" in metadata
    )
    if is_partitioned_or_bucketed or metadata.get("Provider", "").lower() != "parquet":
        raise TableMismatchError(
            f"{table} is not a Parquet table without partitions and buckets"
        )
    existing_df = spark.table(table)
    validate_schema(df.select(*existing_df.columns), table, existing_df.schema)
    original_files = set(existing_df.inputFiles())

    def write_staged(path: str) -> None:
        df.write.mode("append").parquet(path)
        if (
            set(read_table(spark, table, existing_df.schema).inputFiles())
            != original_files
        ):
            raise ConcurrentWriteError(f"{table} changed while it was rewritten")

    version = uuid.uuid4().hex[:16]
    if metadata["Type"] == "MANAGED":
        _replace_managed(spark, table, f"{table}_{version}", write_staged)
    else:
        location = f"{metadata['Location'].rsplit(_VERSION_MARKER, 1)[0]}{_VERSION_MARKER}{version}"
        with folders.removed_on_failure(spark, location):
            write_staged(location)
        spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=location)
        logger.warning(
            "%s is external; its earlier files stay in %s", table, metadata["Location"]
        )
    extra_schema = df.drop(*existing_df.columns).schema
    if add_columns and extra_schema:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({extra_schema.toNullable().toDDL()})"
        )
    spark.catalog.refreshTable(table)
    return spark.read.schema(df.schema).parquet(get_table_location(spark, table))


def _replace_managed(
    spark: SparkSession, table: str, staging_table: str, write_fn: Callable[[str], None]
) -> None:
    spark.sql(f"CREATE TABLE {staging_table} LIKE {table}")
    try:
        write_fn(get_table_location(spark, staging_table))
    except BaseException:
        spark.sql(f"DROP TABLE {staging_table}")
        raise
    logger.info("%s is complete and takes the place of %s", staging_table, table)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
