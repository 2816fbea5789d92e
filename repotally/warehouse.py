"""File-based catalog with no metastore: one folder per database, one Parquet subfolder per table."""

import re

from pyspark.sql import SparkSession

from repotally import folders
from repotally.sinks.tables import TableError


def open_database(
    spark: SparkSession, warehouse: str, database: str, alias: str = ""
) -> str:
    """Register a warehouse database and its tables in the session catalog and return its name.

    The database is registered as ``alias`` if given. Tables created in it later are also stored in
    the warehouse, where other sessions discover them by name and infer their schema from the files.
    """
    name = alias or database
    location = folders.qualify_path(spark, f"{warehouse}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{home}}", home=location)
    metadata = dict(spark.sql(f"DESCRIBE DATABASE {name}").collect())
    if metadata["Location"] != location:
        raise TableError(
            f"the database {name} lies in {metadata['Location']}; choose another"
        )
    for table in folders.list_entries(spark, location):
        is_unregistered = re.fullmatch(r"\w+", table) and not spark.catalog.tableExists(
            f"{name}.{table}"
        )
        if is_unregistered and any(
            map(_is_data_file, folders.list_entries(spark, f"{location}/{table}"))
        ):
            spark.catalog.createTable(
                f"{name}.{table}", f"{location}/{table}", "parquet"
            )
    return name


def _is_data_file(file_name: str) -> bool:
    return file_name.endswith(".parquet")
