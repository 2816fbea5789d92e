"""Small constant DataFrames that are built in the JVM and need no Python worker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    df = spark.range(1, numPartitions=1)
    return df.select(*[value.alias(name) for name, value in columns.items()])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
