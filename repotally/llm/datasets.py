"""Readers for a dataset's text tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from repotally import folders

# Spark's minimum split size. A table with less data than this per core leaves cores idle.
_SMALLEST_SPLIT_BYTES = 4 << 20


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns.

    A small corpus is repartitioned to use all cores; a larger one already has enough input splits.
    """
    docs = _read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        folders.size(spark, f"{data_dir}/documents.parquet")
        < parallelism * _SMALLEST_SPLIT_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id``, ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages: ``page_id``, ``url``, ``html``."""
    return _read_table(spark, data_dir, "pages")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: ``conv_id``, ``turn``, ``role``, ``text``."""
    return _read_table(spark, data_dir, "conversations")
