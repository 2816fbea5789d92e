"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from repotally import folders
from repotally.session import session_setting

_ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Stored in the session config so that it is visible to all threads and streams of a run.
_RUN_FOLDER_KEY = "spark.repotally.runFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="repotally-"))
    return sc.getCheckpointDir()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place workspaces created in this context in a temporary folder that is deleted on exit.

    Workspaces created outside it are retained, as DataFrames returned by a job may still read them.
    """
    with (
        folders.temporary(spark, get_shared_folder(spark), "repotally_run_") as folder,
        session_setting(spark, _RUN_FOLDER_KEY, folder),
    ):
        yield


class Workspace:
    """A unique scratch folder for one run, containing a lazily created catalog database."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.name = f"repotally_{purpose}_{uuid.uuid4().hex[:16]}"
        parent = spark.conf.get(_RUN_FOLDER_KEY, None) or get_shared_folder(spark)
        self.root = folders.qualify_path(spark, f"{parent}/{self.name}")

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"

    @cached_property
    def database(self) -> str:
        """The name of the workspace database, which is created on first access."""
        self.spark.sql(
            f"CREATE DATABASE {self.name} LOCATION {{at}}", at=self.path("tables")
        )
        return self.name

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace database."""
        return f"{self.database}.{name}"


def write_with_metrics(rows: DataFrame, folder: str, **metric_exprs: Column) -> dict:
    """Append ``rows`` to a Parquet folder; return the row count (``"rows"``) and given metrics.

    Metrics are observed during the write, so they need no extra pass over the data and count
    every row once even if tasks are retried.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        count("*").alias("rows"),
        *[expr.alias(name) for name, expr in metric_exprs.items()],
    )
    observed_df.write.mode("append").parquet(folder)
    return observation.get


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage and reading them back.

    Parquet is used instead of ``checkpoint()`` so that downstream steps can prune columns and
    choose join strategies from the actual data size.
    """
    folder = Workspace(rows.sparkSession, "stage").root
    rows.write.parquet(folder)
    return _read_back(rows, folder)


def materialise_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialise`, but also return the metrics from :func:`write_with_metrics`."""
    folder = Workspace(rows.sparkSession, "stage").root
    metrics = write_with_metrics(rows, folder, **metric_exprs)
    return _read_back(rows, folder), metrics


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost cache blocks are recomputed."""
    # Let AQE coalesce the cached partitions, so that a small batch writes few files.
    with session_setting(rows.sparkSession, _ADAPTIVE_CACHE_KEY, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
