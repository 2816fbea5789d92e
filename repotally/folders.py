"""Folder operations for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly inside ``folder``."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's mtime to now, strictly after the previous call's. No-op on object stores."""
    file_system, hadoop_path = _resolve_path(spark, path)
    time.sleep(0.001)
    file_system.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system."""
    file_system, source_path = _resolve_path(spark, source)
    if not file_system.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it recursively on exit."""
    folder = qualify_path(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def removed_on_failure(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create ``folder``, which must not already exist, and delete it if the block raises."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield
    except BaseException:
        file_system.delete(hadoop_path, True)
        raise
