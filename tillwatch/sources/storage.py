"""Hadoop file system utilities and scratch tables that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location, supporting any scheme that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the URI with its scheme and authority, for readers unaware of Spark's default file system."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that Spark resolves identically in every session."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def parquet_table_ref(spark: SparkSession, location: str) -> str:
    """Return the SQL table reference for a Parquet folder. Spark re-lists its files for each query."""
    return f"parquet.`{to_absolute_path(spark, location).replace('`', '``')}`"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def has_rows(spark: SparkSession, location: str) -> bool:
    """Return whether a non-empty Parquet table exists at the location."""
    # A dummy schema is enough to check for rows, and inference would fail on a folder left empty by a failed write.
    return (
        exists(spark, location)
        and not spark.read.schema("any_column int").parquet(location).isEmpty()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def commit_staged_folder(spark: SparkSession, staging_path: str, location: str) -> None:
    """Rename a fully written staging folder to its final location, so readers see all of its files or none."""
    file_system, source = _resolve(spark, staging_path)
    _, target = _resolve(spark, location)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not move {staging_path} to {location}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if the setting is absent; a cluster must set it.
    Afterwards Spark's own checkpoints, with which MLlib cuts long lineages, have a place as well.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named scratch folder under the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application shutdown if there is no scope.
    """
    location = (
        f"{get_shared_folder(spark).rstrip('/')}/tillwatch-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    scope = _scope.get()
    if scope is None:
        file_system.deleteOnExit(path)
    else:
        scope.callback(file_system.delete, path, True)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the block exits. It must be deterministic, since lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def overwrite_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at the location and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader,
    and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return overwrite_table(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )
