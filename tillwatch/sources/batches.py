"""Append-only Parquet tables with idempotent writes, keyed by batch name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import storage


def write_atomically(df: DataFrame, table_path: str, folder: str) -> None:
    """Atomically write the DataFrame to a new subfolder of the table."""
    # Spark's readers skip names that start with an underscore.
    staging_path = f"{table_path}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    storage.commit_staged_folder(
        df.sparkSession, staging_path, f"{table_path}/{folder}"
    )


def append_batch_if_absent(df: DataFrame, table_path: str, batch_name: str) -> None:
    """Append the batch unless one with the same name already exists, such as after a replay."""
    folder = f"batch-{batch_name}"
    if not storage.exists(df.sparkSession, f"{table_path}/{folder}"):
        write_atomically(df, table_path, folder)


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all batches of the table, which must contain at least one."""
    return spark.read.parquet(table_path, recursiveFileLookup=True)
