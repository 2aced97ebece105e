"""Merge-on-read upserts for plain Parquet tables partitioned by day."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.times import to_local_date
from tillwatch.sources import storage
from tillwatch.sources.literals import create_literal_df

# A row's version is 1 on insert, increments with each update, and resets to 0 when its partition is compacted.
_VERSION = "version"
# An empty file in this placeholder partition lets readers infer the schema of an empty table.
_EPOCH_DATE = date(1970, 1, 1)
# Each partition has few files, and a file can only be read in parallel if it has multiple row groups.
ROW_GROUP_BYTES = 4 * 2**20


def last_write(stored: Column, new: Column) -> Column:
    """Last-write-wins merge strategy: replace the stored row with the new one."""
    return new


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with a random attempt ID, so it does not commit files left behind by a killed write."""
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key, partitioned by ``day``, the UTC date of its ``time`` column.

    Inserts are appended to the ``days`` folder. Updates go to the small ``changes`` folder and override the base rows
    on read until ``compact`` applies them. Reads therefore support partition pruning and aggregate only the changes.
    ``merge`` combines a key's stored row with a new one, both passed as structs. It must be idempotent, so that any
    interrupted write is safe to retry.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: tuple[str, ...]
    time: str
    day: str
    merge: Callable[[Column, Column], Column] = last_write

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(
            self.spark, f"{self.location}/changes/part=columns/_SUCCESS"
        )

    def create_if_absent(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._empty(f"days/{self.day}={_EPOCH_DATE}", "append")
            self._empty("changes/part=columns", "append")

    def sql(self) -> str:
        """Return SQL selecting the latest row per key and its partition column. Each execution re-lists the files."""
        return f"SELECT * EXCEPT ({_VERSION}) FROM ({self._versions_sql()})"

    def read(self) -> DataFrame:
        """Read the current snapshot: one row per key, including the partition column."""
        return self._versions().drop(_VERSION)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows with unique keys. ``df`` is read several times, so it should be materialized or cached.

        The lookup of existing rows scans only files whose range of the first key overlaps that of ``df``. That key
        must be an integer or a timestamp in whole seconds.
        """
        self.create_if_absent()
        key_field = self.schema[self.keys[0]]
        row_struct = F.struct(*self.schema.names)
        bounds = df.agg(
            F.min(key_field.name).cast("long"), F.max(key_field.name).cast("long")
        ).first()
        if bounds[0] is None:
            return
        in_key_range = F.col(key_field.name).between(
            *[F.lit(bound).cast(key_field.dataType) for bound in bounds]
        )
        if (
            self._folder("days")
            .union(self._with_day(self._folder("changes")))
            .filter(in_key_range)
            .isEmpty()
        ):
            self._write_days(df.withColumn(_VERSION, F.lit(1)), "append")
            return
        stored_df = (
            self._versions()
            .filter(in_key_range)
            .select(*self.keys, row_struct.alias("stored"), _VERSION)
        )
        matched_df = storage.materialize(
            stored_df.join(
                df.select(*self.keys, row_struct.alias("new")), list(self.keys)
            ),
            "known",
        )
        self._write_days(
            df.join(matched_df, list(self.keys), "left_anti").withColumn(
                _VERSION, F.lit(1)
            ),
            "append",
        )
        merged_df = matched_df.withColumn(
            "merged", self.merge(F.col("stored"), F.col("new"))
        )
        self._write_changes(
            merged_df.filter(F.col("merged") != F.col("stored")).select(
                "merged.*", _VERSION
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with rows that have unique keys. No partition is replaced until all are computed."""
        self.create_if_absent()
        self._settle(df, self._days_of(self._folder("days")))

    def compact(self) -> list[date]:
        """Rewrite partitions modified since the last compaction to one row per key, and return their dates.

        Their rows are first copied to ``changes``, so reads stay consistent if the job is interrupted at any point.
        """
        base_df = self._folder("days")
        changes_df = self._with_day(self._folder("changes"))
        superseded_df = base_df.join(changes_df, list(self.keys), "left_semi")
        modified_days = self._days_of(
            base_df.filter(F.col(_VERSION) > 0)
            .union(changes_df)
            .unionByName(superseded_df)
        )
        if modified_days:
            # Merge only once: after the copy, a read would have to join and aggregate all rows in these partitions.
            with storage.scratch_scope():
                snapshot_df = storage.materialize(
                    self._versions().filter(F.col(self.day).isin(modified_days)),
                    "compacted",
                )
                self._write_changes(snapshot_df)
                self._settle(snapshot_df, modified_days)
        return modified_days

    def _settle(self, df: DataFrame, days: list[date]) -> None:
        """Overwrite the partitions present in ``df``, truncate any others in ``days``, and clear pending changes."""
        compacted_df = self._with_day(df.withColumn(_VERSION, F.lit(0)))
        days_to_truncate = set(days) - set(self._days_of(compacted_df)) if days else ()
        self._write_days(compacted_df, "overwrite")
        for day in days_to_truncate:
            self._empty(f"days/{self.day}={day}")
        if storage.exists(self.spark, f"{self.location}/changes/part=pending"):
            self._empty("changes/part=pending")

    def _days_of(self, df: DataFrame) -> list[date]:
        return sorted(day for (day,) in df.select(self.day).distinct().collect())

    def _versions_sql(self) -> str:
        days_ref, changes_ref = (
            storage.parquet_table_ref(self.spark, f"{self.location}/{name}")
            for name in ("days", "changes")
        )
        columns = ", ".join([*self.schema.names, _VERSION])
        keys = ", ".join(self.keys)
        partition_expr = f"date_from_unix_date(CAST(floor(unix_seconds(latest.{self.time}) / 86400) AS INT))"
        return f"""
            SELECT {columns}, CAST({self.day} AS DATE) AS {self.day}
            FROM {days_ref} AS days ANTI JOIN {changes_ref} AS changes USING ({keys})
            UNION ALL
            SELECT latest.*, {partition_expr}
            FROM (SELECT max_by(struct({columns}), {_VERSION}) AS latest FROM {changes_ref} GROUP BY {keys})"""

    def _versions(self) -> DataFrame:
        return self.spark.sql(self._versions_sql())

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add(_VERSION, "integer")

    def _folder(self, name: str) -> DataFrame:
        partition_field = (self.day, "date") if name == "days" else ("part", "string")
        return self.spark.read.schema(
            self._stored_schema().add(*partition_field)
        ).parquet(f"{self.location}/{name}")

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names,
            _VERSION,
            to_local_date(F.col(self.time)).alias(self.day),
        )

    def _write_days(self, df: DataFrame, mode: str) -> None:
        sorted_df = (
            self._with_day(df)
            .hint("rebalance", self.day)
            .sortWithinPartitions(self.day, *self.keys)
        )
        _create_writer(sorted_df).option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.location}/days", mode, self.day
        )

    def _write_changes(self, df: DataFrame) -> None:
        changes_df = df.select(
            *self.schema.names, (F.col(_VERSION) + 1).alias(_VERSION)
        ).hint("rebalance")
        _create_writer(changes_df).parquet(
            f"{self.location}/changes/part=pending", "append"
        )

    def _empty(self, folder: str, mode: str = "overwrite") -> None:
        create_literal_df(self.spark, [], self._stored_schema()).write.parquet(
            f"{self.location}/{folder}", mode
        )
