"""Tests for upserts, reads and compaction of a table with one row per key."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, parse_utc
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.schemas import BIGINT, TEXT, TIME, build_schema

SCHEMA = build_schema(key=BIGINT, value=TEXT, at=TIME)
EXPECTED_LATEST_ROWS = [(1, "newest", 1), (2, None, 4), (3, "old", 3), (4, "new", 1)]


def rows(spark, *entries: tuple):
    """Build a DataFrame from (key, value, day of January 2020) tuples."""
    return create_literal_df(
        spark,
        [
            (key, value, parse_utc(f"2020-01-0{day} 23:59:59"))
            for key, value, day in entries
        ],
        SCHEMA,
    )


def read_table_rows(table: KeyedTable) -> list[tuple]:
    return [
        (key, value, day.day)
        for key, value, day in collect_sorted_rows(table.read(), "key", "value", "day")
    ]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    """Create three compacted daily partitions, then update one row twice, move one to another day and insert one."""
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed table"), SCHEMA, ("key",), "at", "day"
    )
    keyed_table.replace(rows(spark, (1, None, 1), (2, "old", 2), (3, "old", 3)))
    keyed_table.upsert(rows(spark, (1, "new", 1), (2, None, 4), (4, "new", 1)))
    keyed_table.upsert(rows(spark, (1, "newest", 1), (4, "new", 1)))
    return keyed_table


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(spark, table):
    unchanged_partition = Path(table.location, "days", "day=2020-01-03")
    files_before = sorted(unchanged_partition.iterdir())
    assert read_table_rows(table) == EXPECTED_LATEST_ROWS
    assert table.compact() == [date(2020, 1, day) for day in (1, 2, 4)]
    assert read_table_rows(table) == EXPECTED_LATEST_ROWS
    assert spark.read.parquet(table.location, recursiveFileLookup=True).count() == len(
        EXPECTED_LATEST_ROWS
    )
    assert sorted(unchanged_partition.iterdir()) == files_before
    assert table.compact() == []


def test_single_day_read_prunes_partitions_and_shuffles_only_changes(table, capsys):
    single_day_df = table.read().filter(F.col("day") == date(2020, 1, 3))
    single_day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*day#\d+ = 2020-01-03", plan)
    assert (
        "BroadcastHashJoin LeftAnti" in plan
        and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    )
    assert collect_sorted_rows(single_day_df, "key") == [(3,)]


def test_failed_writes_and_interrupted_compaction_leave_table_unchanged(
    spark, table, monkeypatch
):
    failing_expr = F.when(F.col("key") < 3, "lost").otherwise(
        F.raise_error("made to fail")
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException, match="made to fail"):
            write(
                rows(spark, (0, "", 1), (1, "", 1), (7, "", 2))
                .repartition(3)
                .withColumn("value", failing_expr)
            )

    def clear_partition_and_fail(self, *args) -> None:
        self._empty("days/day=2020-01-01")
        raise OSError("made to fail")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(KeyedTable, "_write_days", clear_partition_and_fail)
        table.compact()
    table.upsert(rows(spark, (4, "new", 1)))
    assert read_table_rows(table) == EXPECTED_LATEST_ROWS
    table.compact()
    assert read_table_rows(table) == EXPECTED_LATEST_ROWS


def test_upsert_ignores_uncommitted_files_from_killed_write(spark, table):
    stale_task_dir = Path(
        table.location,
        "days",
        "_temporary",
        "0",
        "task_20200101_0001_m_000000",
        "day=2020-01-03",
    )
    stale_task_dir.mkdir(parents=True)
    (data_file,) = Path(table.location, "days", "day=2020-01-03").glob("*.parquet")
    (stale_task_dir / "part-of-a-killed-job.parquet").write_bytes(
        data_file.read_bytes()
    )
    table.upsert(rows(spark, (9, "later", 3)))
    assert read_table_rows(table) == [*EXPECTED_LATEST_ROWS, (9, "later", 3)]


def test_compaction_does_not_merge_staged_rows_again(table, monkeypatch):
    original_write_days = KeyedTable._write_days
    input_files = []

    def capture_input_files(self, merged_df, mode: str) -> None:
        input_files.extend(merged_df.inputFiles())
        original_write_days(self, merged_df, mode)

    monkeypatch.setattr(KeyedTable, "_write_days", capture_input_files)
    table.compact()
    assert input_files and not any("/changes/" in path for path in input_files)
    assert read_table_rows(table) == EXPECTED_LATEST_ROWS


def test_large_partition_has_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), "at", "day")
    columns = {
        "value": F.sha2(F.col("key").cast("string"), 512),
        "at": F.lit(parse_utc("2020-01-01 12:00:00")),
    }
    table.upsert(spark.range(100_000).toDF("key").withColumns(columns))
    (data_file,) = (tmp_path / "days" / "day=2020-01-01").glob("*.parquet")
    assert pq.read_metadata(data_file).num_row_groups > 1
