"""Helpers for building rows and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.streaming.runner import MicroBatch, Run, wait_for

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the system time zone."""
    return _sorted_rows(_strip_timezones(df.select(*columns or ["*"]).toArrow()))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with naive UTC timestamps."""
    return _strip_timezones(df.toArrow()).to_pandas()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            # Parquet statistics exclude NaN, and DuckDB would otherwise rely on them to skip range checks.
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the query result, within floating-point tolerance."""
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(run_sql(query, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as a timezone-aware UTC datetime."""
    return datetime.fromisoformat(f"{text}+00:00")


def large_data_conf(hot_key_rows: int) -> dict[str, object]:
    """Return settings that force large-data code paths on small inputs: hot keys, many partitions, no broadcasts."""
    return {
        HOT_KEY_ROWS_SETTING: hot_key_rows,
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        **NO_BROADCAST_CONF,
    }


class _CrashingRun(Run):
    """A run that fails after a micro-batch writes its output but before Spark commits it to the checkpoint."""

    def start_batches(
        self, stream, handler: Callable[[MicroBatch], None], output_mode: str = "append"
    ):
        def handle_and_crash(batch: MicroBatch) -> None:
            handler(batch)
            raise RuntimeError("made to crash")

        return super().start_batches(stream, handle_and_crash, output_mode)


def crash_and_resume(start_job: Callable, run: Run) -> None:
    """Crash the job on its next micro-batch, then restart it and wait for it to finish."""
    with pytest.raises(StreamingQueryException, match="made to crash"):
        wait_for(start_job(_CrashingRun(run.progress_dir)))
    wait_for(start_job(run))
