"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module range-partitions the rows into
slices of roughly equal size, accumulates each slice independently, and merges in the aggregates of
the preceding slices. The result is exact regardless of skew in the groups or values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources import storage

MAX_SLICE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative column definition: ``aggregate`` of ``value`` from the group's first row to ``frame_end``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row."""
    return RunningAggregate(value, F.max, F.greatest)


def preceding_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for the group's first row."""
    return RunningAggregate(value, F.max, F.greatest, frame_end=-1)


def with_slices(
    df: DataFrame,
    order_by: Sequence[Column | str],
    slice_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition rows into roughly equal slices and add a slice id that is non-decreasing along ``order_by``.

    The default is one slice per shuffle partition. If that makes the slices larger than
    ``MAX_SLICE_BYTES``, the rows are repartitioned into as many as needed. Spark samples the range
    bounds, so they could change on recomputation. Materializing the rows keeps the bounds stable for
    every reader and after executor loss.
    """
    location = f"{storage.create_scratch_folder(df.sparkSession, 'slices')}/rows"
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    sliced = storage.overwrite_table(
        partitioned.withColumn(slice_col, F.spark_partition_id()), location
    )
    min_slices = (
        0
        if num_slices
        else math.ceil(
            storage.size_in_bytes(df.sparkSession, location) / MAX_SLICE_BYTES
        )
    )
    return (
        with_slices(sliced, order_by, slice_col, min_slices)
        if min_slices > len(sliced.inputFiles())
        else sliced
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
    group_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running ``aggregates`` and whole-group ``group_sums``, grouped by ``keys``.

    Keys must not be null. Rows that tie on ``order_by`` are processed in a nondeterministic order.
    """
    group_sums = group_sums or {}
    sliced = with_slices(df, [*keys, *order_by], "_slice")
    slice_key = [*keys, "_slice"]

    # These two windows run over one row per slice, so their size is bounded by the partition count.
    all_slices = Window.partitionBy(*keys)
    preceding_slices = all_slices.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = sliced.groupBy(*slice_key).agg(
        *[
            spec.aggregate(spec.aggregate(spec.value))
            .over(preceding_slices)
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ],
        *[
            F.sum(F.sum(value)).over(all_slices).alias(name)
            for name, value in group_sums.items()
        ],
    )

    def build_running_column(name: str, spec: RunningAggregate) -> Column:
        window = (
            Window.partitionBy(*slice_key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, spec.frame_end)
        )
        return spec.merge(
            F.col(f"_carried_{name}"), spec.aggregate(spec.value).over(window)
        ).alias(name)

    return sliced.join(prefix_aggregates, slice_key).select(
        *df.columns,
        *[build_running_column(name, spec) for name, spec in aggregates.items()],
        *group_sums,
    )
