"""Fraud and non-fraud counts at and above every distinct score, for curves of any size.

Scores are nearly unique, so grouping by score would shuffle and sort every row individually. Instead, each task
pre-aggregates its rows by score and stores the counts as sorted arrays. One shuffle groups the array segments of each
slice (score range), and the totals of the higher slices are added as offsets. Counts do not depend on slice boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.enrichment import LABEL
from tillwatch.sources.storage import materialize, create_scratch_folder

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One in this many stored points is sampled as a slice boundary, so slices are about this size for any score distribution.
POINTS_PER_SLICE = 150_000
# The number of rows a task aggregates at a time, and the maximum number of points it stores per array.
ROWS_PER_BATCH = 1_000_000
POINTS_PER_ARRAY = 16_384

# Limit the row group size, because a reader holds a whole row group of arrays in memory.
_ROW_GROUP_BYTES = 16 * 2**20
_POINT_DTYPE = np.dtype(
    [("rank", np.int64), ("frauds", np.int32), ("innocents", np.int32)]
)
_NULL_RANK = np.iinfo(np.int64).max
_CURVE_KEY = "_curve"
_ARRAYS_SCHEMA = "_points binary, _starts array<long>"
_SEGMENTS_SCHEMA = "_slice long, _points binary, _frauds long, _innocents long"
_COUNTS_SCHEMA = "threshold double, frauds long, innocents long, tp long, fp long, fraud_cnt long, innocent_cnt long"


def _scores_to_ranks(scores: pa.Array) -> np.ndarray:
    """Encode scores as integer keys for a descending sort. As in Spark, NaN is first, null is last and -0.0 equals 0.0."""
    values = scores.to_numpy(zero_copy_only=False)
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.int64)
    return np.where(
        scores.is_null().to_numpy(zero_copy_only=False),
        _NULL_RANK,
        ~(bits ^ (bits >> 63 & _NULL_RANK)),
    )


def _ranks_to_scores(ranks: np.ndarray) -> pa.Array:
    return pa.array(
        (~ranks ^ (~ranks >> 63 & _NULL_RANK)).view(np.float64),
        mask=ranks == _NULL_RANK,
    )


def _build_points(ranks: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_ranks, row_counts = np.unique(ranks, return_counts=True)
    fraud_counts, nonzero_label_counts = (
        np.bincount(
            unique_ranks.searchsorted(np.sort(ranks[mask])), minlength=len(unique_ranks)
        )
        for mask in (labels == 1, labels != 0)
    )
    points = np.empty(len(unique_ranks), _POINT_DTYPE)
    points["rank"], points["frauds"], points["innocents"] = (
        unique_ranks,
        fraud_counts,
        row_counts - nonzero_label_counts,
    )
    return points


def _prepend_key_columns(
    keys: pa.Table | pa.RecordBatch, row_index: int, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a table from ``columns``, prefixing every row with the key values at ``row_index``."""
    repeated_keys = keys.take(np.full(len(next(iter(columns.values()))), row_index))
    return pa.table(dict(zip(keys.schema.names, repeated_keys.columns)) | columns)


def _build_sorted_arrays(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate buffered batches into sorted point arrays per curve, and sample slice boundaries from them."""
    rng = np.random.default_rng()
    for first_batch in batches:
        buffered = [first_batch]
        row_count = len(first_batch)
        while row_count < ROWS_PER_BATCH and (batch := next(batches, None)) is not None:
            buffered = [*buffered, batch]
            row_count = row_count + len(batch)
        by_curve = pa.Table.from_batches(buffered).group_by(keys, use_threads=False)
        curves = by_curve.aggregate([("_score", "list"), ("_label", "list")])
        for row_index, (scores, labels) in enumerate(
            zip(curves["_score_list"], curves["_label_list"])
        ):
            points = _build_points(
                _scores_to_ranks(scores.values), labels.values.to_numpy()
            )
            chunks = np.split(
                points, range(POINTS_PER_ARRAY, len(points), POINTS_PER_ARRAY)
            )
            sampled_ranks = [
                chunk["rank"][rng.random(len(chunk)) < 1 / POINTS_PER_SLICE]
                for chunk in chunks
            ]
            packed = pa.array([chunk.tobytes() for chunk in chunks])
            boundaries = pa.array(sampled_ranks, pa.list_(pa.int64()))
            yield from _prepend_key_columns(
                curves.select(keys), row_index, _points=packed, _starts=boundaries
            ).to_batches()


def _split_arrays_by_slice(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each point array into segments at its curve's slice boundaries."""
    for batch in batches:
        for row_index, (packed, boundaries) in enumerate(
            zip(batch["_points"], batch["_starts"])
        ):
            points = np.frombuffer(packed.as_py(), _POINT_DTYPE)
            slice_ids = boundaries.values.to_numpy().searchsorted(
                points["rank"], side="right"
            )
            start_indices = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            offsets = (
                np.append(start_indices, len(points)) * _POINT_DTYPE.itemsize
            ).astype(np.int32)
            segments = pa.Array.from_buffers(
                pa.binary(),
                len(start_indices),
                [None, pa.py_buffer(offsets), packed.as_buffer()],
            )
            sums = {
                f"_{name}": np.add.reduceat(points[name], start_indices, dtype=np.int64)
                for name in _POINT_DTYPE.names[1:]
            }
            yield from _prepend_key_columns(
                batch.select(keys),
                row_index,
                _slice=slice_ids[start_indices],
                _points=segments,
                **sums,
            ).to_batches()


def _merge_segments(keys: list[str], segments: pa.Table) -> pa.Table:
    """Merge the segments of one slice into one row of counts per distinct score."""
    points = np.frombuffer(b"".join(segments["_points"].to_numpy()), _POINT_DTYPE)
    points = points.take(points["rank"].copy().argsort())
    start_indices = np.flatnonzero(
        np.append(True, points["rank"][1:] != points["rank"][:-1])
    )
    fraud_counts, non_fraud_counts = (
        np.add.reduceat(points[name], start_indices, dtype=np.int64)
        for name in _POINT_DTYPE.names[1:]
    )
    counts = _prepend_key_columns(
        segments.select(keys),
        0,
        threshold=_ranks_to_scores(points["rank"][start_indices]),
        frauds=fraud_counts,
        innocents=non_fraud_counts,
        tp=segments["tp"][0].as_py() + fraud_counts.cumsum(),
        fp=segments["fp"][0].as_py() + non_fraud_counts.cumsum(),
        **{
            name: np.full(len(start_indices), segments[name][0].as_py())
            for name in ("fraud_cnt", "innocent_cnt")
        },
    )
    return pa.Table.from_batches(counts.to_batches(POINTS_PER_ARRAY))


def count_by_score(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``keys`` group and distinct score, with the score as ``threshold``. Keys must not be null.

    Fraud and non-fraud rows are counted at that score (``frauds``, ``innocents``), at or above it (``tp``, ``fp``) and
    in total (``fraud_cnt``, ``innocent_cnt``). The input is read once.
    """
    curve_keys = [*keys] or [_CURVE_KEY]
    label = (
        F.when(F.col(LABEL) == 1, 1)
        .when(F.col(LABEL) == 0, 0)
        .otherwise(-1)
        .cast("tinyint")
    )
    input_df = scored_df.withColumns(
        {_CURVE_KEY: F.lit(0), "_score": F.col("score").cast("double"), "_label": label}
    )

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType(
            [*input_df.select(curve_keys).schema, *StructType.fromDDL(ddl)]
        )

    arrays_df = input_df.select(*curve_keys, "_score", "_label").mapInArrow(
        partial(_build_sorted_arrays, curve_keys), build_keyed_schema(_ARRAYS_SCHEMA)
    )
    # Writing the arrays also keeps the sampled boundaries consistent across readers and after executor loss.
    location = f"{create_scratch_folder(input_df.sparkSession, 'score-counts')}/rows"
    arrays_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(location)
    arrays_df = input_df.sparkSession.read.schema(arrays_df.schema).parquet(location)
    boundaries_df = arrays_df.groupBy(curve_keys).agg(
        F.sort_array(F.flatten(F.collect_set("_starts"))).alias("_starts")
    )
    with_boundaries_df = arrays_df.drop("_starts").join(
        F.broadcast(boundaries_df), curve_keys
    )
    segments_df = with_boundaries_df.mapInArrow(
        partial(_split_arrays_by_slice, curve_keys),
        build_keyed_schema(_SEGMENTS_SCHEMA),
    )

    # These two windows run over one row per slice.
    curve_window = Window.partitionBy(*curve_keys)
    cumulative_window = curve_window.orderBy("_slice")
    fraud_count = F.sum("_frauds")
    non_fraud_count = F.sum("_innocents")
    slice_totals_df = segments_df.groupBy(*curve_keys, "_slice").agg(
        (F.sum(fraud_count).over(cumulative_window) - fraud_count).alias("tp"),
        (F.sum(non_fraud_count).over(cumulative_window) - non_fraud_count).alias("fp"),
        F.sum(fraud_count).over(curve_window).alias("fraud_cnt"),
        F.sum(non_fraud_count).over(curve_window).alias("innocent_cnt"),
    )
    by_slice = segments_df.join(
        materialize(slice_totals_df, "slice-totals"), [*curve_keys, "_slice"]
    ).groupBy(*curve_keys, "_slice")
    counts_df = by_slice.applyInArrow(
        lambda segments: _merge_segments(curve_keys, segments),
        build_keyed_schema(_COUNTS_SCHEMA),
    )
    return counts_df.drop(_CURVE_KEY).withColumn(
        "threshold", F.col("threshold").cast(scored_df.schema["score"].dataType)
    )
