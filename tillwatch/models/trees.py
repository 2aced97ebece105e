"""Array-backed fitted trees for vectorized scoring of Arrow batches.

MLlib traverses an object graph for every row, and each task must first deserialize that graph.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel ``last_bin`` for leaves. No bin index exceeds it, so a leaf routes every row left.
LEAF = 255
# Number of top levels evaluated for all rows at once with bitmasks (one bit per row and node). A path fits in a byte.
_MASKED_LEVELS = 8
_SPLITS_PER_BATCH = 32

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def bin_columns(matrix: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (features, rows). With so few cut points, a linear scan beats binary search."""
    bins = np.empty(matrix.shape[::-1], np.uint8)
    for column, values, feature_cuts in zip(
        bins, np.ascontiguousarray(matrix.T), cuts, strict=True
    ):
        column[:] = len(feature_cuts)
        for cut in feature_cuts:
            column -= (values <= cut).view(np.uint8)
    return bins


def bin_rows(matrix: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (rows, features)."""
    return bin_columns(matrix, cuts).T.copy()


class FlatTree(NamedTuple):
    """A tree in level order. A row moves to ``left``, or to ``left + 1`` if its ``feature`` bin exceeds ``last_bin``.

    A leaf is its own left child, so all rows can take the same number of steps.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    value: np.ndarray
    left: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, feature: np.ndarray, last_bin: np.ndarray, value: np.ndarray
    ) -> FlatTree:
        """Build a tree from nodes in level order, computing the child indices and depth."""
        is_internal = last_bin != LEAF
        internal_cumsum = np.cumsum(is_internal)
        depth = 0
        level_end = 0
        while level_end < len(is_internal) - 1:
            depth = depth + 1
            level_end = 2 * internal_cumsum[level_end]
        left = np.where(
            is_internal, 2 * internal_cumsum - 1, np.arange(len(is_internal))
        )
        return cls(
            feature.astype(np.int16),
            last_bin.astype(np.uint8),
            value,
            left.astype(np.int32),
            depth,
        )

    def top(self, depth: int) -> FlatTree:
        """Return the tree truncated to ``depth``."""
        internal_cumsum = np.cumsum(self.last_bin != LEAF)
        level_start = 0
        level_end = 1
        for _ in range(min(depth, self.depth)):
            level_start = level_end
            level_end = 2 * internal_cumsum[level_end - 1] + 1
        last_bin = np.where(
            np.arange(level_end) < level_start, self.last_bin[:level_end], LEAF
        )
        return FlatTree.of(self.feature[:level_end], last_bin, self.value[:level_end])

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each binned row."""
        flat_bins = bins.ravel()
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        node = np.zeros(len(bins), np.intp)
        for _ in range(self.depth):
            goes_right = flat_bins.take(
                row_offsets + self.feature.take(node)
            ) > self.last_bin.take(node)
            node = (self.left.take(node) + goes_right).astype(np.intp)
        return node


def _parse_tree_nodes(debug_string: str) -> np.ndarray:
    """Parse an MLlib tree's debug string into level-order features, thresholds and values. NaN means not applicable."""
    nodes, stack = {}, [1]
    for feature, threshold, value in _NODE_PATTERN.findall(debug_string):
        node_id = stack.pop()
        nodes[node_id] = (
            int(feature or 0),
            float(threshold or "nan"),
            float(value or "nan"),
        )
        if feature:
            stack += [2 * node_id + 1, 2 * node_id]
    return np.array([nodes[node_id] for node_id in sorted(nodes)]).T


def _group_splits_by_feature(split_ids: dict[tuple, int]) -> list[tuple]:
    """Group splits into (feature, last bins, split ids) batches, each evaluated in one vectorized comparison."""
    splits_by_feature, batches = {}, []
    for (feature, last_bin), split_id in split_ids.items():
        splits_by_feature.setdefault(feature, []).append((last_bin, split_id))
    for feature, splits in splits_by_feature.items():
        batches += [
            (feature, *np.array(splits[i : i + _SPLITS_PER_BATCH]).T)
            for i in range(0, len(splits), _SPLITS_PER_BATCH)
        ]
    return batches


def routes_of(trees: Sequence[FlatTree]) -> tuple:
    """Compile trees for ``predict_leaf_values``: the distinct splits in their top levels, and per-tree routing tables."""
    split_ids, routes = {}, []
    for tree in trees:
        levels = []
        nodes = np.zeros(1, np.intp)
        path_to_node = np.zeros(1, np.intp)
        for _ in range(min(tree.depth, _MASKED_LEVELS)):
            internal_idx = np.flatnonzero(tree.last_bin[nodes] != LEAF)
            nodes = nodes[internal_idx]
            splits = zip(tree.feature[nodes].tolist(), tree.last_bin[nodes].tolist())
            levels.append(
                (
                    internal_idx,
                    np.array(
                        [
                            split_ids.setdefault(split, len(split_ids))
                            for split in splits
                        ]
                    ),
                )
            )
            nodes = np.concatenate([tree.left[nodes], tree.left[nodes] + 1])
            path_to_node = (
                tree.left.take(path_to_node, mode="clip")[:, None] + [0, 1]
            ).ravel()
        routes.append((levels, path_to_node, tuple(tree)))
    return _group_splits_by_feature(split_ids), routes


def predict_leaf_values(routes: tuple, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the leaf value of every row, one array per tree. ``bins`` has shape (features, rows)."""
    (split_batches, trees), num_rows = routes, bins.shape[1]
    split_masks = np.empty(
        (sum(len(split_ids) for *_, split_ids in split_batches), (num_rows + 7) // 8),
        np.uint8,
    )
    for feature, last_bins, split_ids in split_batches:
        split_masks[split_ids] = np.packbits(
            bins[feature] > last_bins.astype(bins.dtype)[:, None], axis=1
        )
    for levels, path_to_node, (feature, last_bin, value, left, depth) in trees:
        level_masks = [np.full((1, split_masks.shape[1]), 255, np.uint8)]
        path = np.zeros(num_rows, np.uint8)
        for internal_idx, level_split_ids in levels:
            node_masks = np.concatenate(level_masks).take(internal_idx, axis=0)
            right_masks = split_masks.take(level_split_ids, axis=0)
            right_masks &= node_masks
            node_masks ^= right_masks
            path += path
            path += np.unpackbits(np.bitwise_or.reduce(right_masks), count=num_rows)
            level_masks = node_masks, right_masks
        if depth == len(levels):
            yield value.take(path_to_node, mode="clip").take(path)
            continue
        node = path_to_node.take(path)
        feature_offsets = feature.astype(np.intp) * num_rows
        left = left.astype(np.intp)
        flat_bins = bins.ravel()
        row_idx = np.arange(num_rows)
        for _ in range(depth - len(levels)):
            node = left.take(node) + (
                flat_bins.take(feature_offsets.take(node) + row_idx)
                > last_bin.take(node)
            )
        yield value.take(node)


def _predict_per_tree(
    broadcast_model: Broadcast, features: pa.Array
) -> Iterator[np.ndarray]:
    cuts, routes = broadcast_model.value
    return predict_leaf_values(routes, bin_columns(as_matrix(features), cuts))


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees that share the same binning. ``cuts`` holds each feature's bin edges."""

    cuts: Sequence[np.ndarray]
    trees: Sequence[FlatTree]

    @classmethod
    def of_boosted(cls, model: GBTClassificationModel) -> Ensemble:
        """Convert a GBT model to weighted trees whose predictions sum to its margin."""
        # The debug string is the only way to get all the nodes from MLlib in one call.
        parsed_trees = [
            _parse_tree_nodes(text)
            for text in re.split(r"Tree \d+ ", model.toDebugString)[1:]
        ]
        features, thresholds, _ = np.hstack(parsed_trees)
        cuts = [
            np.unique(thresholds[(features == i) & ~np.isnan(thresholds)])
            for i in range(model.numFeatures)
        ]
        split_to_bin = {
            (i, cut): bin_idx
            for i, feature_cuts in enumerate(cuts)
            for bin_idx, cut in enumerate(feature_cuts)
        }
        trees = [
            FlatTree.of(
                feature,
                np.array(
                    [split_to_bin.get(split, LEAF) for split in zip(feature, threshold)]
                ),
                weight * value,
            )
            for (feature, threshold, value), weight in zip(
                parsed_trees, model.treeWeights, strict=True
            )
        ]
        return cls(cuts, trees)

    @cached_property
    def _shipped(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            (self.cuts, routes_of(self.trees))
        )

    def total(self, features: Column) -> Column:
        """Sum the trees' predictions for a feature array column."""
        broadcast_model = self._shipped

        @F.arrow_udf("double")
        def tree_total(batch: pa.Array) -> pa.Array:
            return pa.array(
                sum(_predict_per_tree(broadcast_model, batch), np.zeros(len(batch)))
            )

        return tree_total(features)

    def staged_totals(self, features: Column, trees_per_stage: int) -> Column:
        """Return an array of cumulative prediction sums, one after every ``trees_per_stage`` trees."""
        broadcast_model = self._shipped

        @F.arrow_udf("array<double>")
        def tree_totals(batch: pa.Array) -> pa.Array:
            stages = list(
                islice(
                    accumulate(_predict_per_tree(broadcast_model, batch)),
                    trees_per_stage - 1,
                    None,
                    trees_per_stage,
                )
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(stages)
            return pa.ListArray.from_arrays(
                offsets, np.array(stages, np.float64).T.ravel()
            )

        return tree_totals(features)
