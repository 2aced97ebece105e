"""Level-wise training of a boosted tree: tasks aggregate residuals into per-node histograms, which determine the splits.

Residuals are quantized to binary fixed point, so their sums are exact. As a result, a tree does not depend on how the
rows are partitioned, and only the smaller of two siblings is aggregated: the other is derived from their parent by
histogram subtraction.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import numpy as np
from pyspark import cloudpickle

from tillwatch.models.splitting import BINS, Splitter
from tillwatch.models.trees import LEAF, FlatTree, predict_leaf_values

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fraud row adds this value to the count, packing both class counts into one number. A task must have fewer rows than this.
FRAUD_UNIT = 2**26
_QUANTIZATION_SCALE = 2.0**24
_GC_FREEZE_THRESHOLD = 20_000
_RETAINED_MEMORY_BYTES = 62 * 2**20
# Up to this many nodes, features are aggregated two at a time in a joint histogram with one cell per pair of bins.
_MAX_PAIRED_NODES = 32


def _exclude_imports_from_gc() -> None:
    """Freeze live objects: workers run GC after every task, and scanning imported modules takes longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _retain_freed_memory() -> None:
    """Let the worker reuse memory between blocks instead of requesting every page from the OS again.

    On Linux, the C allocator retains up to twice the size of the largest freed array. This array is never written to.
    """
    np.empty(_RETAINED_MEMORY_BYTES // 2, np.uint8)


def with_trees_added(routes: tuple, added: Mapping[int, int], block: tuple) -> tuple:
    """Return the block with predictions from ``routes`` added to its margins. ``added`` holds the tree count per model."""
    columns, labels, margins = block
    predictions = predict_leaf_values(routes, columns)
    return (
        columns,
        labels,
        {
            model_id: sum(islice(predictions, num_trees), margins[model_id])
            for model_id, num_trees in added.items()
        },
    )


def _pack_residuals_and_counts(
    margins: np.ndarray, num_negatives: int, weights: tuple, is_first_tree: bool
) -> np.ndarray:
    """Pack each row's residual and count into a complex number so that both are summed in one operation."""
    packed = np.empty(len(margins), np.complex128)
    class_params = (slice(num_negatives), -1.0, weights[0], 1.0), (
        slice(num_negatives, None),
        1.0,
        weights[1],
        FRAUD_UNIT,
    )
    for row_slice, sign, weight, count_unit in class_params:
        gradient = (
            1.0 if is_first_tree else 4 / (1 + np.exp(2 * sign * margins[row_slice]))
        )
        packed.real[row_slice], packed.imag[row_slice] = (
            np.rint(sign * _QUANTIZATION_SCALE * weight * gradient),
            count_unit,
        )
    return packed


def _encode_feature_pairs(columns: np.ndarray) -> np.ndarray:
    """Encode the bins of each feature pair as a single code. An unpaired last feature is padded with bin 0."""
    codes = np.multiply(columns[::2], BINS, dtype=np.uint16)
    codes[: len(columns) // 2] += columns[1::2]
    return codes


def _to_feature_histograms(histograms: np.ndarray, num_features: int) -> np.ndarray:
    """Convert histograms indexed by (feature or feature pair, node, code) to (node, feature, bin)."""
    if histograms.shape[2] > BINS:
        joint = histograms.reshape(*histograms.shape[:2], BINS, BINS)
        histograms = np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=1).reshape(
            -1, histograms.shape[1], BINS
        )
    return histograms[:num_features].swapaxes(0, 1)


def summed(
    routes: tuple, wanted: Mapping[int, tuple], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each model's histograms of non-fraud counts, fraud counts and weighted residuals, by node, feature and bin.

    ``routes`` is built from each model's ``RegressionTreeBuilder.places``. Non-fraud rows must come first in each block.
    """
    _exclude_imports_from_gc()
    _retain_freed_memory()
    histograms_by_model = {}
    for columns, labels, margins in blocks:
        pair_codes = _encode_feature_pairs(columns)
        first_fraud_index = np.count_nonzero(labels == 0)
        for (
            model_id,
            (num_nodes, is_root, is_first_tree, weights),
        ), assignments in zip(wanted.items(), predict_leaf_values(routes, columns)):
            codes, num_codes = (
                (pair_codes, BINS**2)
                if num_nodes <= _MAX_PAIRED_NODES
                else (columns, BINS)
            )
            if model_id not in histograms_by_model:
                histograms_by_model[model_id] = np.zeros(
                    (len(codes), num_nodes, num_codes), np.complex128
                )
            model_margins = margins[model_id]
            num_negatives = first_fraud_index
            if not is_root:
                row_indices = np.flatnonzero(assignments >= 0)
                model_margins = model_margins[row_indices]
                num_negatives = row_indices.searchsorted(first_fraud_index)
                codes = (
                    codes.take(row_indices, axis=1)
                    + assignments[row_indices].astype(
                        np.min_scalar_type(num_nodes * num_codes)
                    )
                    * num_codes
                )
            packed = _pack_residuals_and_counts(
                model_margins, num_negatives, weights, is_first_tree
            )
            for histograms, cell_indices in zip(histograms_by_model[model_id], codes):
                np.add.at(histograms.reshape(-1), cell_indices, packed)
    for model_id in list(histograms_by_model):
        histograms = _to_feature_histograms(
            histograms_by_model.pop(model_id), len(columns)
        )
        fraud_counts = np.floor(histograms.imag / FRAUD_UNIT)
        yield model_id, np.stack(
            [
                histograms.imag - fraud_counts * FRAUD_UNIT,
                fraud_counts,
                histograms.real / _QUANTIZATION_SCALE,
            ]
        )


def _compress_histograms(histograms: np.ndarray) -> tuple:
    """Return the shape, a bitmap of non-empty cells, and their values. Most cells are empty at deeper tree levels."""
    cells = histograms.reshape(3, -1)
    is_nonempty = cells[0] + cells[1] > 0
    nonempty_cells = cells.take(np.flatnonzero(is_nonempty), axis=1)
    class_counts = [
        counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        for counts in nonempty_cells[:2]
    ]
    return histograms.shape, np.packbits(is_nonempty), *class_counts, nonempty_cells[2]


def for_sending(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Losslessly compress each model's histograms into the format that ``added_up`` expects."""
    return (
        (model_id, _compress_histograms(histograms)) for model_id, histograms in parts
    )


def added_up(sent: Iterable[tuple]) -> Iterable[tuple]:
    """Decompress partial histograms and sum them by model."""
    totals = {}
    for model_id, (shape, bitmap, *nonempty_cells) in sent:
        if model_id not in totals:
            totals[model_id] = np.zeros(shape)
        cell_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        for total, values in zip(totals[model_id].reshape(3, -1), nonempty_cells):
            np.add.at(total, cell_indices, values.astype(np.float64))
    return totals.items()


class RegressionTreeBuilder:
    """Builds the regression tree at index ``number`` of an ensemble. ``gains`` holds its split gains by feature."""

    def __init__(self, splitter: Splitter, number: int) -> None:
        self._rules = splitter
        self._number = number
        self.gains = np.zeros(splitter.features)
        self._feature = np.zeros(1, int)
        self._last_bin = np.full(1, LEAF)
        self._value = np.zeros(1)
        # Heap-style node IDs of the deepest level, the positions of those to aggregate, and their parents' histograms.
        self._level = np.ones(1, int)
        self.waiting = np.zeros(1, int)
        self._parents = None

    def places(self) -> FlatTree:
        """Return the partial tree for routing rows. A leaf's value is its position in ``waiting``, or -1 if absent."""
        node_positions = np.full(len(self._value), -1, np.int32)
        node_positions[self.waiting - len(self._level)] = np.arange(len(self.waiting))
        return FlatTree.of(self._feature, self._last_bin, node_positions)

    def root_split(self) -> tuple[int, int]:
        """Return the root's split feature and threshold bin."""
        return self._feature[0], self._last_bin[0]

    def scaled(self, learning_rate: float) -> FlatTree:
        """Return the tree with each node's value set to its mean residual times ``learning_rate``."""
        return FlatTree.of(self._feature, self._last_bin, learning_rate * self._value)

    def _weight(self, stats: np.ndarray) -> np.ndarray:
        return np.maximum(
            stats[0] * self._rules.weights[0] + stats[1] * self._rules.weights[1],
            1e-100,
        )

    def deepen(self, histograms: np.ndarray) -> None:
        """Split the deepest level to minimize squared error, given the histograms of the ``waiting`` nodes."""
        if self._parents is not None:
            smaller_siblings = histograms
            histograms = np.empty((3, len(self._level), *histograms.shape[2:]))
            histograms[:, self.waiting], histograms[:, self.waiting ^ 1] = (
                smaller_siblings,
                self._parents - smaller_siblings,
            )
        num_nodes = len(self._level)
        candidate_features = np.sort(self._rules.candidates(self._number, self._level))
        left = (
            histograms[:, np.arange(num_nodes)[:, None], candidate_features]
            .cumsum(axis=3)
            .reshape(3, num_nodes, -1)
        )
        total = left[..., -1:]
        right = total - left
        left_weight, right_weight, total_weight = map(
            self._weight, (left, right, total)
        )
        gain = (
            left_weight
            * right_weight
            / total_weight
            * (left[2] / left_weight - right[2] / right_weight) ** 2
        )
        gain[
            np.minimum(left[0] + left[1], right[0] + right[1])
            < self._rules.min_leaf_rows
        ] = 0
        # Treat gains within the quantization error as zero.
        split_nodes = np.flatnonzero(
            gain.max(axis=1) > total_weight[:, 0] / _QUANTIZATION_SCALE**2
        )
        best_splits = gain.argmax(axis=1)[split_nodes]
        split_features = candidate_features[split_nodes, best_splits // BINS]
        child_stats = np.stack(
            [left[:, split_nodes, best_splits], right[:, split_nodes, best_splits]],
            axis=2,
        )
        np.add.at(self.gains, split_features, gain[split_nodes, best_splits])

        self._value[-num_nodes:] = (total[2] / total_weight)[:, 0]
        (
            self._feature[split_nodes - num_nodes],
            self._last_bin[split_nodes - num_nodes],
        ) = (split_features, best_splits % BINS)
        self._feature = np.append(self._feature, np.zeros(2 * len(split_nodes), int))
        self._last_bin = np.append(self._last_bin, np.full(2 * len(split_nodes), LEAF))
        self._value = np.append(self._value, child_stats[2] / self._weight(child_stats))
        self._level, self._parents = (
            2 * self._level[split_nodes, None] + [0, 1]
        ).ravel(), histograms[:, split_nodes]
        smaller_siblings = 2 * np.arange(len(split_nodes)) + (
            child_stats[0] + child_stats[1]
        ).argmin(axis=1)
        self.waiting = smaller_siblings[
            self._level[smaller_siblings] < 2**self._rules.depth
        ]
