"""Task-level training for a large random forest: build histograms per node and bin, and pick splits by Gini impurity.

Node ids use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1. All randomness comes from
hashing the tree id with a row key or node id, and all counts are integers. A tree is therefore independent of how the
work is divided among tasks, and a shallower tree equals a deeper one truncated to that depth.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tillwatch.models.trees import LEAF
from tillwatch.operators.sampling import SEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Build histograms in batches so that intermediate arrays fit in the CPU cache.
ROWS_PER_BATCH = 15_000
# ``counts`` holds the node's non-fraud and fraud counts in the bootstrap sample.
NODE_DTYPE = np.dtype(
    [
        ("number", np.int32),
        ("feature", np.int16),
        ("last_bin", np.uint8),
        ("counts", np.int64, 2),
    ]
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key with SplitMix64."""
    keys = keys.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(multiplier)
    keys ^= keys >> np.uint64(31)
    return keys


def create_leaves(node_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given ids and class counts."""
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["number"], nodes["last_bin"], nodes["counts"] = node_ids, LEAF, counts
    return nodes


class BootstrapSample(NamedTuple):
    """Binned rows, their labels, and the number of times each row was sampled for a tree."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    def at(self, indices: np.ndarray) -> BootstrapSample:
        return BootstrapSample(*(column.take(indices, axis=0) for column in self))


def compute_bootstrap_counts(tree_id: int, row_keys: np.ndarray) -> np.ndarray:
    """Return the number of times each row appears in the tree's Poisson bootstrap sample."""
    return _POISSON_LOOKUP.take(
        (
            _splitmix64(row_keys ^ _splitmix64(np.array([SEED << 32 | tree_id])))
            >> np.uint64(48)
        ).view(np.int64)
    )


def draw_bootstrap_sample(
    tree_id: int, row_keys: np.ndarray, bins: np.ndarray, labels: np.ndarray
) -> BootstrapSample:
    """Draw the tree's bootstrap sample, dropping out-of-bag rows."""
    draws = compute_bootstrap_counts(tree_id, row_keys)
    return BootstrapSample(bins, labels, draws).at(np.flatnonzero(draws > 0))


class Splitter(NamedTuple):
    """Finds node splits. Each node samples ``tried`` of the ``features``; ``weights`` are the class weights."""

    features: int
    tried: int
    depth: int
    min_leaf_rows: int
    weights: tuple[float, float]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["number"] < 2**self.depth) & nodes["counts"].all(axis=1)

    def impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return half the Gini impurity of the weighted class counts, scaled by their total weight."""
        negatives = counts[..., 0] * self.weights[0]
        positives = counts[..., 1] * self.weights[1]
        return (
            negatives
            * positives
            / np.maximum(negatives + positives, sys.float_info.min)
        )

    def candidates(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for each node."""
        node_keys = _splitmix64(
            _splitmix64(node_ids.astype(np.int64) + (tree_id << 32)) + np.uint64(SEED)
        )
        return _splitmix64(
            node_keys[:, None] + np.arange(self.features, dtype=np.uint64)
        ).argsort()[:, : self.tried]

    def histograms(
        self,
        tree_id: int,
        node_ids: np.ndarray,
        sample: BootstrapSample,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Count samples by node, candidate feature, bin and class. ``node_idx`` is each row's index into ``node_ids``."""
        candidates = self.candidates(tree_id, node_ids).T.copy()
        histograms = np.zeros((self.tried, len(node_ids) * 2 * BINS))
        for start in range(0, len(node_idx), ROWS_PER_BATCH):
            bins, labels, draws, batch_node_idx = (
                column[start : start + ROWS_PER_BATCH] for column in (*sample, node_idx)
            )
            flat_bins = bins.ravel()
            row_offsets = np.arange(0, bins.size, self.features)
            hist_offsets = batch_node_idx * (2 * BINS) + labels
            draws = draws.astype(np.float64)
            for counts, feature in zip(histograms, candidates):
                np.add.at(
                    counts,
                    hist_offsets
                    + 2 * flat_bins.take(row_offsets + feature.take(batch_node_idx)),
                    draws,
                )
        return np.stack([counts.reshape(-1, BINS, 2) for counts in histograms], axis=1)

    def split(
        self,
        tree_id: int,
        nodes: np.ndarray,
        active_idx: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Apply the best split in place to each node at ``active_idx`` with a positive gain, and return the children."""
        left = histograms.cumsum(axis=2).reshape(len(active_idx), self.tried * BINS, 2)
        total = left[:, -1:]
        right = total - left
        parent_impurity = self.impurity(total)
        gain = parent_impurity - self.impurity(left) - self.impurity(right)
        gain[
            np.minimum(left[..., 0] + left[..., 1], right[..., 0] + right[..., 1])
            < self.min_leaf_rows
        ] = 0
        # Treat gains within floating-point error as zero.
        split_idx = np.flatnonzero(gain.max(axis=1) > parent_impurity[:, 0] * 1e-12)
        best = gain.argmax(axis=1)[split_idx]
        parent_idx = active_idx[split_idx]
        parent_ids = nodes["number"][parent_idx]
        nodes["counts"][active_idx] = total[:, 0]
        nodes["feature"][parent_idx] = self.candidates(tree_id, parent_ids)[
            np.arange(len(best)), best // BINS
        ]
        nodes["last_bin"][parent_idx] = best % BINS
        child_counts = np.stack([left[split_idx, best], right[split_idx, best]], axis=1)
        return create_leaves(
            (2 * parent_ids[:, None] + [0, 1]).ravel(), child_counts.reshape(-1, 2)
        )

    def subtree(
        self, tree_id: int, root_id: int, sample: BootstrapSample
    ) -> np.ndarray:
        """Grow the subtree rooted at a splittable node from the rows that reach it."""
        levels = [create_leaves(np.array([root_id]), np.zeros(2))]
        active_idx = np.zeros(1, np.intp)
        node_idx = np.zeros(len(sample.labels), np.intp)
        while len(active_idx):
            nodes = levels[-1]
            levels.append(
                self.split(
                    tree_id,
                    nodes,
                    active_idx,
                    self.histograms(
                        tree_id, nodes["number"][active_idx], sample, node_idx
                    ),
                )
            )
            feature = nodes["feature"][active_idx]
            last_bin = nodes["last_bin"][active_idx]
            row_bins = sample.bins.ravel().take(
                np.arange(len(node_idx)) * self.features + feature.take(node_idx)
            )
            active_idx = np.flatnonzero(self.may_split(levels[-1]))
            next_node_idx = np.full(2 * len(last_bin), -1)
            next_node_idx[
                np.flatnonzero(np.repeat(last_bin != LEAF, 2))[active_idx]
            ] = np.arange(len(active_idx))
            node_idx = next_node_idx.take(
                2 * node_idx + (row_bins > last_bin.take(node_idx))
            )
            active_rows = np.flatnonzero(node_idx >= 0)
            if len(active_rows) < len(node_idx):
                sample = sample.at(active_rows)
                node_idx = node_idx.take(active_rows)
        return np.concatenate(levels)
