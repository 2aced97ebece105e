"""Random forests with too many rows or nodes for MLlib.

MLlib stores every node as objects on the driver, and every task computes and shuffles a histogram per node. This
module splits only large nodes that way. For all other nodes, the rows are shuffled by node once and a single task
builds the subtree. The algorithm matches MLlib's: Poisson bootstrap, 32 quantile bins, a random feature subset at
each node, Gini impurity, and the mean of the leaf fraud rates. The random draws differ from MLlib's.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.learners import ForestLearner
from tillwatch.models.splitting import (
    BINS,
    BootstrapSample,
    Splitter,
    create_leaves,
    compute_bootstrap_counts,
)
from tillwatch.models.trees import (
    LEAF,
    Ensemble,
    FlatTree,
    as_matrix,
    bin_rows,
    predict_leaf_values,
    routes_of,
)
from tillwatch.models.vectors import VECTOR
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.sampling import (
    ClassCounts,
    class_weight,
    hash_to_unit_interval,
)
from tillwatch.sources.literals import create_literal_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A single task builds a node's subtree once its bootstrap sample is within both this size and this fraction of all rows.
MAX_SUBTREE_ROWS = 1_000_000
MAX_SUBTREE_SHARE = 0.3
# Each tree shuffles its own bootstrap sample. To limit disk usage, trees are trained in batches of this many trees, or
# as many as fit in this many sampled rows, whichever is larger.
TREES_AT_ONCE = 20
DRAWS_AT_ONCE = 15_000_000

# As in MLlib, only the bin edges are computed from a sample, of approximately this many rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_ROWS_PER_BLOCK = 250_000
_SHUFFLED_ROWS_PER_TASK = 4_000_000
_STORAGE_DTYPES = {
    "feature": np.int16,
    "last_bin": np.uint8,
    "value": np.float64,
    "gains": np.float64,
}


def _compute_feature_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, or those nearest the quantiles if there are too many."""
    distinct_values, counts = np.unique(values, return_counts=True)
    midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    quantile_ranks = np.arange(1, BINS) * len(values) / BINS
    return midpoints[
        np.unique(np.abs(counts.cumsum()[:-1] - quantile_ranks[:, None]).argmin(axis=1))
    ]


def compute_bin_edges(df: DataFrame, row_count: int) -> list[np.ndarray]:
    """Compute each feature's bin edges from a sample of ``df``, which must have ``id`` and ``numbers`` columns."""
    sample_df = df.filter(
        hash_to_unit_interval(F.xxhash64(F.lit("cuts"), "id"))
        < _BIN_EDGE_SAMPLE_ROWS / row_count
    )
    sample = np.array(
        [features for (features,) in sample_df.select("numbers").collect()]
    )
    return [_compute_feature_bin_edges(values) for values in sample.T]


def compute_class_weights(
    spark: SparkSession, weighting: str | float, sizes: ClassCounts
) -> tuple[float, float]:
    """Return the non-fraud and fraud class weights."""
    labels_df = create_literal_df(spark, [(0,), (1,)], f"{LABEL} int")
    weights = dict(labels_df.select(LABEL, class_weight(weighting, sizes)).collect())
    return weights[0], weights[1]


def save_trees(ensemble: Ensemble, gains: Sequence[np.ndarray], location: str) -> None:
    """Save the trees and their gains (one row per tree) and the bin edges to a new directory."""
    spark = SparkSession.active()
    tree_arrays = [
        {**tree._asdict(), "gains": tree_gains}
        for tree, tree_gains in zip(ensemble.trees, gains, strict=True)
    ]
    tree_rows = [
        (tree_id, *(arrays[name].tobytes() for name in _STORAGE_DTYPES))
        for tree_id, arrays in enumerate(tree_arrays)
    ]
    schema = ", ".join(["tree int", *(f"{name} binary" for name in _STORAGE_DTYPES)])
    spark.sparkContext.parallelize(tree_rows, math.ceil(len(tree_rows) / 4)).toDF(
        schema
    ).write.parquet(f"{location}/trees")
    bin_edge_rows = [
        (feature, edges.tolist()) for feature, edges in enumerate(ensemble.cuts)
    ]
    spark.createDataFrame(bin_edge_rows, "feature int, cuts array<double>").coalesce(
        1
    ).write.parquet(f"{location}/cuts")


def load_trees(
    spark: SparkSession, location: str
) -> tuple[Ensemble, Sequence[np.ndarray]]:
    """Load a saved ensemble, along with each tree's gains as a flat array."""
    bin_edges = [
        np.array(edges, np.float64)
        for _, edges in sorted(spark.read.parquet(f"{location}/cuts").collect())
    ]
    trees_by_id = {}
    for row in spark.read.parquet(f"{location}/trees").toLocalIterator():
        *node_arrays, gains = (
            np.frombuffer(row[name], dtype) for name, dtype in _STORAGE_DTYPES.items()
        )
        trees_by_id[row["tree"]] = FlatTree.of(*node_arrays), gains
    trees, gains = zip(*(trees_by_id[tree_id] for tree_id in sorted(trees_by_id)))
    return Ensemble(bin_edges, trees), gains


def _build_blocks(df: DataFrame, bin_edges: Sequence[np.ndarray]) -> RDD:
    """Pack rows into blocks of hashed IDs, binned features and labels."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            block, num_rows = [first_batch], len(first_batch)
            while (
                num_rows < _ROWS_PER_BLOCK
                and (next_batch := next(batches, None)) is not None
            ):
                block, num_rows = [*block, next_batch], num_rows + len(next_batch)
            batch_arrays = [
                (
                    batch[0].to_numpy(),
                    bin_rows(as_matrix(batch[1]), bin_edges),
                    batch[2].to_numpy(),
                )
                for batch in block
            ]
            columns = [
                [np.concatenate(column).tobytes()] for column in zip(*batch_arrays)
            ]
            yield pa.record_batch(columns, ["keys", "bins", "labels"])

    def deserialize_block(block: Row) -> tuple:
        keys, bins, labels = (
            np.frombuffer(*buffer_and_dtype)
            for buffer_and_dtype in zip(block, (np.uint64, np.uint8, np.uint8))
        )
        return keys, bins.reshape(len(keys), -1), labels

    projected_df = df.select(F.xxhash64("id"), "numbers", F.col(LABEL).cast("tinyint"))
    return projected_df.mapInArrow(
        serialize_blocks, "keys binary, bins binary, labels binary"
    ).rdd.map(deserialize_block)


def _route_rows_to_nodes(tops: dict[int, tuple], block: tuple) -> Iterator[tuple]:
    """Yield each tree's ID, its selected node IDs, the sampled rows that reach them, and each row's node position."""
    (keys, bins, labels), routing_trees = block, []
    for nodes, node_indices in tops.values():
        node_positions = np.full(len(nodes), -1)
        node_positions[node_indices] = np.arange(len(node_indices))
        routing_trees.append(
            FlatTree.of(nodes["feature"], nodes["last_bin"], node_positions)
        )
    for (tree_id, (nodes, node_indices)), assignments in zip(
        tops.items(), predict_leaf_values(routes_of(routing_trees), bins.T.copy())
    ):
        bootstrap_counts = compute_bootstrap_counts(tree_id, keys)
        row_indices = np.flatnonzero((assignments >= 0) & (bootstrap_counts > 0))
        yield tree_id, nodes["number"][node_indices], BootstrapSample(
            bins, labels, bootstrap_counts
        ).at(row_indices), assignments.take(row_indices)


def _compute_block_histograms(
    splitter: Splitter, tops: dict[int, tuple], block: tuple
) -> Iterator[tuple]:
    return (
        (tree_id, splitter.histograms(tree_id, *routed_rows))
        for tree_id, *routed_rows in _route_rows_to_nodes(tops, block)
    )


def _partition_rows_by_node(tops: dict[int, tuple], block: tuple) -> Iterator[tuple]:
    for tree_id, node_ids, sample, assignments in _route_rows_to_nodes(tops, block):
        sort_order = assignments.astype(np.min_scalar_type(len(node_ids))).argsort(
            kind="stable"
        )
        for node_id, row_indices in zip(
            node_ids.tolist(), np.split(sort_order, np.bincount(assignments).cumsum())
        ):
            if len(row_indices):
                yield (tree_id, node_id), tuple(sample.at(row_indices))


def _build_subtrees(splitter: Splitter, parts: Iterable[tuple]) -> Iterator[tuple]:
    chunks_by_node = {}
    for node_key, chunk in parts:
        chunks_by_node.setdefault(node_key, []).append(chunk)
    while chunks_by_node:
        (tree_id, node_id), chunks = chunks_by_node.popitem()
        yield tree_id, splitter.subtree(
            tree_id, node_id, BootstrapSample(*map(np.concatenate, zip(*chunks)))
        )


def _grown(
    blocks: RDD, splitter: Splitter, trees: range, sizes: ClassCounts
) -> Iterator[np.ndarray]:
    """Train the given trees and yield each tree's nodes, sorted by node ID."""
    max_subtree_rows = min(
        MAX_SUBTREE_ROWS, MAX_SUBTREE_SHARE * (sizes.innocents + sizes.frauds)
    )
    nodes_by_tree = {
        tree_id: create_leaves(np.array([1]), np.array([sizes.innocents, sizes.frauds]))
        for tree_id in trees
    }
    num_visited = dict.fromkeys(trees, 0)

    def get_pending_nodes(large: bool) -> dict[int, tuple]:
        selections = {}
        for tree_id, nodes in nodes_by_tree.items():
            node_indices = np.flatnonzero(
                splitter.may_split(nodes)
                & ((nodes["counts"].sum(axis=1) > max_subtree_rows) == large)
            )
            selections[tree_id] = nodes, (
                node_indices[node_indices >= num_visited[tree_id]]
                if large
                else node_indices
            )
        return {
            tree_id: selection
            for tree_id, selection in selections.items()
            if len(selection[1])
        }

    while pending := get_pending_nodes(large=True):
        histograms_rdd = blocks.flatMap(
            partial(_compute_block_histograms, splitter, pending)
        )
        for tree_id, histograms in histograms_rdd.reduceByKey(
            add, min(len(pending), blocks.context.defaultParallelism)
        ).collect():
            nodes, node_indices = pending[tree_id]
            children = splitter.split(tree_id, nodes, node_indices, histograms)
            nodes_by_tree[tree_id], num_visited[tree_id] = np.concatenate(
                [nodes, children]
            ), len(nodes)

    node_chunks = {tree_id: [nodes] for tree_id, nodes in nodes_by_tree.items()}
    if pending := get_pending_nodes(large=False):
        subtree_roots = [
            (tree_id, node)
            for tree_id, (nodes, node_indices) in pending.items()
            for node in nodes[node_indices]
        ]
        sample_sizes = {
            (tree_id, int(node["number"])): int(node["counts"].sum())
            for tree_id, node in subtree_roots
        }
        num_partitions = max(
            blocks.context.defaultParallelism,
            math.ceil(sum(sample_sizes.values()) / _SHUFFLED_ROWS_PER_TASK),
        )
        # Assign nodes to partitions round-robin in size order so that each task gets roughly the same number of rows.
        size_ranks = {
            node_key: rank
            for rank, node_key in enumerate(sorted(sample_sizes, key=sample_sizes.get))
        }
        partitioned_rdd = blocks.flatMap(
            partial(_partition_rows_by_node, pending)
        ).partitionBy(num_partitions, size_ranks.get)
        node_chunks |= {
            tree_id: [np.delete(*selection)] for tree_id, selection in pending.items()
        }
        for tree_id, subtree in partitioned_rdd.mapPartitions(
            partial(_build_subtrees, splitter)
        ).collect():
            node_chunks[tree_id].append(subtree)
        partitioned_rdd.cleanShuffleDependencies(blocking=True)
    for tree_id in trees:
        all_nodes = np.concatenate(node_chunks.pop(tree_id))
        yield all_nodes[all_nodes["number"].argsort(kind="stable")]


def _finalize_tree(
    nodes: np.ndarray, splitter: Splitter
) -> tuple[FlatTree, np.ndarray]:
    """Return the tree with weighted fraud rates as node values, and its split gains by level and feature."""
    weighted_counts = nodes["counts"] * splitter.weights
    impurity = splitter.impurity(nodes["counts"])
    fraud_rates = weighted_counts[:, 1] / np.maximum(
        weighted_counts.sum(axis=1), sys.float_info.min
    )
    is_internal = nodes["last_bin"] != LEAF
    gains = np.zeros((splitter.depth, splitter.features))
    levels = np.frexp(nodes["number"][is_internal])[1] - 1
    np.add.at(
        gains,
        (levels, nodes["feature"][is_internal]),
        impurity[is_internal] - impurity[1::2] - impurity[2::2],
    )
    return FlatTree.of(nodes["feature"], nodes["last_bin"], fraud_rates), gains


@dataclass(frozen=True, eq=False)
class LargeForestModel:
    """A fitted random forest. ``gains`` holds each tree's split gains by level and feature."""

    ensemble: Ensemble
    gains: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, forest: ForestLearner, sizes: ClassCounts
    ) -> LargeForestModel:
        """Fit on all of ``vectors_df``, which must have ``id`` and label columns. ``sizes`` holds its class counts."""
        spark = vectors_df.sparkSession
        row_count = sizes.innocents + sizes.frauds
        train_df = vectors_df.withColumn("numbers", vector_to_array(VECTOR))
        bin_edges = compute_bin_edges(train_df, row_count)
        weights = compute_class_weights(spark, forest.weighting, sizes)
        subset_size = (
            math.sqrt(len(bin_edges))
            if forest.feature_share is None
            else forest.feature_share * len(bin_edges)
        )
        splitter = Splitter(
            len(bin_edges),
            math.ceil(subset_size),
            forest.depth,
            forest.min_leaf_rows,
            weights,
        )
        blocks = _build_blocks(train_df, bin_edges).cache()
        fitted_trees = []
        batch_size = max(TREES_AT_ONCE, DRAWS_AT_ONCE // row_count)
        try:
            for batch_start in range(0, forest.trees, batch_size):
                trees = range(batch_start, min(batch_start + batch_size, forest.trees))
                fitted_trees += [
                    _finalize_tree(nodes, splitter)
                    for nodes in _grown(blocks, splitter, trees, sizes)
                ]
        finally:
            blocks.unpersist()
        trees, gains = zip(*fitted_trees)
        return cls(Ensemble(bin_edges, trees), gains)

    def cut_back(self, depth: int, trees: int) -> LargeForestModel:
        """Return a truncated forest, identical to one fitted with the given depth and tree count."""
        truncated_trees = [tree.top(depth) for tree in self.ensemble.trees[:trees]]
        return LargeForestModel(
            Ensemble(self.ensemble.cuts, truncated_trees),
            [gains[:depth] for gains in self.gains[:trees]],
        )

    def probability(self, features: Column) -> Column:
        """Return the fraud probability for a feature array column, as the mean leaf fraud rate across trees."""
        return self.ensemble.total(features) / len(self.ensemble.trees)

    def feature_shares(self) -> np.ndarray:
        """Return feature importances as fractions of each tree's gain, averaged over trees with at least one split."""
        importances = [
            gains.sum(axis=0) / gains.sum() for gains in self.gains if gains.any()
        ]
        return (
            np.mean(importances, axis=0)
            if importances
            else np.zeros(len(self.ensemble.cuts))
        )

    def save(self, location: str) -> None:
        """Save the forest to a new directory."""
        save_trees(self.ensemble, self.gains, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LargeForestModel:
        """Load a saved forest."""
        ensemble, gains = load_trees(spark, location)
        return cls(
            ensemble,
            [tree_gains.reshape(-1, len(ensemble.cuts)) for tree_gains in gains],
        )


class ForestGroupTrainer:
    """Fits forests on one DataFrame. Forests that differ only in depth and tree count are truncated from a shared fit."""

    def __init__(
        self,
        vectors_df: DataFrame,
        forests: Sequence[ForestLearner],
        sizes: ClassCounts,
    ) -> None:
        self._vectors = vectors_df
        self._sizes = sizes
        self._largest = {}
        self._fitted = {}
        for forest in forests:
            compatible = [
                other
                for other in forests
                if replace(other, depth=forest.depth, trees=forest.trees) == forest
            ]
            max_depth = max(other.depth for other in compatible)
            max_trees = max(other.trees for other in compatible)
            self._largest[forest] = replace(forest, depth=max_depth, trees=max_trees)
        self._locks = {largest: Lock() for largest in self._largest.values()}

    def fit(self, forest: ForestLearner) -> LargeForestModel:
        """Return the fitted model for ``forest``. Thread-safe."""
        largest = self._largest[forest]
        with self._locks[largest]:
            if largest not in self._fitted:
                self._fitted[largest] = LargeForestModel.fit(
                    self._vectors, largest, self._sizes
                )
        return self._fitted[largest].cut_back(forest.depth, forest.trees)
