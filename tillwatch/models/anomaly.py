"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by only a few random splits are anomalous.

Spark samples the rows for each tree, builds the trees in tasks and scores rows in Arrow batches. The
forest's size depends only on its hyperparameters, so it is safe to collect and send to every task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_zero
from tillwatch.models.trees import LEAF, FlatTree, predict_leaf_values, routes_of
from tillwatch.operators.sampling import SEED, hash_to_unit_interval

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREE_SCHEMA = (
    "tree int, feature array<int>, cut array<double>, path_length array<double>"
)


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


class Tree(NamedTuple):
    """A complete binary tree in heap order: the children of node n are 2n + 1 and 2n + 2.

    A node that cannot be split routes all rows left, so every row takes the same number of steps, and
    the leaf it reaches stores its actual path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray


def _grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    n_internal_nodes = 2**depth - 1
    feature = np.zeros(n_internal_nodes, np.int32)
    threshold = np.full(n_internal_nodes, np.inf)
    level = [(sample, 0)]
    for first_node in (2**level_depth - 1 for level_depth in range(depth)):
        children = []
        for node, (rows, n_splits) in enumerate(level, start=first_node):
            splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if splittable_features.size:
                feature[node] = rng.choice(splittable_features)
                threshold[node] = rng.uniform(
                    rows[:, feature[node]].min(), rows[:, feature[node]].max()
                )
                n_splits += 1
            goes_right = rows[:, feature[node]] > threshold[node]
            children += [(rows[~goes_right], n_splits), (rows[goes_right], n_splits)]
        level = children
    path_length = np.array(
        [n_splits + expected_path_length(len(rows)) for rows, n_splits in level]
    )
    return Tree(feature, threshold, path_length)


def _compile_trees(
    trees: Sequence[Tree], n_features: int
) -> tuple[list[np.ndarray], tuple]:
    """Return per-feature bin edges and the trees for ``predict_leaf_values``, with non-splitting nodes pruned.

    Each feature's bin indices end at 0, so they never collide with ``LEAF`` regardless of the bin count.
    """
    all_features = np.concatenate([tree.feature for tree in trees])
    all_thresholds = np.concatenate([tree.cut for tree in trees])
    bin_edges = [
        np.unique(all_thresholds[(all_features == i) & (all_thresholds < np.inf)])
        for i in range(n_features)
    ]
    bin_by_split = {
        (i, edge): bin_index
        for i, edges in enumerate(bin_edges)
        for bin_index, edge in enumerate(edges, -len(edges))
    }
    flat_trees = []
    for feature, threshold, path_length in trees:
        queue, nodes = [0], []
        for node in queue:
            if node < len(threshold) and threshold[node] < np.inf:
                nodes.append(
                    (
                        feature[node],
                        bin_by_split[feature[node], threshold[node]],
                        0.0,
                        len(queue),
                    )
                )
                queue += [2 * node + 1, 2 * node + 2]
                continue
            while node < len(threshold):
                node = 2 * node + 1
            nodes.append((0, LEAF, path_length[node - len(threshold)], len(nodes)))
        flat_trees.append(
            FlatTree(*map(np.array, zip(*nodes)), (queue[-1] + 1).bit_length() - 1)
        )
    return bin_edges, routes_of(flat_trees)


def _total_path_lengths(
    bin_edges: Sequence[np.ndarray], routes: tuple, matrix: np.ndarray
) -> np.ndarray:
    bins = [
        edges.searchsorted(values) - len(edges)
        for edges, values in zip(bin_edges, matrix.T, strict=True)
    ]
    return sum(
        predict_leaf_values(
            routes, np.array(bins, np.min_scalar_type(-1 - max(map(len, bin_edges))))
        )
    )


def _prepare_feature_columns(columns: Sequence[str]) -> list[Column]:
    return [finite_or_zero(F.col(name).cast("double")).alias(name) for name in columns]


def _sample_rows_per_tree(
    df: DataFrame, row_count: int, n_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement for each ``tree``.

    Two hash filters reduce the input to a shared pool, then to per-tree candidates. Both oversample
    severalfold, leaving only a small set of rows per tree to rank for the final exact-size sample.
    """
    n_candidates = 4 * sample_size + 100
    pool_size = min(row_count, n_candidates * n_trees)
    pool_df = df.where(
        hash_to_unit_interval(F.xxhash64(F.lit("pool"), F.lit(seed), "id"))
        < pool_size / row_count
    )
    sample_hash = F.xxhash64(F.lit(seed), "tree", "id")
    return (
        pool_df.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
        .where(hash_to_unit_interval(sample_hash) < n_candidates / pool_size)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("tree").orderBy(sample_hash)),
        )
        .where(F.col("place") <= sample_size)
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest fitted on ``columns``, with ``sample_size`` rows per tree."""

    columns: tuple[str, ...]
    sample_size: int
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> IsolationForest:
        """Fit on a non-empty DataFrame. Ids must be unique, and null features are treated as 0."""
        columns, depth, row_count = (
            list(columns),
            math.ceil(math.log2(sample_size)),
            df.count(),
        )

        def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(sample["tree"].iloc[0])
            tree = _grow_tree(
                sample[columns].to_numpy(),
                depth,
                np.random.default_rng([seed, tree_id]),
            )
            return pd.DataFrame([{"tree": tree_id, **tree._asdict()}])

        samples_df = _sample_rows_per_tree(
            df.select("id", *_prepare_feature_columns(columns)),
            row_count,
            n_trees,
            sample_size,
            seed,
        )
        tree_rows = sorted(
            samples_df.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
        )
        forest = tuple(
            Tree(*(np.array(row[name]) for name in Tree._fields)) for row in tree_rows
        )
        return cls(tuple(columns), min(sample_size, row_count), forest)

    def score(self) -> Column:
        """Return the anomaly score minus 0.5, ranging from -0.5 to 0.5. Higher is more anomalous."""
        n_trees = len(self.trees)
        expected_length = expected_path_length(max(self.sample_size, 2))
        bin_edges, routes = _compile_trees(self.trees, len(self.columns))

        @F.pandas_udf("double")
        def anomaly_score(batch: pd.DataFrame) -> pd.Series:
            mean_length = (
                _total_path_lengths(bin_edges, routes, batch.to_numpy()) / n_trees
            )
            return pd.Series(2 ** (-mean_length / expected_length) - 0.5)

        return anomaly_score(F.struct(*_prepare_feature_columns(self.columns)))


def with_anomaly_score(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit an isolation forest on ``df``, which should be materialized, and add an ``anomaly_score`` column."""
    score = F.lit(0.0) if df.isEmpty() else IsolationForest.fit(df, columns).score()
    return df.withColumn("anomaly_score", score)
