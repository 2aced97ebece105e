"""Tests for random forests trained in Spark tasks, using small data with the MLlib row limit lowered."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests import brute_force
from tests.support import collect_sorted_rows, to_pandas
from tillwatch.models import fraud_model, inspection, large_forest
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import ForestLearner
from tillwatch.models.splitting import (
    BINS,
    Splitter,
    draw_bootstrap_sample,
    create_leaves,
)
from tillwatch.models.trees import LEAF, FlatTree
from tillwatch.operators.features import FeatureSet
from tillwatch.sources.storage import materialize

FEATURES = FeatureSet(("amount", "hour", "noise", "constant"), ())


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data where fraud is more likely for large amounts and at night."""
    rng, size = np.random.default_rng(5), 4000
    pdf = pd.DataFrame(
        {
            "id": range(size),
            "amount": rng.random(size),
            "hour": rng.integers(24, size=size),
        }
    )
    fraud_prob = np.where((pdf["amount"] > 0.9) | (pdf["hour"] < 3), 0.7, 0.02)
    pdf = pdf.assign(
        noise=rng.random(size),
        constant=1.0,
        is_fraud=(rng.random(size) < fraud_prob).astype("int32"),
    )
    return materialize(spark.createDataFrame(pdf), "planted")


def force_large_forest(monkeypatch) -> None:
    monkeypatch.setattr(fraud_model, "MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(
        RandomForestClassifier,
        "_create_model",
        lambda *_: pytest.fail("grown on the driver"),
    )


def test_subtree_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    splitter = Splitter(5, 2, depth=6, min_leaf_rows=3, weights=(1.0, 5.0))
    bins = rng.integers(BINS, size=(900, 5), dtype=np.uint8)
    bag = draw_bootstrap_sample(
        7,
        np.arange(900, dtype=np.uint64),
        bins,
        (rng.random(900) < bins[:, 0] / 60).astype(np.uint8),
    )
    assert bag.draws.sum() == pytest.approx(900, rel=0.1) and len(
        bag.draws
    ) == pytest.approx(569, rel=0.1)

    def weighted_gini(mask: np.ndarray) -> float:
        weights = np.bincount(bag.labels[mask], bag.draws[mask], 2) * splitter.weights
        return weights.sum() * (1 - ((weights / weights.sum()) ** 2).sum())

    node_masks = {1: np.ones(len(bag.draws), bool)}
    for node_id, feature, last_bin, counts in splitter.subtree(7, 1, bag).tolist():
        mask, candidate_features = (
            node_masks.pop(node_id),
            splitter.candidates(7, np.array([node_id]))[0],
        )
        assert (
            list(counts) == np.bincount(bag.labels[mask], bag.draws[mask], 2).tolist()
        )
        left_masks = {
            (candidate, threshold): mask & (bag.bins[:, candidate] <= threshold)
            for candidate in candidate_features
            for threshold in range(BINS)
        }
        gains = {
            split: weighted_gini(mask)
            - weighted_gini(left_mask)
            - weighted_gini(mask & ~left_mask)
            for split, left_mask in left_masks.items()
            if node_id < 2**6
            and min(bag.draws[left_mask].sum(), bag.draws[mask & ~left_mask].sum()) >= 3
        }
        assert (last_bin == LEAF) == (max(gains.values(), default=0) < 1e-9)
        if last_bin != LEAF:
            assert gains[feature, last_bin] == pytest.approx(max(gains.values()))
            node_masks |= {
                2 * node_id: left_masks[feature, last_bin],
                2 * node_id + 1: mask & ~left_masks[feature, last_bin],
            }
    assert not node_masks


def test_bootstrap_rows_are_routed_to_nodes_without_tree_traversal(monkeypatch):
    rng = np.random.default_rng(1)
    nodes = create_leaves(np.array([1, 2, 3, 6, 7]), np.zeros(2))
    nodes["feature"][[0, 2]], nodes["last_bin"][[0, 2]] = (1, 2), (9, 20)
    bins = rng.integers(BINS, size=(500, 3), dtype=np.uint8)
    block = np.arange(500, dtype=np.uint64), bins, bins[:, 0] % 2
    monkeypatch.setattr(
        FlatTree, "leaves", lambda *_: pytest.fail("walked level by level")
    )
    routed = list(
        large_forest._route_rows_to_nodes(
            dict.fromkeys((4, 5), (nodes, np.array([1, 4]))), block
        )
    )
    assert [(tree_id, node_ids.tolist()) for tree_id, node_ids, *_ in routed] == [
        (4, [2, 7]),
        (5, [2, 7]),
    ]
    for tree_id, _, bag, node_indices in routed:
        full_bag = draw_bootstrap_sample(tree_id, *block)
        expected = full_bag.at(
            np.flatnonzero((full_bag.bins[:, 1] <= 9) | (full_bag.bins[:, 2] > 20))
        )
        assert all(map(np.array_equal, bag, expected)) and np.array_equal(
            node_indices, expected.bins[:, 1] > 9
        )


def test_large_forest_agrees_with_mllib_and_can_be_reloaded(
    spark, rows, tmp_path, monkeypatch
):
    train_df = rows.where("id < 3000")
    holdout_df = rows.where("id >= 3000")
    learner = ForestLearner(7, 40, "balanced")
    mllib_model = FraudModel.fit(train_df, FEATURES, {"usual": learner})
    force_large_forest(monkeypatch)
    large_model = FraudModel.fit(train_df, FEATURES, {"score": learner})
    scored_pdf = to_pandas(large_model.score(mllib_model.score(holdout_df)))
    assert brute_force.roc_auc(scored_pdf) == pytest.approx(
        brute_force.roc_auc(scored_pdf, "usual"), abs=0.015
    )
    assert (scored_pdf["score"] - scored_pdf["usual"]).abs().mean() < 0.04

    large_model.save(spark, str(tmp_path))
    loaded_model = FraudModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        loaded_model.score(holdout_df), "id", "score"
    ) == collect_sorted_rows(large_model.score(holdout_df), "id", "score")
    expected = dict(inspection.feature_shares(mllib_model, "usual"))
    assert dict(inspection.feature_shares(loaded_model, "score")) == pytest.approx(
        expected, abs=0.05
    )


def test_large_forest_is_independent_of_batching_and_partitioning(rows, monkeypatch):
    force_large_forest(monkeypatch)
    monkeypatch.setattr(large_forest, "DRAWS_AT_ONCE", 0)
    scores = []
    for subtree_rows, trees_per_batch, rows_per_task in (
        (1000, 3, 10_000),
        (60, 2, 500),
    ):
        monkeypatch.setattr(large_forest, "MAX_SUBTREE_ROWS", subtree_rows)
        monkeypatch.setattr(large_forest, "TREES_AT_ONCE", trees_per_batch)
        monkeypatch.setattr(fraud_model, "_MIN_ROWS_PER_TASK", rows_per_task)
        scores.append(
            collect_sorted_rows(
                FraudModel.fit(rows, FEATURES, {"score": ForestLearner(6, 3)}).score(
                    rows
                ),
                "id",
                "score",
            )
        )
    assert scores[0] == scores[1]


def test_forests_differing_only_in_size_are_trained_once(rows, monkeypatch):
    force_large_forest(monkeypatch)
    fit_spy = Mock(wraps=large_forest._grown)
    standalone_model = FraudModel.fit(rows, FEATURES, {"wide": ForestLearner(2, 3)})
    monkeypatch.setattr(large_forest, "_grown", fit_spy)
    learners = {
        "wide": ForestLearner(2, 3),
        "deep": ForestLearner(4, 2),
        "weighted": ForestLearner(1, 1, 5),
    }
    joint_model = FraudModel.fit(rows, FEATURES, learners)
    assert sorted(
        (call.args[1].depth, len(call.args[2])) for call in fit_spy.call_args_list
    ) == [(1, 1), (4, 3)]
    assert collect_sorted_rows(
        joint_model.score(rows), "id", "wide"
    ) == collect_sorted_rows(standalone_model.score(rows), "id", "wide")
    assert inspection.feature_shares(joint_model, "wide") == inspection.feature_shares(
        standalone_model, "wide"
    )
    assert len(joint_model.classifiers["deep"].ensemble.trees) == 2


def test_high_max_leaf_count_selects_large_forest_even_on_small_data(rows, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "_create_model",
        lambda *_: pytest.fail("grown on the driver"),
    )
    trees = (
        FraudModel.fit(rows, FEATURES, {"score": ForestLearner(12, 130)})
        .classifiers["score"]
        .ensemble.trees
    )
    assert (len(trees), max(tree.depth for tree in trees)) == (130, 12)


def test_histograms_of_large_input_are_exact_with_bounded_memory():
    rng = np.random.default_rng(4)
    size = 1_000_003
    splitter = Splitter(5, 2, 6, 1, (1.0, 1.0))
    bins = rng.integers(BINS, size=(size, 5), dtype=np.uint8)
    node_ids = np.array([4, 5, 7])
    bag = draw_bootstrap_sample(
        3, np.arange(size, dtype=np.uint64), bins, bins[:, 0] % 2
    )
    node_indices = rng.integers(3, size=len(bag.draws))
    expected = np.zeros((3, 2, BINS, 2), int)
    for candidate, feature in enumerate(splitter.candidates(3, node_ids).T):
        feature_bins = bag.bins[np.arange(len(node_indices)), feature[node_indices]]
        np.add.at(
            expected, (node_indices, candidate, feature_bins, bag.labels), bag.draws
        )
    tracemalloc.start()
    try:
        histograms = splitter.histograms(3, node_ids, bag, node_indices)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(histograms, expected)
    assert peak_bytes < node_indices.nbytes / 2
