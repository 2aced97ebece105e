"""Tests for boosted trees trained on binned blocks, using small data with the MLlib row limit lowered."""

from __future__ import annotations

import multiprocessing
import pickle
import resource
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassifier

from tests.support import collect_sorted_rows
from tillwatch.models import fraud_model, growth, inspection, large_boosting, residuals
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BoostedLearner
from tillwatch.models.trees import LEAF, FlatTree, predict_leaf_values, routes_of
from tillwatch.operators.features import FeatureSet
from tillwatch.sources.storage import materialize

FEATURES = FeatureSet(("amount", "hour", "noise", "constant"), ())


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data where fraud is more likely for larger amounts and at night. Each distinct value gets its own bin."""
    rng, size = np.random.default_rng(8), 3000
    pdf = pd.DataFrame(
        {name: rng.integers(24, size=size) for name in ("amount", "hour", "noise")}
    )
    is_fraud = rng.random(size) < 0.1 + pdf["amount"] / 60 + 0.3 * (pdf["hour"] < 5)
    pdf = pdf.assign(id=range(size), constant=1.0, is_fraud=is_fraud.astype("int32"))
    return materialize(spark.createDataFrame(pdf), "planted")


def force_large_boosting(monkeypatch) -> None:
    monkeypatch.setattr(fraud_model, "MAX_MLLIB_BOOSTED_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "_create_model", lambda *_: pytest.fail("grown row by row")
    )


def test_reloaded_model_matches_mllib_without_subsampling(
    spark, rows, tmp_path, monkeypatch
):
    learners = {"score": BoostedLearner(4, 0.1, 4, "ratio", feature_share=1)}
    mllib_model = FraudModel.fit(rows, FEATURES, learners)
    force_large_boosting(monkeypatch)
    FraudModel.fit(rows, FEATURES, learners).save(spark, str(tmp_path))
    loaded_model = FraudModel.load(spark, str(tmp_path))

    def collect_outputs(model: FraudModel) -> dict:
        staged = collect_sorted_rows(
            inspection.staged_scores(model, "score", rows, ["id"], every=2)
        )
        margins = {(row_id, num_trees): margin for row_id, num_trees, margin in staged}
        return (
            dict(
                [
                    *collect_sorted_rows(model.score(rows), "id", "score"),
                    *inspection.feature_shares(model, "score"),
                ]
            )
            | margins
        )

    assert collect_outputs(loaded_model) == pytest.approx(
        collect_outputs(mllib_model), rel=0, abs=1e-7
    )


def test_model_is_independent_of_other_learners_and_partitioning(rows, monkeypatch):
    force_large_boosting(monkeypatch)
    learner = BoostedLearner(3, 0.1, 3, weighting="balanced")
    standalone_model = FraudModel.fit(rows, FEATURES, {"score": learner})
    limits = {
        "_MIN_ROWS_PER_TASK": 2000,
        "PASSES_PER_UPDATE": 2,
        "UPDATES_PER_CHECKPOINT": 2,
        "MAX_COLLECTED_NODES": 6,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(large_boosting, name, limit)
    monkeypatch.setattr(fraud_model, "_MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        large_boosting, "_deepen", deepen_spy := Mock(wraps=large_boosting._deepen)
    )
    joint_model = FraudModel.fit(
        rows, FEATURES, {"other": BoostedLearner(2, 0.5, 2), "score": learner}
    )
    assert deepen_spy.call_count == learner.depth * learner.trees
    expected, actual = (
        collect_sorted_rows(inspection.staged_scores(model, "score", rows, ["id"], 1))
        for model in (standalone_model, joint_model)
    )
    assert expected == actual


def test_learner_failure_does_not_affect_other_learners(rows, monkeypatch):
    force_large_boosting(monkeypatch)
    original_advance = large_boosting._BoostingState.advance
    failures = {}

    def advance_unless_deep(booster, sums) -> None:
        if booster.growing.places().depth:
            raise PySparkException("made to fail")
        original_advance(booster, sums)

    monkeypatch.setattr(large_boosting._BoostingState, "advance", advance_unless_deep)
    learners = {
        "deep": BoostedLearner(2, 0.1, 1),
        "stumps": BoostedLearner(1, 0.1, 3),
        "too_fast": BoostedLearner(1, 7, 1),
    }
    assert list(
        FraudModel.fit(rows, FEATURES, learners, failures.__setitem__).classifiers
    ) == ["stumps"]
    assert "made to fail" in str(failures["deep"]) and "stepSize" in str(
        failures["too_fast"]
    )


def test_early_stopping_warm_starts_from_existing_trees(rows, monkeypatch):
    force_large_boosting(monkeypatch)
    expected_model = FraudModel.fit(rows, FEATURES, {"score": BoostedLearner(2, 1, 3)})
    curves = [[(2, 0.6, 0.1)], [(2, 0.6, 0.1), (3, 0.8, 0.1), (4, 0.7, 0.1)]]
    monkeypatch.setattr(growth, "_curve", Mock(side_effect=curves))
    monkeypatch.setattr(growth, "_FIRST_ATTEMPT_TREES", 2)
    monkeypatch.setattr(growth, "_FIRST_ATTEMPT_RATE_SUM", 0)
    monkeypatch.setattr(
        large_boosting, "_deepen", deepen_spy := Mock(wraps=large_boosting._deepen)
    )
    model, _ = growth.fit_with_early_stopping(
        rows, rows, FEATURES, BoostedLearner(2, 1, 4)
    )
    assert deepen_spy.call_count == 2 * 4
    scores, expected_scores = (
        dict(collect_sorted_rows(fitted.score(rows), "id", "score"))
        for fitted in (model, expected_model)
    )
    assert scores == pytest.approx(expected_scores, rel=0, abs=1e-12)


@pytest.mark.parametrize("size", [1, 8, 1003])
def test_mask_based_prediction_matches_tree_traversal(size):
    rng, trees = np.random.default_rng(size), []
    for depth in (0, 1, 5, 8, 9, 13):
        levels = [np.ones(1, bool)]
        for _ in range(depth):
            levels.append(
                rng.permutation([True, *(rng.random(2 * levels[-1].sum() - 1) < 0.8)])
            )
        is_internal = np.concatenate([*levels[:-1], np.zeros_like(levels[-1])])
        last_bin = np.where(is_internal, rng.integers(31, size=len(is_internal)), LEAF)
        trees.append(
            FlatTree.of(
                rng.integers(5, size=len(is_internal)),
                last_bin,
                rng.random(len(is_internal)),
            )
        )
    bins = rng.integers(32, size=(size, 5), dtype=np.uint8)
    for tree, values in zip(
        trees, predict_leaf_values(routes_of(trees), bins.T.copy()), strict=True
    ):
        assert values.tolist() == tree.value[tree.leaves(bins)].tolist()


@pytest.mark.parametrize(
    ("features", "depth", "sweeps"), [(1, 0, 1), (4, 0, 2), (5, 3, 3), (5, 7, 5)]
)
def test_histograms_aggregate_two_features_per_scan_unless_node_count_is_high(
    monkeypatch, features, depth, sweeps
):
    rng = np.random.default_rng(depth)
    size = 500
    num_leaves = 2**depth
    bins = rng.integers(32, size=(size, features), dtype=np.uint8)
    margins = rng.normal(size=size)
    labels = (np.arange(size) >= 400).astype(np.uint8)
    num_nodes = max(num_leaves // 2, 1)
    last_bin = np.append(
        rng.integers(31, size=num_leaves - 1), np.full(num_leaves, LEAF)
    )
    node_indices = np.full(len(last_bin), -1)
    node_indices[-num_leaves::2] = np.arange(num_nodes)
    tree = FlatTree.of(
        rng.integers(features, size=len(last_bin)), last_bin, node_indices
    )
    expected = np.zeros((3, num_nodes, features, 32))
    for row, label, margin, node_index in zip(
        bins, labels, margins, node_indices[tree.leaves(bins)]
    ):
        if node_index >= 0:
            residual = (
                12 / (1 + np.exp(2 * margin))
                if label
                else -4 / (1 + np.exp(-2 * margin))
            )
            expected[label, node_index, range(features), row] += 1
            expected[2, node_index, range(features), row] += residual

    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    histogram_requests = {0: (num_nodes, depth == 0, False, (1.0, 3.0))}
    ((_, sums),) = residuals.summed(
        routes_of([tree]), histogram_requests, [(bins.T.copy(), labels, {0: margins})]
    )
    assert add_spy.at.call_count == sweeps
    assert np.abs(sums - expected).max() < 1e-6


def test_rows_are_routed_through_each_completed_tree_only_once(rows, monkeypatch):
    force_large_boosting(monkeypatch)
    monkeypatch.setattr(
        large_boosting, "routes_of", routes_spy := Mock(wraps=routes_of)
    )
    model = FraudModel.fit(
        rows,
        FEATURES,
        {"shallow": BoostedLearner(2, 0.1, 3), "deep": BoostedLearner(3, 0.1, 2)},
    )
    routed_tree_ids = [
        id(tree) for call in routes_spy.call_args_list for tree in call.args[0]
    ]
    assert [
        routed_tree_ids.count(id(tree))
        for classifier in model.classifiers.values()
        for tree in classifier.ensemble.trees
    ] == [1] * 5


def test_large_boosting_is_deterministic_without_sorting_input(rows, monkeypatch):
    force_large_boosting(monkeypatch)
    monkeypatch.setattr(
        fraud_model, "_training_vectors", lambda *_: pytest.fail("sorted and copied")
    )
    features = FeatureSet(("amount",), ("hour",))
    categorical_df = rows.withColumn("hour", rows["hour"].cast("string"))
    input_dfs = categorical_df, materialize(
        categorical_df.repartition(3, "noise").sortWithinPartitions("amount"),
        "reordered",
    )
    first, second = (
        FraudModel.fit(df, features, {"score": BoostedLearner(3, 0.1, 2)})
        for df in input_dfs
    )
    margins = [
        collect_sorted_rows(
            inspection.staged_scores(model, "score", categorical_df, ["id"], 1)
        )
        for model in (first, second)
    ]
    assert margins[0] == margins[1]


def test_histograms_serialize_sparsely_and_merge_exactly():
    rng, partial_sums = np.random.default_rng(3), []
    for max_count in (0, 200, 70_000):
        counts = rng.integers(max_count + 1, size=(2, 64, 5, 32)) * (
            rng.random((2, 64, 5, 32)) < 0.3
        )
        partial_sums.append(
            (
                7,
                np.stack(
                    [
                        *counts,
                        counts.any(axis=0)
                        * rng.integers(-(2**30), 2**30, (64, 5, 32))
                        / 2**24,
                    ]
                ),
            )
        )
    payload = pickle.dumps(list(residuals.for_sending(partial_sums)))
    assert len(payload) < len(pickle.dumps(partial_sums)) / 3
    ((model_id, total),) = residuals.added_up(pickle.loads(payload))
    assert model_id == 7 and np.array_equal(
        total, sum(sums for _, sums in partial_sums)
    )


def pages_fetched_for_two_blocks() -> list[int]:
    list(residuals.summed(routes_of([]), {}, []))
    page_faults = []
    for _ in range(2):
        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        margins = [np.ones(60_000) for _ in range(60)]
        margins.clear()
        page_faults.append(
            resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before
        )
    return page_faults


def test_new_worker_reuses_memory_across_blocks():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        first_block_faults, second_block_faults = pool.apply(
            pages_fetched_for_two_blocks
        )
    assert second_block_faults < first_block_faults / 10


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_speculative_root_split_saves_passes_without_changing_trees(depth):
    rng = np.random.default_rng(2)
    size = 4000
    learner = BoostedLearner(depth, 0.03, 60)
    labels = (np.arange(size) >= 3000).astype(np.uint8)
    columns = (
        rng.integers(24, size=(6, size)) + labels * np.arange(6)[:, None]
    ).astype(np.uint8)

    def train_trees(speculate: bool) -> tuple[list, int]:
        booster = large_boosting._BoostingState(learner, 6, (1.0, 3.0))
        passes = 0
        block = columns, labels, {0: np.zeros(size)}
        while not booster.is_done():
            booster._hits_less_misses *= speculate
            tree, histogram_request = booster.request()
            ((_, sums),) = residuals.summed(
                routes_of([tree]), {0: histogram_request}, [block]
            )
            booster.advance(sums)
            block = residuals.with_trees_added(
                routes_of(booster.lacking), {0: len(booster.lacking)}, block
            )
            booster.lacking, passes = [], passes + 1
        return [
            [nodes.tolist() for nodes in tree[:3]] for tree in booster.trees
        ], passes

    (trees, passes), (baseline_trees, baseline_passes) = train_trees(True), train_trees(
        False
    )
    assert trees == baseline_trees
    assert (
        passes == baseline_passes
        if depth == 1
        else baseline_passes - passes > learner.trees / 2
    )
