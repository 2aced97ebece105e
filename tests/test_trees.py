"""Tests for vectorized tree scoring against MLlib's row-by-row results."""

from __future__ import annotations

import time
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import vector_to_array

from tests.support import collect_sorted_rows
from tillwatch.models import fraud_model, inspection
from tillwatch.models.fraud_model import FraudModel, training_partitions
from tillwatch.models.learners import PROBABILITY, BoostedLearner
from tillwatch.models.trees import (
    LEAF,
    FlatTree,
    bin_rows,
    predict_leaf_values,
    routes_of,
)
from tillwatch.operators.features import FeatureSet
from tillwatch.parallel import run_per_key
from tillwatch.sources.storage import materialize

FEATURES = FeatureSet(("amount", "tiny", "constant"), ())


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data where fraud depends on amount and a feature whose split thresholds use scientific notation."""
    rng, num_rows = np.random.default_rng(3), 800
    amount = rng.random(num_rows)
    tiny = rng.normal(size=num_rows) * 1e-9
    is_fraud = (rng.random(num_rows) < amount * (tiny < 0)).astype("int32")
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "amount": amount,
            "tiny": tiny,
            "constant": 1.0,
            "is_fraud": is_fraud,
        }
    )
    return materialize(spark.createDataFrame(pdf), "planted")


@pytest.fixture(scope="module")
def model(rows) -> FraudModel:
    return FraudModel.fit(rows, FEATURES, {"score": BoostedLearner(5, 0.1, trees=4)})


def test_boosted_scores_match_mllib_without_row_by_row_transform(
    rows, model, monkeypatch
):
    mllib_df = model.classifiers["score"].transform(model.vectorizer.transform(rows))
    expected = dict(
        collect_sorted_rows(mllib_df.select("id", vector_to_array(PROBABILITY)[1]))
    )
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("scored row by row")
    )
    scored_df = model.score(rows)
    assert scored_df.columns == [*rows.columns, "score"]
    assert dict(collect_sorted_rows(scored_df, "id", "score")) == pytest.approx(
        expected, rel=0, abs=1e-14
    )
    assert collect_sorted_rows(model.score(rows.where("id < 0")), "score") == []


def test_staged_scores_are_accumulated_in_one_pass(rows, model, capsys):
    staged_df = inspection.staged_scores(model, "score", rows, ["id"], every=2)
    staged_df.explain()
    assert "slice(" not in capsys.readouterr().out
    gbt_model = model.classifiers["score"].stages[0]
    mllib_df = gbt_model.transform(model.vectorizer.transform(rows))
    expected = dict(
        collect_sorted_rows(
            mllib_df.select("id", vector_to_array(gbt_model.getRawPredictionCol())[1])
        )
    )
    assert dict(
        collect_sorted_rows(staged_df.where("trees = 4"), "id", "score")
    ) == pytest.approx(expected, rel=0, abs=1e-14)
    assert collect_sorted_rows(staged_df.groupBy("trees").count()) == [
        (2, 800),
        (4, 800),
    ]
    assert inspection.staged_scores(model, "score", rows, ["id"], every=5).isEmpty()


def test_logistic_stage_fits_on_materialized_margins(rows, monkeypatch):
    original_fit = LogisticRegression._fit
    input_files = []
    monkeypatch.setattr(
        LogisticRegression,
        "_fit",
        lambda self, df: input_files.extend(df.inputFiles()) or original_fit(self, df),
    )
    FraudModel.fit(rows, FEATURES, {"score": BoostedLearner(2, 0.1, trees=2)})
    assert input_files and all("margins" in path for path in input_files)


def test_large_search_uses_fewer_training_partitions():
    row_counts = (5_000, 300_000, 3_000_000, 500_000_000)
    assert [
        training_partitions(row_count, learner_count=3) for row_count in row_counts
    ] == [1, 6, 18, 500]
    assert [
        training_partitions(row_count, learner_count=14) for row_count in row_counts
    ] == [1, 6, 6, 500]


@pytest.mark.parametrize(("room", "at_once"), [(2000, 2), (100, 1)])
def test_parallel_searches_limit_concurrent_trials_to_cache_capacity(
    spark, rows, monkeypatch, room, at_once
):
    monkeypatch.setattr(
        fraud_model,
        "_CACHED_ROWS_PER_CORE",
        room // spark.sparkContext.defaultParallelism,
    )
    active_fits, concurrency_counts = [], []

    def fake_fit(vectors_df) -> str:
        active_fits.append(vectors_df)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.3)
        active_fits.pop()
        return "fitted"

    trials = dict.fromkeys(
        "abc", Mock(depth=1, weighting=1, estimator=lambda: Mock(fit=fake_fit))
    )
    run_per_key(
        spark, ["first", "second"], lambda _: FraudModel.fit(rows, FEATURES, trials)
    )
    assert (len(concurrency_counts), max(concurrency_counts)) == (6, at_once)


def test_bin_rows_matches_searchsorted_without_calling_it(monkeypatch):
    bin_edges = [np.array([]), np.array([0.0]), np.arange(-15.0, 16), np.arange(254.0)]
    values = np.array([*np.arange(-20, 260, 0.5), -0.0, np.inf, -np.inf, np.nan])
    expected = [
        np.searchsorted(feature_edges, values).tolist() for feature_edges in bin_edges
    ]
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("searched value by value")
    )
    assert (
        bin_rows(np.stack([values] * len(bin_edges), axis=1), bin_edges).T.tolist()
        == expected
    )


def test_splits_across_trees_use_one_comparison_per_feature(monkeypatch):
    binned_columns = np.random.default_rng(6).integers(
        32, size=(3, 1003), dtype=np.uint8
    )
    splits = [(feature, last_bin) for last_bin in range(31) for feature in range(3)]
    stumps = [
        FlatTree.of(*np.array([[feature, 0, 0], [last_bin, LEAF, LEAF], [0, 0, 1]]))
        for feature, last_bin in splits
    ]
    monkeypatch.setattr(np, "packbits", packbits_spy := Mock(wraps=np.packbits))
    leaf_values = list(predict_leaf_values(routes_of(stumps), binned_columns))
    assert np.array_equal(
        leaf_values,
        [binned_columns[feature] > last_bin for feature, last_bin in splits],
    )
    assert packbits_spy.call_count == len(binned_columns)
