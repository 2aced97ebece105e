"""Tests for model deployment: tree count truncation and holdout performance."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import to_pandas
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BoostedLearner, TruncatedBoostedLearner
from tillwatch.operators.features import DEPLOYED
from tillwatch.operators.tiers import DEPLOYED_CASCADE, TIER1, TIER2
from tillwatch.operators.velocity import VELOCITY_COLUMNS
from tillwatch.parallel import run_in_parallel
from tillwatch.plans import training
from tillwatch.plans.training_sets import build_deployed_set, holdout
from tillwatch.sources.dataset import Dataset


def expected_cascade_decisions(scored_pdf: pd.DataFrame) -> np.ndarray:
    return np.select(
        [
            scored_pdf[TIER1] >= scored_pdf["th1"],
            scored_pdf[TIER2] >= scored_pdf["th2"],
        ],
        ["block", "challenge"],
        "pass",
    )


def test_reloaded_truncated_model_matches_model_trained_with_same_tree_count(
    spark, tiny_dir, tmp_path
):
    train_df = build_deployed_set(Dataset(spark, tiny_dir))
    model = FraudModel.fit(
        train_df,
        DEPLOYED,
        {"score": BoostedLearner(3, 0.1, 2), "longer": BoostedLearner(3, 0.1, 5)},
    )
    truncated_learner = TruncatedBoostedLearner(
        model.classifiers["longer"].stages[0], 2
    )
    FraudModel.fit(train_df, DEPLOYED, {"shortened": truncated_learner}).save(
        spark, str(tmp_path)
    )
    scores = to_pandas(
        FraudModel.load(spark, str(tmp_path)).score(model.score(train_df))
    )
    assert np.allclose(scores["shortened"], scores["score"])
    assert not np.allclose(scores["shortened"], scores["longer"])


def test_default_models_meet_quality_thresholds_with_at_least_500_holdout_frauds(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    tiers_pdf, history_pdf = run_in_parallel(
        spark,
        lambda: to_pandas(training.train_two_tier_models(spark, data_dir)),
        lambda: to_pandas(training.batch_score_history(spark, data_dir)),
    )
    assert tiers_pdf.query("split == 'holdout'")["is_fraud"].sum() >= 500
    for scored_pdf, score_col in (
        (tiers_pdf, TIER1),
        (tiers_pdf, TIER2),
        (history_pdf, "score"),
    ):
        assert (
            brute_force.roc_auc(scored_pdf.query("split == 'holdout'"), score_col)
            > 0.85
        )
    mean_scores = history_pdf.groupby("split")["score"].mean()
    assert abs(mean_scores["holdout"] - mean_scores["unlabelled"]) < 0.01
    assert history_pdf["flagged"].equals(history_pdf["score"] >= DEPLOYED_CASCADE.th2)
