"""Tests for training, search and experiment plans: holdout performance and brute-force threshold checks."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, to_pandas
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.features import DEPLOYED, VELOCITY
from tillwatch.operators.metrics import STANDARD_THRESHOLDS
from tillwatch.operators.tiers import DEPLOYED_CASCADE, TIER1, TIER2
from tillwatch.plans import (
    experiments,
    features_sql,
    history_sql,
    training,
    training_sets,
)
from tillwatch.plans.features import features_v5_anomaly
from tillwatch.plans.training_sets import build_anomaly_set, build_fraud_rate_set
from tillwatch.sources.dataset import Dataset

# A few trees are enough to learn the signal in the sample, whose holdout set has about 70 fraud cases.
TREES = 4
GOOD_AUC = 0.8
BASELINE_AUC = 0.65


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    return run_sql(features_sql.DEPLOYED_FEATURES, sample_dir).to_pandas()


def validate_and_get_holdout(
    scored_pdf: pd.DataFrame, labelled_pdf: pd.DataFrame, *score_cols: str
) -> pd.DataFrame:
    """Assert that all labelled transactions score in [0, 1] and holdout AUC exceeds GOOD_AUC; return the holdout."""
    assert sorted(scored_pdf["id"]) == sorted(labelled_pdf["id"])
    holdout_pdf = scored_pdf[scored_pdf["split"] == "holdout"]
    for score_col in score_cols:
        assert scored_pdf[score_col].between(0, 1).all()
        assert brute_force.roc_auc(holdout_pdf, score_col) > GOOD_AUC
    return holdout_pdf


def assert_flagged_at(
    scored_pdf: pd.DataFrame, operating_point: pd.Series | None
) -> None:
    threshold = np.nan if operating_point is None else operating_point["threshold"]
    np.testing.assert_array_equal(scored_pdf["threshold"].astype(float), threshold)
    assert scored_pdf["flagged"].equals(scored_pdf["score"] >= threshold)


def test_fraud_rates_are_fitted_on_training_split_only(spark, sample_dir, labelled):
    features_pdf = to_pandas(
        build_fraud_rate_set(Dataset(spark, sample_dir), VELOCITY)
    ).merge(labelled[["id", "merchant_state"]])
    train_pdf = features_pdf[features_pdf["split"] == "train"]
    expected = features_pdf["merchant_state"].map(
        train_pdf.groupby("merchant_state")["is_fraud"].mean()
    )
    np.testing.assert_allclose(
        features_pdf["state_risk"], expected.fillna(train_pdf["is_fraud"].mean())
    )


def test_two_tier_training(spark, sample_dir, labelled, tmp_path):
    scored_pdf = to_pandas(
        training.train_two_tier_models(spark, sample_dir, str(tmp_path), TREES, TREES)
    )
    holdout_pdf = validate_and_get_holdout(scored_pdf, labelled, TIER1, TIER2)
    tier1_point = brute_force.find_best_operating_point(
        brute_force.compute_threshold_curve(holdout_pdf, TIER1),
        "recall",
        "precision >= 0.99",
    )
    th1 = DEPLOYED_CASCADE.th1 if tier1_point is None else tier1_point["threshold"]
    th2 = brute_force.find_best_operating_point(
        brute_force.compute_threshold_curve(holdout_pdf, TIER2),
        "precision",
        "recall >= 0.9",
    )["threshold"]
    assert FraudModel.load(spark, str(tmp_path)).thresholds == {TIER1: th1, TIER2: th2}
    assert (scored_pdf[["th1", "th2"]] == [th1, th2]).all(axis=None)
    expected_decisions = np.select(
        [scored_pdf[TIER1] >= th1, scored_pdf[TIER2] >= th2],
        ["block", "challenge"],
        "pass",
    )
    assert (scored_pdf["decision"] == expected_decisions).all()
    report = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/operating_report"), "tier", "txn_cnt"
        )
    )
    assert report == {
        tier: (holdout_pdf["decision"] == tier).sum()
        for tier in ("block", "challenge", "pass")
    }


def test_batch_scoring_covers_unlabelled_rows(spark, sample_dir, labelled):
    scored_pdf = to_pandas(training.batch_score_history(spark, sample_dir, trees=TREES))
    validate_and_get_holdout(
        scored_pdf,
        run_sql(history_sql.CLEAN_TRANSACTIONS, sample_dir).to_pandas(),
        "score",
    )
    assert (scored_pdf["split"] == "unlabelled").equals(scored_pdf["is_fraud"].isna())
    assert scored_pdf["is_fraud"].count() == len(labelled)
    assert scored_pdf["flagged"].equals(scored_pdf["score"] >= DEPLOYED_CASCADE.th2)


def test_model_save_and_reload_preserves_scores_on_edge_case_data(spark, awkward_dir):
    scored_pdf = to_pandas(
        training.model_save_and_reload(spark, awkward_dir, trees=TREES)
    )
    assert (
        len(scored_pdf) == run_sql(features_sql.DEPLOYED_FEATURES, awkward_dir).num_rows
    )
    assert scored_pdf["score_before"].equals(scored_pdf["score_after"])
    assert scored_pdf["score_unseen"].between(0, 1).all()


def test_class_weighting_trades_precision_for_recall(spark, sample_dir, tmp_path):
    scored_pdf = to_pandas(
        training.train_boosted_weighted(spark, sample_dir, str(tmp_path), TREES)
    )
    report = to_pandas(spark.read.parquet(f"{tmp_path}/test_report")).set_index(
        "weighting"
    )
    assert report["threshold"].to_dict() == {"ratio": 0.5, "constant": 0.8, "none": 0.9}
    for weighting, test_pdf in scored_pdf[scored_pdf["split"] == "test"].groupby(
        "weighting"
    ):
        assert brute_force.roc_auc(test_pdf) > BASELINE_AUC
        assert (
            report.at[weighting, "tp"]
            == (test_pdf["flagged"] & test_pdf["is_fraud"]).sum()
        )
        assert report.at[weighting, "average_precision"] == pytest.approx(
            brute_force.average_precision(test_pdf)
        )
    assert report.at["ratio", "tp"] > report.at["none", "tp"]


def test_categorical_boosting(spark, sample_dir, labelled):
    scored_pdf = to_pandas(
        training.train_boosted_categorical(spark, sample_dir, trees=TREES)
    )
    holdout_pdf = validate_and_get_holdout(scored_pdf, labelled, "score")
    assert_flagged_at(
        scored_pdf,
        brute_force.find_best_operating_point(
            brute_force.compute_threshold_curve(holdout_pdf),
            "recall",
            "precision >= 0.99",
        ),
    )


def test_random_forest(spark, sample_dir, labelled):
    scored_pdf = to_pandas(training.train_random_forest(spark, sample_dir, trees=20))
    validate_and_get_holdout(scored_pdf, labelled, "score")
    assert scored_pdf["flagged"].equals(scored_pdf["score"] >= 0.9)


def test_logistic_baseline_log_odds_are_linear_in_features(spark, sample_dir, labelled):
    scored_pdf = to_pandas(training.train_logistic(spark, sample_dir))
    validate_and_get_holdout(scored_pdf, labelled, "score")
    scored_pdf = scored_pdf[scored_pdf["score"].between(1e-6, 1 - 1e-6)].merge(
        labelled, on="id"
    )
    design_matrix = (
        scored_pdf[list(DEPLOYED.numeric)].astype(float).fillna(0).assign(intercept=1.0)
    )
    log_odds = np.log(scored_pdf["score"] / (1 - scored_pdf["score"]))
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-6
    )


def test_two_model_soft_voting_ensemble(spark, sample_dir, labelled):
    scored_pdf = to_pandas(
        training.train_vote_boosted_forest(spark, sample_dir, TREES, 20)
    )
    holdout_pdf = validate_and_get_holdout(scored_pdf, labelled, "score")
    np.testing.assert_allclose(
        scored_pdf["score"], (scored_pdf["p_boosted"] + scored_pdf["p_forest"]) / 2
    )
    curve = brute_force.compute_threshold_curve(
        holdout_pdf, thresholds=STANDARD_THRESHOLDS
    )
    assert_flagged_at(
        scored_pdf,
        brute_force.find_best_operating_point(curve, "recall", "precision >= 0.99"),
    )


def test_three_model_soft_voting_ensemble(spark, sample_dir, labelled):
    scored_pdf = to_pandas(
        training.train_vote_three_models(spark, sample_dir, TREES, 20)
    )
    holdout_pdf = validate_and_get_holdout(scored_pdf, labelled, "score")
    np.testing.assert_allclose(
        scored_pdf["score"],
        (
            2 * scored_pdf["p_boosted"]
            + scored_pdf["p_forest"]
            + scored_pdf["p_logistic"]
        )
        / 4,
    )
    assert_flagged_at(
        scored_pdf,
        brute_force.find_best_operating_point(
            brute_force.compute_threshold_curve(holdout_pdf), "f1"
        ),
    )


def test_richer_feature_sets_improve_auc(spark, sample_dir):
    results_by_set = dict(
        list(
            to_pandas(
                experiments.compare_feature_sets(spark, sample_dir, TREES, 20)
            ).groupby("feature_set")
        )
    )
    for scored_pdf in results_by_set.values():
        np.testing.assert_allclose(
            scored_pdf["roc_auc"], brute_force.roc_auc(scored_pdf)
        )
        np.testing.assert_allclose(
            scored_pdf["average_precision"], brute_force.average_precision(scored_pdf)
        )
    assert (
        BASELINE_AUC
        < brute_force.roc_auc(results_by_set["v1"])
        < brute_force.roc_auc(results_by_set["v3"])
    )


def test_anomaly_experiment_compares_feature_sets_on_same_holdout(spark, sample_dir):
    results_by_set = dict(
        list(
            to_pandas(
                experiments.anomaly_feature_gain(spark, sample_dir, TREES)
            ).groupby("feature_set")
        )
    )
    assert sorted(results_by_set["v4"]["id"]) == sorted(results_by_set["v5"]["id"])
    for scored_pdf in results_by_set.values():
        curve = brute_force.compute_threshold_curve(scored_pdf)
        assert brute_force.roc_auc(scored_pdf) > GOOD_AUC
        np.testing.assert_allclose(scored_pdf["best_f1"], curve["f1"].max())
        np.testing.assert_allclose(
            scored_pdf["precision_at_90"],
            curve.query("recall >= 0.9")["precision"].max(),
        )


def test_validation_curve_flags_stage_with_best_auc(spark, sample_dir):
    stages_pdf = to_pandas(
        experiments.boosting_validation_curve(spark, sample_dir, trees=9, every=3)
    )
    stages_pdf = stages_pdf.sort_values("trees").set_index("trees")
    assert stages_pdf.index.tolist() == [3, 6, 9]
    assert stages_pdf["train_auc"].is_monotonic_increasing
    assert stages_pdf.index[stages_pdf["is_best"]].tolist() == [
        stages_pdf["validation_auc"].idxmax()
    ]
    assert stages_pdf["validation_auc"].max() > BASELINE_AUC


def test_top_features_are_ranked_by_importance(spark, sample_dir):
    ranks, feature_names, importances = zip(
        *collect_sorted_rows(experiments.feature_importance(spark, sample_dir, TREES)),
        strict=True,
    )
    assert ranks == (1, 2, 3, 4, 5)
    assert len(set(feature_names) & set(VELOCITY.columns)) == 5
    assert list(importances) == sorted(importances, reverse=True)
    assert 5 / len(VELOCITY.columns) < sum(importances) <= 1


def test_anomaly_set_scores_all_rows_without_rematerializing_features(spark, tiny_dir):
    anomaly_df = build_anomaly_set(Dataset(spark, tiny_dir))
    assert "anomaly_score" not in spark.read.parquet(*anomaly_df.inputFiles()).columns
    expected = collect_sorted_rows(
        features_v5_anomaly(spark, tiny_dir), "id", "anomaly_score"
    )
    assert collect_sorted_rows(anomaly_df, "id", "anomaly_score") == expected
    assert (
        set()
        < set(collect_sorted_rows(anomaly_df.where("sampled"), "id", "anomaly_score"))
        < set(expected)
    )


def test_feature_importance_materializes_only_sampled_rows(
    spark, tiny_dir, monkeypatch
):
    full_df = build_fraud_rate_set(Dataset(spark, tiny_dir), VELOCITY)
    monkeypatch.setattr(
        training_sets,
        "materialize",
        materialize_spy := Mock(wraps=training_sets.materialize),
    )
    assert experiments.feature_importance(spark, tiny_dir, trees=1).count() == 5
    materialized_rows = collect_sorted_rows(materialize_spy.call_args.args[0])
    assert (
        materialized_rows == collect_sorted_rows(full_df.where("sampled"))
        and len(materialized_rows) < full_df.count()
    )
