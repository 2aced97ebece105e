"""Tests for classifiers, model tuning and anomaly scoring, using synthetic data with a known signal."""

from __future__ import annotations

import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import collect_sorted_rows, to_pandas
from tillwatch.models import anomaly, growth, inspection
from tillwatch.models.anomaly import expected_path_length, with_anomaly_score
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BoostedLearner, ForestLearner, LogisticLearner
from tillwatch.operators.features import ANOMALY_INPUTS, VELOCITY, FeatureSet
from tillwatch.operators.sampling import with_holdout_and_sample
from tillwatch.plans.features import features_v5_anomaly
from tillwatch.plans.training_sets import holdout
from tillwatch.sources.storage import materialize

FEATURES = FeatureSet(("amount", "noise"), ("trade", "receipt"))
LEARNERS = {
    "boosted": BoostedLearner(3, 0.1, trees=6),
    "forest": ForestLearner(5, trees=10),
    "logistic": LogisticLearner("balanced"),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data where fraud is more likely for large amounts and every seventh of 200 trades. Receipts are unique."""
    rng, size = np.random.default_rng(2), 6000
    amount = rng.random(size)
    trade = rng.integers(200, size=size)
    pdf = pd.DataFrame(
        {
            "id": range(size),
            "amount": amount,
            "noise": rng.choice([0.5, 2.0, np.nan, np.inf], size),
            "trade": trade.astype(str),
            "receipt": np.arange(size).astype(str),
            "is_fraud": (
                rng.random(size)
                < np.where((amount > 0.9) | (trade % 7 == 0), 0.7, 0.01)
            ).astype("int32"),
        }
    )
    return materialize(with_holdout_and_sample(spark.createDataFrame(pdf)), "planted")


@pytest.fixture(scope="module")
def model(rows) -> FraudModel:
    return FraudModel.fit(rows.where("sampled"), FEATURES, LEARNERS)


def test_all_learners_achieve_high_holdout_auc(rows, model):
    scored_pdf = to_pandas(model.score(holdout(rows)))
    for name in LEARNERS:
        assert scored_pdf[name].between(0, 1).all()
        assert brute_force.roc_auc(scored_pdf, name) > 0.88


def test_unique_categorical_feature_does_not_leak_target(model):
    importances = dict(inspection.feature_shares(model, "boosted"))
    assert set(list(importances)[:2]) == {"trade", "amount"}
    assert importances["receipt"] < 0.02


def test_fit_is_independent_of_partitioning(rows, model):
    refitted_model = FraudModel.fit(
        rows.where("sampled").repartition(5), FEATURES, {"boosted": LEARNERS["boosted"]}
    )
    assert collect_sorted_rows(
        refitted_model.score(rows), "id", "boosted"
    ) == collect_sorted_rows(model.score(rows), "id", "boosted")


def test_loaded_model_reproduces_scores_and_validates_features(
    spark, rows, model, tmp_path
):
    model.with_thresholds(boosted=0.56802705).save(spark, str(tmp_path))
    loaded_model = FraudModel.load(spark, str(tmp_path))
    assert loaded_model.vectorizer.features == FEATURES
    assert loaded_model.thresholds == {
        "boosted": 0.56802705,
        "forest": None,
        "logistic": None,
    }
    reordered_df = rows.select(*reversed(rows.columns))
    assert collect_sorted_rows(
        loaded_model.score(reordered_df), "id", *LEARNERS
    ) == collect_sorted_rows(model.score(rows), "id", *LEARNERS)
    with pytest.raises(ValueError, match="lacks the model's features amount, trade"):
        loaded_model.score(rows.drop("amount", "trade"))


def test_saved_model_can_be_overwritten_and_survives_failed_save(
    spark, rows, model, tmp_path
):
    model.save(spark, str(tmp_path))
    serving_model = FraudModel.load(spark, str(tmp_path))
    serving_model.with_thresholds(boosted=0.25).save(spark, str(tmp_path))
    failing_classifier = Mock(save=Mock(side_effect=OSError("made to fail")))
    with pytest.raises(OSError, match="made to fail"):
        FraudModel(model.vectorizer, {"score": failing_classifier}).save(
            spark, str(tmp_path)
        )
    latest_model = FraudModel.load(spark, str(tmp_path))
    assert latest_model.thresholds["boosted"] == 0.25
    assert collect_sorted_rows(
        latest_model.score(rows), "id", "boosted"
    ) == collect_sorted_rows(serving_model.score(rows), "id", "boosted")


def test_plateau_is_detected_after_five_stages_of_insufficient_improvement():
    assert not growth.has_plateaued([0.9] * 5)
    assert growth.has_plateaued(
        [0.5, 0.9, 0.8, 0.9005, 0.9, 0.9, 0.9]
    ) and growth.has_plateaued([None] * 6)
    assert not growth.has_plateaued([0.5, 0.9, 0.8, 0.9015, 0.9, 0.9, 0.9])


def test_scoring_handles_null_and_unseen_values(rows, model):
    edge_case_df = rows.withColumns(
        {
            "amount": F.lit(None).cast("double"),
            "trade": F.lit("new"),
            "receipt": F.lit(None).cast("string"),
        }
    )
    scores = to_pandas(model.score(edge_case_df))[list(LEARNERS)]
    assert len(scores) == rows.count()
    assert ((scores >= 0) & (scores <= 1)).all(axis=None)


def test_fit_rejects_single_class_data(rows):
    with pytest.raises(ValueError, match="both classes"):
        FraudModel.fit(rows.where("is_fraud = 0"), FEATURES, LEARNERS)


def test_staged_scores_match_margins_of_models_with_fewer_trees(rows, model):
    staged_pdf = to_pandas(
        inspection.staged_scores(model, "boosted", rows, ["id"], every=3)
    )
    smaller_model = FraudModel.fit(
        rows.where("sampled"), FEATURES, {"boosted": BoostedLearner(3, 0.1, trees=3)}
    )
    for num_trees, fitted in {3: smaller_model, 6: model}.items():
        gbt_model = fitted.classifiers["boosted"].stages[0]
        margins_df = gbt_model.transform(fitted.vectorizer.transform(rows))
        expected = dict(
            collect_sorted_rows(
                margins_df.select(
                    "id", vector_to_array(gbt_model.getRawPredictionCol())[1]
                )
            )
        )
        assert staged_pdf[staged_pdf["trees"] == num_trees].set_index("id")[
            "score"
        ].to_dict() == pytest.approx(expected)


def reference_anomaly_scores(matrix: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(0)

    def compute_path_lengths(
        sample: np.ndarray, points: np.ndarray, depth: int
    ) -> np.ndarray:
        varying_columns = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth == 8 or not varying_columns.size:
            return np.full(len(points), depth + expected_path_length(len(sample)))
        column = rng.choice(varying_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        lengths = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, column], threshold)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, column], threshold)], points[mask], depth + 1
            )
        return lengths

    lengths = [
        compute_path_lengths(
            rng.choice(matrix, min(256, len(matrix)), replace=False), matrix, 0
        )
        for _ in range(100)
    ]
    return (
        2 ** (-np.mean(lengths, axis=0) / expected_path_length(min(256, len(matrix))))
        - 0.5
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_anomaly_scores_agree_with_reference_isolation_forest(spark, request, folder):
    scored_pdf = to_pandas(
        features_v5_anomaly(spark, request.getfixturevalue(folder))
    ).sort_values("id", ignore_index=True)
    expected = pd.Series(
        reference_anomaly_scores(
            scored_pdf[list(ANOMALY_INPUTS)].astype(float).fillna(0).to_numpy()
        )
    )
    assert scored_pdf["anomaly_score"].rank().corr(expected.rank()) > 0.9
    assert (scored_pdf["anomaly_score"] - expected).abs().mean() < 0.02


def test_anomaly_scores_are_deterministic_and_rank_outlier_highest(spark):
    size_col = F.when(F.col("id") == 7, 1e6).otherwise(F.col("id") % 100)
    rows = spark.range(200).withColumn("size", size_col)
    scores = collect_sorted_rows(
        with_anomaly_score(rows, ["size"]), "anomaly_score", "id"
    )
    assert scores == collect_sorted_rows(
        with_anomaly_score(rows.repartition(3), ["size"]), "anomaly_score", "id"
    )
    assert scores[-1][1] == 7


@pytest.mark.parametrize("size", [0, 1, 2, 300])
def test_anomaly_scores_stay_in_range_for_tiny_or_constant_input(spark, size):
    rows = spark.range(size).withColumn("size", F.lit(math.nan))
    scores = collect_sorted_rows(with_anomaly_score(rows, ["size"]), "anomaly_score")
    assert len(scores) == size
    assert all(-0.5 <= score <= 0.5 for (score,) in scores)


@pytest.mark.parametrize(
    ("sample_size", "depth"), [(1, 0), (1, 8), (256, 8), (1024, 10)]
)
def test_mask_based_path_lengths_match_tree_traversal(sample_size, depth):
    rng = np.random.default_rng(depth)
    matrix = np.column_stack(
        [rng.exponential(200, 1024), rng.integers(4, size=1024), np.ones(1024)]
    )
    trees = [
        anomaly._grow_tree(rng.permutation(matrix)[:sample_size], depth, rng)
        for _ in range(20)
    ]
    boundary_rows = [
        [threshold] * 3 for threshold in trees[0].cut if threshold < np.inf
    ]
    matrix = np.vstack([matrix[:200], *boundary_rows])

    def get_path_length(tree: anomaly.Tree, row: np.ndarray) -> float:
        node = 0
        while node < len(tree.cut):
            node = 2 * node + 1 + (row[tree.feature[node]] > tree.cut[node])
        return tree.path_length[node - len(tree.cut)]

    totals = anomaly._total_path_lengths(*anomaly._compile_trees(trees, 3), matrix)
    assert totals.tolist() == [
        sum(get_path_length(tree, row) for tree in trees) for row in matrix
    ]
