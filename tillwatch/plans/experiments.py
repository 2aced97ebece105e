"""Experiments that measure how feature sets, the anomaly score and tree count affect model performance."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.models import inspection
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import BOOSTED_TREES, FOREST_TREES, BoostedLearner
from tillwatch.operators import curves, features
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.sampling import (
    TEST,
    TRAIN,
    VALIDATION,
    with_holdout_and_sample,
    with_three_way_split,
)
from tillwatch.parallel import run_per_key
from tillwatch.plans.training import soft_vote, build_voting_learners
from tillwatch.plans.training_sets import (
    build_anomaly_set,
    build_basic_set,
    holdout,
    build_sampled_fraud_rate_set,
    build_fraud_rate_set,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.storage import materialize


def _combine_feature_set_scores(
    scores_by_set: Mapping[str, DataFrame], **metrics: Column
) -> DataFrame:
    """Union the scores of all feature sets and join each set's curve metrics onto its rows."""
    tagged_dfs = [
        df.select(F.lit(name).alias("feature_set"), "id", LABEL, "score")
        for name, df in scores_by_set.items()
    ]
    scores_df = materialize(reduce(DataFrame.union, tagged_dfs), "scores")
    metrics_df = (
        curves.compute_exact_curve(scores_df, ["feature_set"])
        .groupBy("feature_set")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return scores_df.join(F.broadcast(metrics_df), "feature_set")


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    boosted_trees: int = BOOSTED_TREES,
    forest_trees: int = FOREST_TREES,
) -> DataFrame:
    """Score the holdout set with the same two-model ensemble on basic (v1), context (v2) and velocity (v3) features."""
    data = Dataset(spark, data_dir)
    # The velocity set includes the context set's columns unchanged, so both can use the same table.
    basic_df = with_holdout_and_sample(build_basic_set(data))
    velocity_df = build_fraud_rate_set(data, features.VELOCITY)
    variants = {
        "v1": (basic_df, features.BASIC),
        "v2": (velocity_df, features.CONTEXT),
        "v3": (velocity_df, features.VELOCITY),
    }

    def fit_and_score(name: str) -> DataFrame:
        df, feature_set = variants[name]
        model = FraudModel.fit(
            df.filter("sampled"),
            feature_set,
            build_voting_learners(boosted_trees, forest_trees),
        )
        return model.score(holdout(df)).withColumn(
            "score", soft_vote(p_boosted=1, p_forest=1)
        )

    scores_by_set = run_per_key(spark, variants, fit_and_score)
    return _combine_feature_set_scores(
        scores_by_set,
        roc_auc=curves.area_under_roc(),
        average_precision=curves.mean_precision(),
    )


def anomaly_feature_gain(
    spark: SparkSession, data_dir: str, trees: int = BOOSTED_TREES
) -> DataFrame:
    """Return a boosted model's holdout scores on the deployed features without (v4) and with (v5) the anomaly score."""
    features_df = build_anomaly_set(Dataset(spark, data_dir))
    feature_sets = {"v4": features.DEPLOYED, "v5": features.WITH_ANOMALY}

    def fit_and_score(name: str) -> DataFrame:
        model = FraudModel.fit(
            features_df.filter("sampled"),
            feature_sets[name],
            {"score": BoostedLearner(6, 0.05, trees)},
        )
        return model.score(holdout(features_df))

    return _combine_feature_set_scores(
        run_per_key(spark, feature_sets, fit_and_score),
        best_f1=curves.best_f1()["f1"],
        precision_at_90=curves.best_precision_point(0.90)["precision"],
    )


def boosting_validation_curve(
    spark: SparkSession, data_dir: str, trees: int = 100, every: int = 10
) -> DataFrame:
    """Compute one model's training and validation ROC AUC in steps of ``every`` trees to find where it plateaus.

    The model uses the basic features, all training rows of a 60/20/20 split and class-ratio weights.
    """
    split_df = with_three_way_split(build_basic_set(Dataset(spark, data_dir))).filter(
        F.col("split") != TEST
    )
    learner = BoostedLearner(6, 0.1, trees, weighting="ratio")
    model = FraudModel.fit(
        split_df.filter(F.col("split") == TRAIN), features.BASIC, {"score": learner}
    )
    staged_scores_df = inspection.staged_scores(
        model, "score", split_df, [LABEL, "split"], every
    )
    split_auc_df = (
        curves.compute_exact_curve(staged_scores_df, ["trees", "split"])
        .groupBy("trees", "split")
        .agg(curves.area_under_roc().alias("auc"))
    )
    stage_auc_df = split_auc_df.groupBy("trees").agg(
        *[
            F.max(F.when(F.col("split") == split, F.col("auc"))).alias(f"{split}_auc")
            for split in (TRAIN, VALIDATION)
        ]
    )
    # The window is unpartitioned, but there is only one row per boosting stage.
    auc_rank = F.row_number().over(Window.orderBy(F.desc("validation_auc"), "trees"))
    return stage_auc_df.withColumn("is_best", auc_rank == 1)


def feature_importance(
    spark: SparkSession, data_dir: str, trees: int = BOOSTED_TREES, places: int = 5
) -> DataFrame:
    """Return the top features of the velocity set, ranked by their share of a deep boosted model's total gain."""
    train_df = build_sampled_fraud_rate_set(Dataset(spark, data_dir), features.VELOCITY)
    model = FraudModel.fit(
        train_df, features.VELOCITY, {"score": BoostedLearner(10, 0.05, trees)}
    )
    top_features = inspection.feature_shares(model, "score")[:places]
    ranked_rows = [
        (rank, feature, importance)
        for rank, (feature, importance) in enumerate(top_features, start=1)
    ]
    return create_literal_df(
        spark, ranked_rows, "place int, feature string, importance double"
    )
