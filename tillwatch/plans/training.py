"""Jobs that train fraud models on the transaction history, tune their thresholds and score transactions.

Unless noted otherwise, 20% of each class is held out, models are fitted on the remaining fraud
rows plus ten negatives for each, and thresholds are selected on the holdout set.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.growth import CURVE_COLUMNS, fit_with_early_stopping
from tillwatch.models.learners import (
    BLOCKING_TREES,
    BOOSTED_TREES,
    FOREST_TREES,
    BoostedLearner,
    ForestLearner,
    LogisticLearner,
)
from tillwatch.operators import curves, metrics, tiers
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.features import BASIC, DEPLOYED, DEPLOYED_NUMERIC, VELOCITY
from tillwatch.operators.sampling import (
    SEED,
    TEST,
    TRAIN,
    with_holdout_and_sample,
    with_three_way_split,
)
from tillwatch.operators.tiers import DEPLOYED_CASCADE, TIER1, TIER2, Cascade
from tillwatch.plans.training_sets import (
    build_basic_set,
    build_deployed_set,
    holdout,
    build_fraud_rate_set,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.storage import (
    materialize,
    overwrite_table,
    create_scratch_folder,
)

logger = logging.getLogger(__name__)

_BASE_COLUMNS = ("id", LABEL, "split")


def build_tier1_learner(trees: int) -> BoostedLearner:
    """Return a boosted learner with the tier 1 hyperparameters."""
    return BoostedLearner(depth=8, learning_rate=0.03, trees=trees)


def build_tier2_learner(trees: int) -> BoostedLearner:
    """Return a boosted learner with the tier 2 hyperparameters."""
    return BoostedLearner(depth=6, learning_rate=0.07, trees=trees)


def soft_vote(**weights: float) -> Column:
    """Return the weighted mean of the named probability columns."""
    return sum(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )


def _score_rows(model: FraudModel, features_df: DataFrame) -> DataFrame:
    return model.score(features_df).select(*_BASE_COLUMNS, *model.classifiers)


def _flag_at_threshold(scored: DataFrame, threshold: float | None) -> DataFrame:
    return scored.withColumn("flagged", tiers.meets_threshold("score", threshold))


def _select_threshold(curve_df: DataFrame, best_point: Column) -> float | None:
    return curve_df.agg(best_point["threshold"]).first()[0]


def _with_threshold(
    scored: DataFrame, threshold: float | None, threshold_type: str = "double"
) -> DataFrame:
    return _flag_at_threshold(
        scored.withColumn("threshold", F.lit(threshold).cast(threshold_type)), threshold
    )


def _fit_two_tiers(
    features_df: DataFrame, location: str, tier1_trees: int, tier2_trees: int
) -> FraudModel:
    learners = {
        TIER1: build_tier1_learner(tier1_trees),
        TIER2: build_tier2_learner(tier2_trees),
    }
    model = FraudModel.fit(features_df.filter("sampled"), DEPLOYED, learners)
    holdout_scores_df = overwrite_table(
        _score_rows(model, holdout(features_df)), f"{location}/holdout_scores"
    )
    cascade = tiers.calibrate(tiers.compute_tier_curves(holdout_scores_df)).or_else(
        DEPLOYED_CASCADE
    )
    overwrite_table(
        tiers.build_operating_report(holdout_scores_df, cascade),
        f"{location}/operating_report",
    )
    model = model.with_thresholds(p_tier1=cascade.th1, p_tier2=cascade.th2)
    model.save(features_df.sparkSession, location)
    return model


def get_or_train_two_tier_model_dir(
    dataset: Dataset, model_dir: str | None, features_df: DataFrame | None = None
) -> str:
    """Return ``model_dir`` if given, otherwise train a two-tier model on the history and return its scratch directory.

    Pass the result of ``build_deployed_set`` as ``features_df`` to avoid rebuilding it.
    """
    if model_dir is None:
        logger.warning(
            "No model folder was given, so both models are trained now, and not kept"
        )
        model_dir = create_scratch_folder(dataset.spark, "model")
        _fit_two_tiers(
            build_deployed_set(dataset) if features_df is None else features_df,
            model_dir,
            BLOCKING_TREES,
            BOOSTED_TREES,
        )
    return model_dir


def train_two_tier_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tier1_trees: int = BLOCKING_TREES,
    tier2_trees: int = BOOSTED_TREES,
) -> DataFrame:
    """Run the full offline training pipeline for the two models that the streaming scorer loads.

    Saves both in ``model_dir`` with their thresholds, the ``holdout_scores`` and the holdout set's
    ``operating_report``. If no threshold meets a tier's target, it falls back to the deployed threshold.
    Returns every labelled transaction with both probabilities and its decision.
    """
    features_df = build_deployed_set(Dataset(spark, data_dir))
    model = _fit_two_tiers(
        features_df,
        model_dir or create_scratch_folder(spark, "model"),
        tier1_trees,
        tier2_trees,
    )
    cascade = Cascade.from_thresholds(model.thresholds)
    return _score_rows(model, features_df).select(
        "*", *cascade.thresholds(), cascade.decision().alias("decision")
    )


def _fit_and_reload(
    features_df: DataFrame, location: str, trees: int
) -> tuple[FraudModel, FraudModel]:
    """Fit a tier 2 model, save it with the deployed threshold and return the fitted and reloaded models."""
    fitted_model = FraudModel.fit(
        features_df.filter("sampled"), DEPLOYED, {"score": build_tier2_learner(trees)}
    )
    fitted_model.with_thresholds(score=DEPLOYED_CASCADE.th2).save(
        features_df.sparkSession, location
    )
    return fitted_model, FraudModel.load(features_df.sparkSession, location)


def batch_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BOOSTED_TREES,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the full history, including unlabelled transactions, with a saved model.

    ``model_dir`` must hold a single model on the deployed features, such as the best model from a search. If omitted,
    one is trained and saved as ``model``. Velocity covers all transactions. Writes and returns ``scored_history``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "batch-scores")
    features_df = build_deployed_set(
        Dataset(spark, data_dir), include_unlabelled=True
    ).fillna({"split": "unlabelled"})
    model = (
        FraudModel.load(spark, model_dir)
        if model_dir
        else _fit_and_reload(features_df, f"{output_dir}/model", trees)[1]
    )
    if list(model.classifiers) != ["score"]:
        raise ValueError(f"{model_dir} does not hold a single model")
    return overwrite_table(
        _flag_at_threshold(_score_rows(model, features_df), model.thresholds["score"]),
        f"{output_dir}/scored_history",
    )


def model_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trees: int = BOOSTED_TREES,
) -> DataFrame:
    """Score every labelled transaction before and after a model save/load round trip.

    ``score_before`` comes from the fitted model and ``score_after`` from the reloaded model, with the column
    order reversed. ``score_unseen`` repeats the latter with every category replaced by an unseen value.
    """
    features_df = build_deployed_set(Dataset(spark, data_dir))
    fitted_model, loaded_model = _fit_and_reload(
        features_df, model_dir or create_scratch_folder(spark, "model"), trees
    )
    before_df = fitted_model.score(features_df).withColumnRenamed(
        "score", "score_before"
    )
    after_df = _flag_at_threshold(
        loaded_model.score(before_df.select(*reversed(before_df.columns))),
        loaded_model.thresholds["score"],
    )
    # Cleaning replaces empty strings with a default, so the empty string is always an unseen category.
    unseen_df = after_df.withColumnRenamed("score", "score_after").withColumns(
        dict.fromkeys(DEPLOYED.categorical, F.lit(""))
    )
    return loaded_model.score(unseen_df).select(
        *_BASE_COLUMNS,
        "score_before",
        "score_after",
        F.col("score").alias("score_unseen"),
        "flagged",
    )


def train_boosted_weighted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BOOSTED_TREES,
) -> DataFrame:
    """Compare the precision-recall trade-off of class weighting schemes on the basic features, without undersampling.

    The split is 60/20/20. Higher fraud weights are paired with lower thresholds. Writes each model's
    confusion matrix and average precision on the test set to ``test_report``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "weighted")
    weights = {"ratio": "ratio", "constant": 25, "none": 1}
    thresholds = {"ratio": 0.5, "constant": 0.8, "none": 0.9}
    learners = {
        name: BoostedLearner(6, 0.1, trees, weighting)
        for name, weighting in weights.items()
    }
    features_df = with_three_way_split(build_basic_set(Dataset(spark, data_dir)))
    model = FraudModel.fit(features_df.filter(F.col("split") == TRAIN), BASIC, learners)
    scored = materialize(_score_rows(model, features_df), "scores").unpivot(
        list(_BASE_COLUMNS), list(learners), "weighting", "score"
    )

    thresholds_df = create_literal_df(
        spark, thresholds.items(), "weighting string, threshold double"
    )
    test_df = scored.filter(F.col("split") == TEST)
    confusion_df = metrics.compute_confusion_matrix(
        test_df, list(thresholds.values()), ["weighting"]
    )
    average_precision_df = (
        curves.compute_exact_curve(test_df, ["weighting"])
        .groupBy("weighting")
        .agg(curves.mean_precision().alias("average_precision"))
    )
    report_df = confusion_df.join(thresholds_df, thresholds_df.columns).join(
        average_precision_df, "weighting"
    )
    overwrite_table(report_df, f"{output_dir}/test_report")
    return scored.join(thresholds_df, "weighting").select(
        "weighting",
        *_BASE_COLUMNS,
        "score",
        (F.col("score") >= F.col("threshold")).alias("flagged"),
    )


def train_boosted_categorical(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = 1500
) -> DataFrame:
    """Train and save a deep boosted model on raw categorical features, with its 99% precision threshold if one exists.

    Early stopping on 20% of the sampled rows selects the number of trees, up to ``trees``. The validation
    curve is saved as ``evaluation_curve``, and the model is then refitted on all the sampled rows.
    """
    features_df = build_deployed_set(Dataset(spark, data_dir))
    model_dir = model_dir or create_scratch_folder(spark, "model")
    sampled_df = features_df.filter("sampled")
    split_df = with_holdout_and_sample(sampled_df, seed=SEED + 1)
    train_df = split_df.filter(F.col("split") == TRAIN)
    model, curve = fit_with_early_stopping(
        train_df,
        holdout(split_df),
        DEPLOYED,
        BoostedLearner(10, 0.05, trees),
        refit_on=sampled_df,
    )
    overwrite_table(
        create_literal_df(spark, curve, CURVE_COLUMNS).coalesce(1),
        f"{model_dir}/evaluation_curve",
    )
    scored = materialize(_score_rows(model, features_df), "scores")
    threshold = _select_threshold(
        curves.compute_exact_curve(holdout(scored)),
        curves.best_recall_point(tiers.BLOCK_PRECISION),
    )
    model.with_thresholds(score=threshold).save(spark, model_dir)
    return _with_threshold(scored, threshold)


def train_random_forest(
    spark: SparkSession, data_dir: str, trees: int = FOREST_TREES
) -> DataFrame:
    """Train a deep random forest on the velocity features and flag transactions that score at least 0.9."""
    features_df = build_fraud_rate_set(Dataset(spark, data_dir), VELOCITY)
    model = FraudModel.fit(
        features_df.filter("sampled"), VELOCITY, {"score": ForestLearner(18, trees)}
    )
    return _flag_at_threshold(_score_rows(model, features_df), 0.9)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear baseline, a class-balanced logistic regression on the 13 numeric features."""
    features_df = build_deployed_set(Dataset(spark, data_dir))
    model = FraudModel.fit(
        features_df.filter("sampled"),
        DEPLOYED_NUMERIC,
        {"score": LogisticLearner("balanced")},
    )
    return _flag_at_threshold(_score_rows(model, features_df), 0.5)


def build_voting_learners(
    boosted_trees: int, forest_trees: int
) -> dict[str, BoostedLearner | ForestLearner]:
    """Return the boosted and random forest learners for the soft-voting ensemble."""
    return {
        "p_boosted": BoostedLearner(6, 0.05, boosted_trees),
        "p_forest": ForestLearner(12, forest_trees),
    }


def train_vote_boosted_forest(
    spark: SparkSession,
    data_dir: str,
    boosted_trees: int = BOOSTED_TREES,
    forest_trees: int = FOREST_TREES,
) -> DataFrame:
    """Average boosted and random forest probabilities, and flag at the lowest standard threshold with 99% precision."""
    features_df = build_fraud_rate_set(Dataset(spark, data_dir), VELOCITY)
    model = FraudModel.fit(
        features_df.filter("sampled"),
        VELOCITY,
        build_voting_learners(boosted_trees, forest_trees),
    )
    scored = materialize(
        _score_rows(model, features_df).withColumn(
            "score", soft_vote(p_boosted=1, p_forest=1)
        ),
        "scores",
    )
    sweep_df = metrics.compute_confusion_matrix(
        holdout(scored), metrics.STANDARD_THRESHOLDS
    )
    threshold = _select_threshold(
        sweep_df, metrics.lowest_threshold_at_precision(tiers.BLOCK_PRECISION)
    )
    return _with_threshold(scored, threshold, metrics.THRESHOLD_TYPE)


def train_vote_three_models(
    spark: SparkSession,
    data_dir: str,
    boosted_trees: int = BOOSTED_TREES,
    forest_trees: int = FOREST_TREES,
) -> DataFrame:
    """Train a 2:1:1 soft-voting ensemble of boosted, random forest and logistic models, and flag at the best-F1 threshold."""
    learners = {
        "p_boosted": BoostedLearner(8, 0.05, boosted_trees, weighting=3),
        "p_forest": ForestLearner(12, forest_trees, weighting="balanced"),
        "p_logistic": LogisticLearner(weighting="balanced"),
    }
    features_df = build_deployed_set(Dataset(spark, data_dir))
    model = FraudModel.fit(features_df.filter("sampled"), DEPLOYED_NUMERIC, learners)
    ensemble_score = soft_vote(p_boosted=2, p_forest=1, p_logistic=1)
    scored = materialize(
        _score_rows(model, features_df).withColumn("score", ensemble_score), "scores"
    )
    return _with_threshold(
        scored,
        _select_threshold(
            curves.compute_exact_curve(holdout(scored)), curves.best_f1()
        ),
    )
