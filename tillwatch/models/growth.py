"""Train boosted models with early stopping on an evaluation set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.inspection import staged_scores
from tillwatch.models.large_boosting import LargeBoostedModel, WarmStartLearner
from tillwatch.models.learners import BoostedLearner, TruncatedBoostedLearner
from tillwatch.operators.curves import (
    area_under_roc,
    compute_exact_curve,
    mean_precision,
)
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.features import FeatureSet
from tillwatch.sources.storage import scratch_scope

CURVE_COLUMNS = "trees int, roc_auc double, average_precision double, chosen boolean"
TREES_PER_STAGE = 10
# Stop once this many consecutive stages fail to improve the best ROC AUC by more than MIN_AUC_GAIN.
EARLY_STOPPING_PATIENCE = 5
MIN_AUC_GAIN = 0.001
_FIRST_ATTEMPT_TREES = 100
# A low learning rate needs more trees, so size the first attempt for trees * learning_rate to reach about this value.
_FIRST_ATTEMPT_RATE_SUM = 6


def has_plateaued(aucs: Sequence[float | None]) -> bool:
    """Return whether the latest stages fail to beat the previous best AUC by more than ``MIN_AUC_GAIN``."""
    values = [auc or 0.0 for auc in aucs]
    return (
        len(values) > EARLY_STOPPING_PATIENCE
        and max(values[-EARLY_STOPPING_PATIENCE:])
        <= max(values[:-EARLY_STOPPING_PATIENCE]) + MIN_AUC_GAIN
    )


def _curve(model: FraudModel, eval_df: DataFrame, every: int) -> list[tuple]:
    with scratch_scope():
        points_df = compute_exact_curve(
            staged_scores(model, "score", eval_df, [LABEL], every), ["trees"]
        )
        return sorted(
            points_df.groupBy("trees").agg(area_under_roc(), mean_precision()).collect()
        )


def fit_with_early_stopping(
    train_df: DataFrame,
    eval_df: DataFrame,
    features: FeatureSet,
    learner: BoostedLearner,
    refit_on: DataFrame | None = None,
) -> tuple[FraudModel, list[tuple]]:
    """Return a model that outputs ``score``, with the best tree count on ``eval_df``, and its validation curve.

    ``learner.trees`` is the upper bound, and ties go to the smallest count. Curve rows follow ``CURVE_COLUMNS``. Each
    attempt doubles the tree count. Large models warm-start from their existing trees. MLlib retrains from scratch, but
    the fixed seed reproduces the previous attempt's trees. The final model is truncated to the best tree count, or
    refitted with that count on ``refit_on`` if given.
    """

    def fit_model(df: DataFrame, n_trees: int) -> FraudModel:
        return FraudModel.fit(df, features, {"score": replace(learner, trees=n_trees)})

    def resize_model(model: FraudModel, n_trees: int) -> FraudModel:
        classifier = model.classifiers["score"]
        resized_learner = replace(learner, trees=n_trees)
        if isinstance(classifier, LargeBoostedModel):
            resized_learner = WarmStartLearner(
                **asdict(resized_learner), grown=classifier
            )
        elif n_trees < classifier.stages[0].getNumTrees:
            resized_learner = TruncatedBoostedLearner(
                classifier.stages[0], n_trees, learner.weighting
            )
        return FraudModel.fit(train_df, features, {"score": resized_learner})

    trees_for_rate = TREES_PER_STAGE * round(
        _FIRST_ATTEMPT_RATE_SUM / learner.learning_rate / TREES_PER_STAGE
    )
    n_trees, every = min(max(_FIRST_ATTEMPT_TREES, trees_for_rate), learner.trees), min(
        TREES_PER_STAGE, learner.trees
    )
    model = fit_model(train_df, n_trees)
    while True:
        curve = _curve(model, eval_df, every)
        aucs = [auc for _, auc, _ in curve]
        stop_stage = next(
            (
                n_stages
                for n_stages in range(1, len(aucs) + 1)
                if has_plateaued(aucs[:n_stages])
            ),
            None,
        )
        if stop_stage or n_trees == learner.trees:
            break
        n_trees = min(2 * n_trees, learner.trees)
        model = resize_model(model, n_trees)
    curve = curve[:stop_stage]
    best_n_trees = max(curve, key=lambda stage: stage[1] or 0.0)[0]
    if refit_on is not None:
        model = fit_model(refit_on, best_n_trees)
    elif best_n_trees != n_trees:
        model = resize_model(model, best_n_trees)
    return model, [(*stage, stage[0] == best_n_trees) for stage in curve]
