"""Feature importances and staged predictions for fitted tree models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.large_boosting import LargeBoostedModel
from tillwatch.models.large_forest import LargeForestModel
from tillwatch.models.trees import Ensemble
from tillwatch.models.vectors import NUMERIC_FEATURES


def feature_shares(model: FraudModel, name: str) -> list[tuple[str, float]]:
    """Return the named classifier's features with their normalized gain importances, in descending order."""
    classifier = model.classifiers[name]
    if isinstance(classifier, LargeForestModel | LargeBoostedModel):
        importances = classifier.feature_shares().tolist()
    else:
        importances = classifier.stages[0].featureImportances.toArray().tolist()
    return sorted(
        zip(model.vectorizer.features.columns, importances, strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )


def staged_scores(
    model: FraudModel, name: str, df: DataFrame, keep_cols: Sequence[str], every: int
) -> DataFrame:
    """Score ``df`` at successive stages of a boosted classifier, evaluating each tree only once.

    Returns one row per input row and stage, with ``keep_cols``, the tree count (a multiple of ``every``)
    as ``trees``, and the cumulative margin of those trees as ``score``.
    """
    classifier = model.classifiers[name]
    ensemble = (
        classifier.ensemble
        if isinstance(classifier, LargeBoostedModel)
        else Ensemble.of_boosted(classifier.stages[0])
    )
    margins = ensemble.staged_totals(F.col(NUMERIC_FEATURES), every)
    stages_df = model.vectorizer.transform(df).select(
        *keep_cols, F.posexplode(margins).alias("_stage", "score")
    )
    return stages_df.select(
        *keep_cols, ((F.col("_stage") + 1) * every).alias("trees"), "score"
    )
