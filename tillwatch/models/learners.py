"""Supported classifiers, built as MLlib pipelines that map ``feature_vector`` to ``class_probability``."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.trees import Ensemble
from tillwatch.models.vectors import VECTOR
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.sampling import SEED
from tillwatch.sources.storage import materialize, scratch_scope

WEIGHT = "weight"
PROBABILITY = "class_probability"

# Defaults come from the hold-out curves of ``choose_tree_counts`` on the sample data; run it to tune them for your data.
# ROC AUC peaks at 140 trees for the blocking model, with its low learning rate, and at 100 for the challenge model.
BLOCKING_TREES = 140
BOOSTED_TREES = 100
# At this tree count the challenge model's AUC is within 0.001 of its peak, which is enough to rank tuning trials.
TRIAL_TREES = 50
FOREST_TREES = 100

_MARGIN = "boosted_margin"
_CALIBRATION_REG_PARAM = 1e-4
_COLUMN_PARAMS = {"labelCol": LABEL, "weightCol": WEIGHT}


def _margin_to_raw_prediction(margin: Column) -> Column:
    return array_to_vector(F.array(-margin, margin))


def _build_calibrator() -> LogisticRegression:
    calibrator = LogisticRegression(
        featuresCol=_MARGIN,
        probabilityCol=PROBABILITY,
        regParam=_CALIBRATION_REG_PARAM,
        tol=1e-4,
        **_COLUMN_PARAMS,
    )
    # Disable unused output columns, since each adds query planning time even if it is never read.
    return calibrator.setRawPredictionCol("").setPredictionCol("")


class PlattCalibrator(NamedTuple):
    """Fitted Platt scaling parameters that map a boosted ensemble's margin to a probability."""

    slope: float
    intercept: float

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> PlattCalibrator:
        """Build a calibrator from a model fitted on ``[-margin, margin]``, combining its coefficients into one slope."""
        return cls(
            float(model.coefficients[1] - model.coefficients[0]), model.intercept
        )

    @classmethod
    def fit(cls, df: DataFrame, margin: Column) -> PlattCalibrator:
        """Fit on a DataFrame with label and weight columns."""
        return cls.of(
            _build_calibrator().fit(
                df.withColumn(_MARGIN, _margin_to_raw_prediction(margin))
            )
        )

    def probability(self, margin: Column) -> Column:
        return 1 - 1 / (1 + F.exp(margin * self.slope + self.intercept))


class _CalibratedTreesPipeline(Pipeline):
    """Boosted trees followed by a calibrator that is fitted on materialized margins.

    A standard pipeline would serialize all the trees with every task of every calibration iteration.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        gbt, calibrator = self.getStages()
        gbt_model = gbt.fit(dataset) if isinstance(gbt, GBTClassifier) else gbt
        margin = Ensemble.of_boosted(gbt_model).total(vector_to_array(VECTOR))
        with scratch_scope():
            margins_df = materialize(
                dataset.select(LABEL, WEIGHT, margin.alias(_MARGIN)), "margins"
            )
            return PipelineModel(
                [
                    gbt_model,
                    calibrator.fit(
                        margins_df.withColumn(
                            _MARGIN, _margin_to_raw_prediction(F.col(_MARGIN))
                        )
                    ),
                ]
            )


def _build_calibrated_pipeline(gbt: GBTClassifier | GBTClassificationModel) -> Pipeline:
    gbt.setRawPredictionCol(_MARGIN).setProbabilityCol("").setPredictionCol("")
    return _CalibratedTreesPipeline(stages=[gbt, _build_calibrator()])


@dataclass(frozen=True)
class BoostedLearner:
    """Gradient-boosted trees. See ``tillwatch.operators.sampling.class_weight`` for ``weighting``.

    Platt scaling maps the ensemble's margin to a probability. Without it, the tree count and
    learning rate would bound the probabilities, and a threshold such as 0.99 could be
    unreachable even for the most confident predictions.

    Each leaf has at least ``min_leaf_rows`` rows, and each split considers a random ``feature_share``
    of the features. MLlib has no penalty on leaf values, so these two parameters regularize deep trees.
    """

    depth: int
    learning_rate: float
    trees: int = BOOSTED_TREES
    weighting: str | float = 1
    min_leaf_rows: int = 20
    feature_share: float = 0.5

    def is_in_range(self) -> bool:
        """Return whether the hyperparameters are within their valid ranges."""
        is_valid_weighting = (
            self.weighting in ("balanced", "ratio")
            or 0 < float(self.weighting) < math.inf
        )
        are_valid_fractions = (
            0 < self.learning_rate <= 1 and 0 < self.feature_share <= 1
        )
        return (
            0 <= self.depth <= 30
            and self.trees >= 1
            and self.min_leaf_rows >= 1
            and are_valid_fractions
            and is_valid_weighting
        )

    def estimator(self) -> Pipeline:
        gbt = GBTClassifier(
            featuresCol=VECTOR,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxIter=self.trees,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=4,
            seed=SEED,
            **_COLUMN_PARAMS,
        )
        return _build_calibrated_pipeline(gbt)


@dataclass(frozen=True)
class TruncatedBoostedLearner:
    """Reuses the first ``trees`` trees of a fitted ``BoostedLearner`` and refits only the calibrator."""

    grown: GBTClassificationModel
    trees: int
    weighting: str | float = 1

    def estimator(self) -> Pipeline:
        # MLlib can only construct an ensemble from existing trees through its JVM API.
        java_model = self.grown._java_obj
        java_model_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        trees_and_weights = (
            java_model.trees()[: self.trees],
            java_model.treeWeights()[: self.trees],
        )
        truncated_model = GBTClassificationModel(
            java_model_class(
                java_model.uid(),
                *trees_and_weights,
                java_model.numFeatures(),
                java_model.numClasses(),
            )
        )
        return _build_calibrated_pipeline(truncated_model.setFeaturesCol(VECTOR))


@dataclass(frozen=True)
class ForestLearner:
    """A random forest. If ``feature_share`` is None, each split considers sqrt(n) of the n features."""

    depth: int
    trees: int = FOREST_TREES
    weighting: str | float = 1
    min_leaf_rows: int = 1
    feature_share: float | None = None

    def is_in_range(self) -> bool:
        """Return whether the hyperparameters are within their valid ranges."""
        feature_share = 1 if self.feature_share is None else self.feature_share
        return (
            0 <= self.depth <= 30
            and self.trees >= 1
            and self.min_leaf_rows >= 1
            and 0 < feature_share <= 1
        )

    def estimator(self) -> Pipeline:
        forest = RandomForestClassifier(
            featuresCol=VECTOR,
            probabilityCol=PROBABILITY,
            maxDepth=self.depth,
            numTrees=self.trees,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=(
                "sqrt" if self.feature_share is None else str(float(self.feature_share))
            ),
            # Cache node IDs to avoid sending all the partial trees to each task on every pass.
            cacheNodeIds=True,
            seed=SEED,
            **_COLUMN_PARAMS,
        )
        return Pipeline(stages=[forest])


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression with an intercept, on standardised features."""

    weighting: str | float = 1

    def estimator(self) -> Pipeline:
        regression = LogisticRegression(
            featuresCol=VECTOR,
            probabilityCol=PROBABILITY,
            regParam=_CALIBRATION_REG_PARAM,
            **_COLUMN_PARAMS,
        )
        return Pipeline(stages=[regression])


Learner = BoostedLearner | ForestLearner | LogisticLearner
