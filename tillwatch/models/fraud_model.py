"""Fit, apply, save and load fraud classifiers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.large_boosting import (
    MAX_DEPTH,
    BoostedGroupTrainer,
    LargeBoostedModel,
)
from tillwatch.models.large_forest import ForestGroupTrainer, LargeForestModel
from tillwatch.models.learners import (
    PROBABILITY,
    WEIGHT,
    BoostedLearner,
    ForestLearner,
    Learner,
    PlattCalibrator,
)
from tillwatch.models.trees import Ensemble
from tillwatch.models.vectors import (
    NUMERIC_FEATURES,
    VECTOR,
    Vectorizer,
    build_out_of_fold_vectors,
)
from tillwatch.operators.encodings import RiskEncoder
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.features import FeatureSet
from tillwatch.operators.sampling import ClassCounts, class_weight
from tillwatch.parallel import ResourceBudget, run_per_key
from tillwatch.sources import storage
from tillwatch.sources.literals import create_literal_df

Classifier = PipelineModel | LargeForestModel | LargeBoostedModel

# MLlib forests train slowly above the row limit, and exhaust driver memory if they can exceed the leaf limit.
MAX_MLLIB_FOREST_ROWS = 50_000
MAX_MLLIB_FOREST_LEAVES = 500_000
# MLlib gradient boosting trains slowly above this row limit.
MAX_MLLIB_BOOSTED_ROWS = 150_000

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# This many concurrent learners saturate a cluster, so each gets a third of the tasks, down to _FEW_TASKS.
_MANY_LEARNERS_THRESHOLD = 4
_FEW_TASKS = 6
_MANIFEST_SCHEMA = "numeric array<string>, categorical array<string>, scores array<string>, thresholds array<double>"

# Each MLlib fit caches its own copy of the training data. Copies that spill to disk are re-read on every pass.
_CACHED_ROWS_PER_CORE = 2_500_000
_cached_row_budget = ResourceBudget()


def training_partitions(row_count: int, learner_count: int) -> int:
    """Return the partition count. Partitions grow in size as well as number to limit task and histogram overhead."""
    n_tasks = math.sqrt(row_count / _MIN_ROWS_PER_TASK)
    if learner_count >= _MANY_LEARNERS_THRESHOLD:
        n_tasks = min(n_tasks, max(n_tasks / 3, _FEW_TASKS))
    return math.ceil(max(n_tasks, row_count / _MAX_ROWS_PER_TASK))


def _training_vectors(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition, sort and checkpoint the feature vectors for iterative training.

    MLlib's random sampling depends on partition and row order, so both are made independent of input layout and cluster.
    """
    return (
        df.select("id", LABEL, VECTOR)
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
        .checkpoint()
    )


def _is_large_forest(learner: Learner, row_count: int) -> bool:
    """Return whether to use the large forest trainer. Invalid parameters are left to MLlib, whose error names them."""
    if not (isinstance(learner, ForestLearner) and learner.is_in_range()):
        return False
    max_leaves = learner.trees * min(2**learner.depth, row_count)
    return row_count > MAX_MLLIB_FOREST_ROWS or max_leaves > MAX_MLLIB_FOREST_LEAVES


def _is_large_boosted(learner: Learner, row_count: int) -> bool:
    is_large = (
        isinstance(learner, BoostedLearner) and row_count > MAX_MLLIB_BOOSTED_ROWS
    )
    return is_large and learner.is_in_range() and learner.depth <= MAX_DEPTH


def _load_classifier(spark: SparkSession, location: str) -> Classifier:
    if storage.exists(spark, f"{location}/scaling"):
        return LargeBoostedModel.load(spark, location)
    if storage.exists(spark, f"{location}/trees"):
        return LargeForestModel.load(spark, location)
    return PipelineModel.load(location)


def _batch_probability(classifier: Classifier) -> Column | None:
    """Return the fraud probability computed from ``NUMERIC_FEATURES``, or None if batch scoring is unsupported."""
    if isinstance(classifier, LargeForestModel | LargeBoostedModel):
        return classifier.probability(F.col(NUMERIC_FEATURES))
    if not isinstance(classifier.stages[0], GBTClassificationModel):
        return None
    gbt_model, calibration_model = classifier.stages
    return PlattCalibrator.of(calibration_model).probability(
        Ensemble.of_boosted(gbt_model).total(F.col(NUMERIC_FEATURES))
    )


def _latest_version(spark: SparkSession, location: str) -> int:
    folders = storage.glob_paths(spark, f"{location}/version-*")
    return max((int(folder.rpartition("-")[2]) for folder in folders), default=0)


@dataclass(frozen=True)
class FraudModel:
    """One or more classifiers that share a feature set, keyed by output score column."""

    vectorizer: Vectorizer
    classifiers: Mapping[str, Classifier]
    thresholds: Mapping[str, float | None] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: FeatureSet,
        learners: Mapping[str, Learner],
        on_failure: Callable[[str, Exception], None] | None = None,
    ) -> FraudModel:
        """Fit the category rates and all learners using only ``labelled_df``, which should be materialized.

        If ``on_failure`` is given, failed learners are reported to it and omitted from the model.
        """
        spark = labelled_df.sparkSession
        class_counts = ClassCounts.of(labelled_df)
        if not (class_counts.frauds and class_counts.innocents):
            raise ValueError(f"Training needs both classes, but got {class_counts}")
        row_count = class_counts.frauds + class_counts.innocents
        storage.get_shared_folder(spark)
        out_of_fold_df = build_out_of_fold_vectors(labelled_df, features)
        large_boosted = [
            learner
            for learner in learners.values()
            if _is_large_boosted(learner, row_count)
        ]
        boosted_trainer = BoostedGroupTrainer(
            out_of_fold_df, large_boosted, class_counts
        )
        # Large boosted models store the data in their own blocks and do not depend on row order.
        needs_vectors = len(large_boosted) < len(learners)
        vectors_df = (
            _training_vectors(
                out_of_fold_df, training_partitions(row_count, len(learners))
            )
            if needs_vectors
            else out_of_fold_df
        )
        large_forests = [
            learner
            for learner in learners.values()
            if _is_large_forest(learner, row_count)
        ]
        forest_trainer = ForestGroupTrainer(vectors_df, large_forests, class_counts)
        cache_capacity = _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism

        def fit_learner(name: str) -> Classifier | None:
            learner = learners[name]
            try:
                if learner in large_forests:
                    return forest_trainer.fit(learner)
                if learner in large_boosted:
                    return boosted_trainer.fit(learner)
                with _cached_row_budget.using(row_count, cache_capacity):
                    return learner.estimator().fit(
                        vectors_df.withColumn(
                            WEIGHT, class_weight(learner.weighting, class_counts)
                        )
                    )
            except (PySparkException, Py4JJavaError) as error:
                if on_failure is None:
                    raise
                return on_failure(name, error)

        # Start the deepest learners first: they take longest and would otherwise become stragglers.
        fitted = run_per_key(
            spark,
            sorted(learners, key=lambda name: -getattr(learners[name], "depth", 0)),
            fit_learner,
        )
        return cls(
            Vectorizer.fit(labelled_df, features),
            {name: fitted[name] for name in learners if fitted[name]},
        )

    @cached_property
    def _batch_probabilities(self) -> dict[str, Column | None]:
        return {
            name: _batch_probability(classifier)
            for name, classifier in self.classifiers.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add each classifier's fraud probability. Features are resolved by name, regardless of column order."""
        scored_df = self.vectorizer.transform(df)
        scores = dict(self._batch_probabilities)
        for name, classifier in self.classifiers.items():
            if scores[name] is None:
                probability = vector_to_array(PROBABILITY)[1].alias(name)
                scored_df, scores[name] = classifier.transform(scored_df).select(
                    *scored_df.columns, probability
                ), F.col(name)
        return scored_df.select(
            *df.columns, *[score.alias(name) for name, score in scores.items()]
        )

    def with_thresholds(self, **thresholds: float | None) -> FraudModel:
        """Return a copy of the model with a decision threshold for each named score."""
        return replace(self, thresholds=thresholds)

    def renamed(self, score: str) -> FraudModel:
        """Return a copy of a single-classifier model with its output column renamed to ``score``."""
        ((name, classifier),) = self.classifiers.items()
        return FraudModel(
            self.vectorizer, {score: classifier}, {score: self.thresholds.get(name)}
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the classifiers, category rates, thresholds and feature order as the next version in ``location``.

        Versions are committed atomically and earlier ones are retained. A failed save is therefore harmless, and
        models already loaded from this location, by this job or a running scorer, keep working.
        """
        staging_dir = f"{location}/_staging/{uuid.uuid4().hex}"
        if self.vectorizer.risk:
            self.vectorizer.risk.save(f"{staging_dir}/category_rates")
        run_per_key(
            spark,
            self.classifiers,
            lambda name: self.classifiers[name].save(
                f"{staging_dir}/classifiers/{name}"
            ),
        )
        features = self.vectorizer.features
        score_names = list(self.classifiers)
        manifest = (
            features.numeric,
            features.categorical,
            score_names,
            [self.thresholds.get(name) for name in score_names],
        )
        create_literal_df(spark, [manifest], _MANIFEST_SCHEMA).write.json(
            f"{staging_dir}/manifest"
        )
        storage.commit_staged_folder(
            spark,
            staging_dir,
            f"{location}/version-{_latest_version(spark, location) + 1}",
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FraudModel:
        """Load the latest version of a saved model. The training data is not required."""
        version = _latest_version(spark, location)
        if not version:
            raise FileNotFoundError(f"There is no saved model in {location}")
        location = f"{location}/version-{version}"
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).json(f"{location}/manifest").first()
        )
        features = FeatureSet(
            tuple(manifest["numeric"]), tuple(manifest["categorical"])
        )
        risk_encoder = (
            RiskEncoder.load(spark, f"{location}/category_rates")
            if features.categorical
            else None
        )
        score_names = manifest["scores"]
        return cls(
            Vectorizer(features, risk_encoder),
            run_per_key(
                spark,
                score_names,
                lambda name: _load_classifier(spark, f"{location}/classifiers/{name}"),
            ),
            dict(zip(score_names, manifest["thresholds"], strict=True)),
        )
