"""Materialized feature tables with split assignments, used by the training and hyperparameter search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.anomaly import with_anomaly_score
from tillwatch.operators import features
from tillwatch.operators.encodings import RiskEncoder
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.features import FeatureSet
from tillwatch.operators.sampling import HOLDOUT, TRAIN, with_holdout_and_sample
from tillwatch.plans.features import build_basic_table, feature_inputs
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import materialize

_FRAUD_RATE_FEATURE_BUILDERS = {
    features.CONTEXT: features.context_features,
    features.VELOCITY: features.velocity_features,
    features.COMPACT: features.compact_features,
}


def _select_training_columns(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    return df.select("id", *feature_set.columns, LABEL, "split", "sampled")


def _materialize_training_set(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    return materialize(_select_training_columns(df, feature_set), "training-set")


def build_deployed_set(dataset: Dataset, include_unlabelled: bool = False) -> DataFrame:
    """Build the deployed feature table, with ``split`` and ``sampled`` columns."""
    split_df = with_holdout_and_sample(
        feature_inputs(dataset, "left" if include_unlabelled else "inner")
    )
    return _materialize_training_set(
        features.build_deployed_features(split_df, dataset.master_data()),
        features.DEPLOYED,
    )


def build_anomaly_set(dataset: Dataset) -> DataFrame:
    """Build the deployed feature table plus the anomaly score, with ``split`` and ``sampled`` columns.

    The anomaly model is fitted on all rows. The score is computed lazily to avoid materializing the table twice.
    """
    return _select_training_columns(
        with_anomaly_score(build_deployed_set(dataset), features.ANOMALY_INPUTS),
        features.WITH_ANOMALY,
    )


def _build_fraud_rate_features(dataset: Dataset, feature_set: FeatureSet) -> DataFrame:
    split_df = with_holdout_and_sample(feature_inputs(dataset))
    risk_encoder = RiskEncoder.fit(split_df.filter(F.col("split") == TRAIN))
    return _FRAUD_RATE_FEATURE_BUILDERS[feature_set](
        split_df, dataset.master_data(), risk_encoder
    )


def build_fraud_rate_set(dataset: Dataset, feature_set: FeatureSet) -> DataFrame:
    """Build a feature table with fraud rates, ``split`` and ``sampled``. Rates exclude holdout labels to avoid leakage."""
    return _materialize_training_set(
        _build_fraud_rate_features(dataset, feature_set), feature_set
    )


def build_sampled_fraud_rate_set(
    dataset: Dataset, feature_set: FeatureSet
) -> DataFrame:
    """Build only the ``sampled`` rows of ``build_fraud_rate_set``, for jobs that score no other rows.

    Velocity and fraud rates are computed before filtering to the sample.
    """
    return _materialize_training_set(
        _build_fraud_rate_features(dataset, feature_set).filter("sampled"), feature_set
    )


def build_basic_set(dataset: Dataset) -> DataFrame:
    """Build the basic feature table, without split assignments."""
    return materialize(build_basic_table(dataset), "training-set")


def holdout(df: DataFrame) -> DataFrame:
    """Return the rows in the holdout split."""
    return df.filter(F.col("split") == HOLDOUT)
