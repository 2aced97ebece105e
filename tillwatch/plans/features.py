"""Jobs that build the training tables and their categorical encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.anomaly import with_anomaly_score
from tillwatch.operators import cleaning, features
from tillwatch.operators.encodings import (
    RISK_CATEGORIES,
    RiskEncoder,
    build_state_codes,
)
from tillwatch.operators.enrichment import LABEL, split_invalid_labels
from tillwatch.plans.history import load_labelled_history
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.storage import (
    materialize,
    overwrite_table,
    create_scratch_folder,
)


def feature_inputs(data: Dataset, how: str = "inner") -> DataFrame:
    """Select the feature input columns from the labelled history and materialize them for reuse."""
    columns = (
        "txn_time",
        "client_id",
        "card_id",
        "amount",
        "use_chip",
        *RISK_CATEGORIES,
    )
    return materialize(load_labelled_history(data, *columns, how=how), "feature-inputs")


def build_basic_table(data: Dataset) -> DataFrame:
    """Build the training table for the basic feature set."""
    valid_labels_df, _ = split_invalid_labels(data.labels())
    error_free_df = cleaning.get_error_free_transactions(data.transactions())
    inputs_df = materialize(
        error_free_df.select("id", "client_id", "card_id", "amount", "merchant_state"),
        "error-free",
    )
    return features.BASIC.training_table(
        features.build_basic_features(inputs_df, valid_labels_df, data.master_data())
    )


def build_deployed_table(data: Dataset) -> DataFrame:
    """Build the training table for the deployed feature set."""
    return features.DEPLOYED.training_table(
        features.build_deployed_features(feature_inputs(data), data.master_data())
    )


def build_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the deployed models' 18 training features from transactions, labels, clients and cards.

    Velocity and the reference year for PIN age are computed from labelled rows only. Writes
    ``training_features``, which is returned, ``feature_order``, which lists the features and flags
    the categorical ones, and ``quarantined_transactions``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "features")
    data = Dataset(spark, data_dir)
    feature_order_rows = [
        (position, name, name in features.DEPLOYED.categorical)
        for position, name in enumerate(features.DEPLOYED.columns, start=1)
    ]
    feature_order_df = create_literal_df(
        spark, feature_order_rows, "position int, feature string, is_category boolean"
    )
    overwrite_table(feature_order_df.coalesce(1), f"{output_dir}/feature_order")
    overwrite_table(
        cleaning.get_invalid_transactions(data.transactions()),
        f"{output_dir}/quarantined_transactions",
    )
    return overwrite_table(
        build_deployed_table(data), f"{output_dir}/training_features"
    )


def category_risk_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the unsmoothed fraud rate for each merchant category code (MCC), merchant state and zip.

    Writes these rates and the overall rate to ``risk_maps``, for use by ``RiskMaps.load``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "risk")
    history_df = load_labelled_history(Dataset(spark, data_dir), *RISK_CATEGORIES)
    return RiskEncoder.fit(history_df, location=f"{output_dir}/risk_maps").rates()


def apply_risk_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode unlabelled transactions using the labelled ones; unseen categories get the overall fraud rate."""
    history_df = materialize(
        load_labelled_history(Dataset(spark, data_dir), *RISK_CATEGORIES, how="left"),
        "history",
    )
    encoder = RiskEncoder.fit(history_df.filter(F.col(LABEL).isNotNull()))
    encoded_df = features.with_risk_rates(
        history_df.filter(F.col(LABEL).isNull()), encoder
    )
    return encoded_df.select("id", "mcc_risk", "state_risk", "zip_risk")


def state_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index and frequency encodings for each merchant state from the error-free transactions."""
    return build_state_codes(
        cleaning.get_error_free_transactions(Dataset(spark, data_dir).transactions())
    )


def features_v1_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 9 numeric features for error-free transactions with a known client, a known card and a valid label.

    Labels other than ``Yes`` and ``No`` are quarantined in ``unclear_labels``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "features")
    data = Dataset(spark, data_dir)
    _, invalid_labels_df = split_invalid_labels(data.labels())
    overwrite_table(invalid_labels_df, f"{output_dir}/unclear_labels")
    return build_basic_table(data)


def features_v2_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 13 features covering ratios, time of day and fraud rates, with no nulls or infinities.

    The fraud rates are fitted on all labels. Training jobs refit them on the training split to avoid leakage.
    """
    data = Dataset(spark, data_dir)
    inputs_df = feature_inputs(data)
    return features.CONTEXT.training_table(
        features.context_features(
            inputs_df, data.master_data(), RiskEncoder.fit(inputs_df)
        )
    )


def features_v3_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 16 features: the context features plus client velocity."""
    data = Dataset(spark, data_dir)
    inputs_df = feature_inputs(data)
    return features.VELOCITY.training_table(
        features.velocity_features(
            inputs_df, data.master_data(), RiskEncoder.fit(inputs_df)
        )
    )


def features_v5_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deployed features plus an unsupervised anomaly score for each transaction."""
    features_df = materialize(
        build_deployed_table(Dataset(spark, data_dir)), "features"
    )
    return with_anomaly_score(features_df, features.ANOMALY_INPUTS).select(
        "id", *features.DEPLOYED.columns, "anomaly_score", LABEL
    )


def features_v6_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 13 features including fraud rates and card velocity, with no nulls or infinities."""
    data = Dataset(spark, data_dir)
    inputs_df = feature_inputs(data)
    return features.COMPACT.training_table(
        features.compact_features(
            inputs_df, data.master_data(), RiskEncoder.fit(inputs_df)
        )
    )
