"""Split, sample and weight the labelled history for training. The fraud rate is about 2% or less."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sampling
from tillwatch.plans.history import load_labelled_history
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import materialize

CONSTANT_FRAUD_WEIGHT = 25


def _labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_labelled_history(Dataset(spark, data_dir)), "labelled-ids")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of label coverage, fraud rate and the non-fraud to fraud ratio."""
    return sampling.summarize_label_balance(
        load_labelled_history(Dataset(spark, data_dir), how="left")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled transaction to training, validation or test, 60/20/20 within each class."""
    return sampling.with_three_way_split(_labelled_ids(spark, data_dir))


def undersample_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each class and mark a training sample: all fraud rows and exactly ten negatives for each."""
    return sampling.with_holdout_and_sample(_labelled_ids(spark, data_dir))


def undersample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraud rows and about ten negatives for each, avoiding the extra passes of exact sampling."""
    return sampling.downsample_negatives(_labelled_ids(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled transaction's training weight under the ratio, constant and balanced schemes."""
    labelled_df = _labelled_ids(spark, data_dir)
    class_counts = sampling.ClassCounts.of(labelled_df)
    schemes = {
        "ratio_weight": "ratio",
        "constant_weight": CONSTANT_FRAUD_WEIGHT,
        "balanced_weight": "balanced",
    }
    return labelled_df.withColumns(
        {
            name: sampling.class_weight(scheme, class_counts)
            for name, scheme in schemes.items()
        }
    )
