"""Assemble feature columns into MLlib vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_zero
from tillwatch.operators.encodings import RiskEncoder
from tillwatch.operators.features import FeatureSet

VECTOR = "feature_vector"
NUMERIC_FEATURES = "feature_numbers"

# Pseudo-count that shrinks each category's fraud rate towards the global rate.
SMOOTHING_ROWS = 20.0
FOLDS = 5


@dataclass(frozen=True)
class Vectorizer:
    """Assembles features by name, filling numeric nulls with 0 and encoding categories as smoothed fraud rates.

    Target encoding lets trees use categories of any cardinality, whereas MLlib's indexing needs one
    bin per value. It also gives unseen values a natural default.
    """

    features: FeatureSet
    risk: RiskEncoder | None

    @classmethod
    def fit(cls, labelled_df: DataFrame, features: FeatureSet) -> Vectorizer:
        """Fit the target encoder for the categorical features, if there are any."""
        return cls(
            features,
            (
                RiskEncoder.fit(labelled_df, features.categorical)
                if features.categorical
                else None
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``feature_vector`` and its array form ``feature_numbers``. Raise ``ValueError`` if a feature is missing."""
        missing_cols = [
            name for name in self.features.columns if name not in df.columns
        ]
        if missing_cols:
            raise ValueError(
                f"The input lacks the model's features {', '.join(missing_cols)}"
            )
        rate_cols = {name: f"_{name}_rate" for name in self.features.categorical}
        encoded_df = self.risk.apply(df, rate_cols, SMOOTHING_ROWS) if self.risk else df
        feature_cols = [
            finite_or_zero(F.col(name).cast("double"))
            for name in (*self.features.numeric, *rate_cols.values())
        ]
        feature_array = F.array(*feature_cols)
        return encoded_df.select(
            *df.columns,
            array_to_vector(feature_array).alias(VECTOR),
            feature_array.alias(NUMERIC_FEATURES),
        )


def build_out_of_fold_vectors(
    labelled_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Build training vectors with out-of-fold target encoding.

    Including a row's own label in its rate would leak the target for rare categories, and the
    model would overfit to rates that are far less predictive on new data.
    """

    def prefix_with_fold(fold: Column) -> dict[str, Column]:
        return {name: F.concat_ws(":", fold, name) for name in features.categorical}

    row_fold = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(FOLDS)).cast("int")
    other_folds = F.explode(F.array_remove(F.lit(list(range(FOLDS))), row_fold))
    out_of_fold_df = labelled_df.withColumn("_fold", other_folds).withColumns(
        prefix_with_fold(F.col("_fold"))
    )
    return Vectorizer.fit(out_of_fold_df, features).transform(
        labelled_df.withColumns(prefix_with_fold(row_fold))
    )
