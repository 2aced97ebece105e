"""Categorical encoders. Fitted mappings are kept as tables because cardinality is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import safe_divide
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.running import with_running_aggregates, running_sum
from tillwatch.sources.schemas import BIGINT, DOUBLE, TEXT, build_schema
from tillwatch.sources.storage import overwrite_table, create_scratch_folder

RISK_CATEGORIES = ("mcc", "merchant_state", "zip")

_OVERALL_RATE_KEY = "*"
_RISK_SCHEMA = build_schema(
    feature=TEXT, category=TEXT, txn_cnt=BIGINT, fraud_cnt=BIGINT, risk=DOUBLE
)


@dataclass(frozen=True)
class RiskEncoder:
    """Target encoder that maps each category to its fraud rate. The global rate is stored as feature ``*``.

    Fitting and applying are separate steps, so that rates can be fitted on training data only.
    """

    table: DataFrame
    overall_risk: float | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str] = RISK_CATEGORIES,
        location: str | None = None,
    ) -> RiskEncoder:
        """Compute fraud rates for all features in one pass and save them, to a scratch folder by default."""
        spark = labelled_df.sparkSession
        location = location or create_scratch_folder(spark, "risk-maps")
        unpivoted_df = labelled_df.withColumn(
            _OVERALL_RATE_KEY, F.lit(_OVERALL_RATE_KEY)
        ).unpivot(LABEL, [*features, f"`{_OVERALL_RATE_KEY}`"], "feature", "category")
        counts_df = unpivoted_df.groupBy("feature", "category").agg(
            F.count("*").alias("txn_cnt"), F.sum(LABEL).alias("fraud_cnt")
        )
        overwrite_table(
            counts_df.withColumn(
                "risk", safe_divide(F.col("fraud_cnt"), F.col("txn_cnt"))
            ),
            location,
        )
        return cls.load(spark, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> RiskEncoder:
        """Load a fitted encoder from ``location``."""
        table = spark.read.schema(_RISK_SCHEMA).parquet(location)
        global_row = table.filter(F.col("feature") == _OVERALL_RATE_KEY).first()
        return cls(table, global_row["risk"] if global_row else None)

    def save(self, location: str) -> None:
        """Overwrite ``location`` with a copy of the mapping table."""
        overwrite_table(self.table, location)

    def rates(self) -> DataFrame:
        """Return ``txn_cnt``, ``fraud_cnt`` and ``risk`` per ``feature`` and ``category``."""
        return self.table.filter(F.col("feature") != _OVERALL_RATE_KEY)

    def apply(
        self, df: DataFrame, output_cols: Mapping[str, str], smoothing: float = 0.0
    ) -> DataFrame:
        """Add a fraud rate column for each ``{feature: column name}``. Unseen categories get the global rate.

        ``smoothing`` is a pseudo-count that shrinks each rate towards the global rate.
        """
        global_rate = F.lit(self.overall_risk).cast("double")
        rate = (F.col("fraud_cnt") + global_rate * smoothing) / (
            F.col("txn_cnt") + smoothing
        )
        for feature, output_col in output_cols.items():
            rates_df = self.table.filter(F.col("feature") == feature)
            df = df.join(
                rates_df.select(
                    F.col("category").alias(feature), rate.alias(output_col)
                ),
                feature,
                "left",
            )
        return df.withColumns(
            {
                output_col: F.coalesce(output_col, global_rate)
                for output_col in output_cols.values()
            }
        )


def build_state_codes(transactions: DataFrame) -> DataFrame:
    """Return each ``merchant_state`` with its zero-based index in code point order, row count and relative frequency."""
    counts_df = transactions.groupBy("merchant_state").agg(
        F.count("*").alias("txn_cnt")
    )
    ranked_df = with_running_aggregates(
        counts_df,
        [],
        ["merchant_state"],
        {"place": running_sum(F.lit(1))},
        group_sums={"all_cnt": F.col("txn_cnt")},
    )
    return ranked_df.select(
        "merchant_state",
        (F.col("place") - 1).cast("int").alias("state_index"),
        "txn_cnt",
        safe_divide(F.col("txn_cnt"), F.col("all_cnt")).alias("state_freq"),
    )
