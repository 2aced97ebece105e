"""Two-tier decision cascade: block near-certain fraud, challenge suspected fraud and pass the rest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import divide_or_zero
from tillwatch.operators.curves import (
    best_precision_point,
    best_recall_point,
    compute_exact_curve,
)
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.metrics import is_probability

TIER1 = "p_tier1"
TIER2 = "p_tier2"

BLOCK = "block"
CHALLENGE = "challenge"
PASS = "pass"

# Blocks must have almost no false positives, and challenges must miss little fraud.
BLOCK_PRECISION = 0.99
CHALLENGE_RECALL = 0.90
HIGH_RECALL = 0.97


def meets_threshold(score_col: str, threshold: float | None) -> Column:
    """Whether the score is a valid probability at or above the threshold. False if either is null."""
    return F.coalesce(
        is_probability(F.col(score_col)) & (F.col(score_col) >= F.lit(threshold)),
        F.lit(False),
    )


@dataclass(frozen=True)
class Cascade:
    """Block if ``p_tier1`` reaches ``th1``, else challenge if the second score reaches ``th2``."""

    th1: float | None
    th2: float | None
    second_score: str = TIER2

    @classmethod
    def from_thresholds(
        cls, thresholds_by_score: Mapping[str, float | None]
    ) -> Cascade:
        """Build a cascade from a saved model's thresholds, keyed by each tier's score column."""
        return cls(thresholds_by_score[TIER1], thresholds_by_score[TIER2])

    def is_severe_fraud(self) -> Column:
        """Whether the payment is blocked."""
        return meets_threshold(TIER1, self.th1)

    def is_fraud(self) -> Column:
        """Whether the payment is blocked or challenged."""
        return self.is_severe_fraud() | meets_threshold(self.second_score, self.th2)

    def decision(self) -> Column:
        """Return the payment's tier: block, challenge or pass."""
        return (
            F.when(self.is_severe_fraud(), BLOCK)
            .when(self.is_fraud(), CHALLENGE)
            .otherwise(PASS)
        )

    def thresholds(self) -> list[Column]:
        """Return ``th1`` and ``th2`` as literal columns."""
        return [
            F.lit(self.th1).cast("double").alias("th1"),
            F.lit(self.th2).cast("double").alias("th2"),
        ]

    def or_else(self, fallback: Cascade) -> Cascade:
        """Return a copy of this cascade with missing thresholds filled from ``fallback``."""
        return Cascade(
            fallback.th1 if self.th1 is None else self.th1,
            fallback.th2 if self.th2 is None else self.th2,
            self.second_score,
        )


# The thresholds used in production.
DEPLOYED_CASCADE = Cascade(th1=0.99816559, th2=0.56802705)


def compute_tier_curves(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact curves of ``p_tier1`` and ``p_tier2``, keyed by ``model``."""
    return compute_exact_curve(
        labelled_df.unpivot(LABEL, [TIER1, TIER2], "model", "score"), ["model"]
    )


def calibrate(curves_df: DataFrame) -> Cascade:
    """Select thresholds that meet the block precision and challenge recall targets from ``compute_tier_curves`` output."""
    thresholds_df = curves_df.groupBy("model").agg(
        best_recall_point(BLOCK_PRECISION)["threshold"].alias(TIER1),
        best_precision_point(CHALLENGE_RECALL)["threshold"].alias(TIER2),
    )
    thresholds = {row["model"]: row[row["model"]] for row in thresholds_df.collect()}
    return Cascade(thresholds.get(TIER1), thresholds.get(TIER2))


def build_operating_report(labelled_df: DataFrame, cascade: Cascade) -> DataFrame:
    """Compute detection and false positive metrics for the three tiers in one pass. Empty tiers also get a row."""
    decision = F.col("decision")
    is_fraud = F.col(LABEL) == 1

    def build_tier_counts(tier: str) -> Column:
        return F.struct(
            F.lit(tier).alias("tier"),
            F.count_if(decision == tier).alias("txn_cnt"),
            F.count_if((decision == tier) & is_fraud).alias("fraud_cnt"),
        )

    totals_df = labelled_df.withColumn("decision", cascade.decision()).agg(
        F.array(*map(build_tier_counts, (BLOCK, CHALLENGE, PASS))).alias("tiers"),
        F.count("*").alias("all_rows"),
        F.count_if(is_fraud).alias("all_frauds"),
        F.count_if(is_fraud & (decision != PASS)).alias("caught"),
    )
    txn_count, fraud_count, total_txns, total_frauds = (
        F.col(name) for name in ("txn_cnt", "fraud_cnt", "all_rows", "all_frauds")
    )
    non_fraud_count = txn_count - fraud_count
    non_fraud_per_million = F.call_function(
        "div", non_fraud_count * 1_000_000, F.greatest(total_txns, F.lit(1))
    )
    return totals_df.select("*", F.inline("tiers")).select(
        "tier",
        txn_count,
        fraud_count,
        non_fraud_count.alias("innocent_cnt"),
        divide_or_zero(fraud_count, txn_count).alias("precision"),
        divide_or_zero(fraud_count, total_frauds).alias("recall"),
        divide_or_zero(txn_count, total_txns).alias("txn_share"),
        divide_or_zero(fraud_count, non_fraud_count).alias("frauds_per_innocent"),
        non_fraud_per_million.alias("innocents_per_million"),
        divide_or_zero(F.col("caught"), total_frauds).alias("total_recall"),
    )
