"""Precision-recall curves, the ranking metrics derived from them, and threshold selection rules.

Inputs are as in ``tillwatch.operators.metrics``. Metrics and rules are aggregates over a curve, so
any number of them can be computed for any number of classifiers in one pass::

    compute_exact_curve(scored_df, ["trial"]).groupBy("trial").agg(area_under_roc(), best_f1())

A rule returns the selected point as a struct, or null if no point qualifies. Ties are broken by the
lowest threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import safe_divide, divide_or_zero
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.metrics import POINT_COLUMNS, with_rates
from tillwatch.operators.score_counts import count_by_score
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.storage import materialize

# Histogram resolution for estimated metrics: 64 bins per unit of log-odds, so at most 5,121 per classifier.
_BINS_PER_LOG_ODDS = 64
_MAX_LOG_ODDS = 40.0


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("frauds"),
        F.count_if(F.col(LABEL) == 0).alias("innocents"),
    ]


def compute_exact_curve(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and their rates, using each distinct score as a ``threshold``.

    ``frauds`` and ``innocents`` are the class counts at exactly that score; ``fraud_cnt`` and
    ``innocent_cnt`` are the class totals for the classifier.
    """
    counts_df = count_by_score(scored_df, keys)
    return with_rates(counts_df.withColumn("fn", F.col("fraud_cnt") - F.col("tp")))


def area_under_roc() -> Column:
    """Compute ROC AUC, counting tied positive-negative pairs as half. Null if either class is absent."""
    concordant_pairs = F.sum(F.col("innocents") * (F.col("tp") - F.col("frauds") / 2))
    return safe_divide(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("innocents")
    )


def mean_precision() -> Column:
    """Compute average precision: the mean of the precision at each positive's score, or 0 with no positives."""
    return divide_or_zero(F.sum(F.col("frauds") * F.col("precision")), F.sum("frauds"))


def _best_point(metric: str, condition: Column) -> Column:
    return F.max_by(
        F.struct(*POINT_COLUMNS),
        F.when(condition, F.struct(F.col(metric), -F.col("threshold"))),
    )


def best_recall_point(min_precision: float) -> Column:
    """Select the point with the highest recall, subject to ``min_precision``."""
    return _best_point("recall", F.col("precision") >= min_precision)


def best_precision_point(min_recall: float) -> Column:
    """Select the point with the highest precision, subject to ``min_recall``."""
    return _best_point("precision", F.col("recall") >= min_recall)


def best_f1(below: float | None = None) -> Column:
    """Select the point with the highest F1, considering only thresholds strictly less than ``below`` if given."""
    return _best_point(
        "f1", F.lit(True) if below is None else F.col("threshold") < below
    )


def _ranking_aggregates() -> list[Column]:
    auc = area_under_roc()
    return [
        F.sum(F.col("frauds") + F.col("innocents")).alias("row_cnt"),
        F.sum("frauds").alias("fraud_cnt"),
        auc.alias("roc_auc"),
        F.when(auc.isNotNull(), mean_precision()).alias("average_precision"),
    ]


def estimate_ranking_metrics(
    scored_df: DataFrame,
    key: str,
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision per classifier, each within the given absolute tolerance.

    Scores are binned before the shuffle. Only the ordering within a bin is lost, which bounds the
    error. Classifiers whose error bound exceeds a tolerance fall back to the exact computation.
    """
    score, positives, negatives, tp, fp = (
        F.col(name) for name in ("score", "frauds", "innocents", "tp", "fp")
    )
    log_odds = F.when(score == 1, _MAX_LOG_ODDS).otherwise(
        F.greatest(F.log(score / (1 - score)), F.lit(-_MAX_LOG_ODDS))
    )
    bins_df = scored_df.groupBy(
        key, F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
    ).agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
    window = Window.partitionBy(key).orderBy(F.desc("bin"))
    bins_df = bins_df.withColumns(
        {"tp": F.sum(positives).over(window), "fp": F.sum(negatives).over(window)}
    )

    # Best case: a bin's positives rank above all its negatives. Worst case: its first positive ranks below them all.
    first_tp = tp - positives + 1
    upper_bound = F.when(
        F.col("mixed"), divide_or_zero(tp, tp + fp - negatives)
    ).otherwise(tp / (tp + fp))
    lower_bound = F.when(F.col("mixed"), first_tp / (first_tp + fp)).otherwise(
        tp / (tp + fp)
    )
    ambiguous_pairs = F.sum(
        F.when(F.col("mixed"), positives.cast("double") * negatives).otherwise(0)
    )
    auc_is_close = ambiguous_pairs / 2 <= auc_tolerance * F.sum(positives) * F.sum(
        negatives
    )
    precision_is_close = F.sum(
        positives * (upper_bound - lower_bound) / 2
    ) <= precision_tolerance * F.sum(positives)
    estimates_df = (
        bins_df.withColumn("precision", (upper_bound + lower_bound) / 2)
        .groupBy(key)
        .agg(
            *_ranking_aggregates(),
            (auc_is_close & precision_is_close).alias("is_close"),
        )
    )
    estimates_df = materialize(estimates_df, "ranking-estimates")

    accepted_df = estimates_df.filter("is_close").drop("is_close")
    fallback_keys_df = estimates_df.filter(~F.col("is_close")).select(key)
    if fallback_keys_df.isEmpty():
        return accepted_df
    exact_df = (
        compute_exact_curve(scored_df.join(fallback_keys_df, key, "left_semi"), [key])
        .groupBy(key)
        .agg(*_ranking_aggregates())
    )
    return accepted_df.unionByName(exact_df)


def compute_approx_curve(scored_df: DataFrame, steps: int = 100) -> DataFrame:
    """Compute one point for each ``step`` from 1 to ``steps``, at a recall of about ``step / steps``.

    Thresholds are approximate quantiles of the positives' scores; the counts at each threshold are exact.
    Both passes shuffle only partial aggregates. The result is empty if there are no positives.
    """
    recalls = [step / steps for step in range(1, steps + 1)]
    quantiles = F.percentile_approx(
        "score", [1 - recall for recall in recalls], accuracy=100 * steps
    )
    thresholds = scored_df.filter(F.col(LABEL) == 1).agg(quantiles).first()[0] or []

    bucket = F.coalesce(
        *[F.when(F.col("score") >= threshold, threshold) for threshold in thresholds],
        F.lit(-1.0),
    )
    buckets_df = scored_df.groupBy(bucket.alias("threshold")).agg(*_class_counts())
    # The window is unpartitioned, but holds at most len(thresholds) + 1 rows.
    window = Window.orderBy(F.desc("threshold"))
    false_negatives = F.sum("frauds").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    points_df = buckets_df.select(
        "threshold",
        F.sum("frauds").over(window).alias("tp"),
        F.sum("innocents").over(window).alias("fp"),
        F.coalesce(false_negatives, F.lit(0)).alias("fn"),
    )
    steps_df = create_literal_df(
        scored_df.sparkSession,
        enumerate(thresholds, start=1),
        "step int, threshold double",
    )
    return with_rates(steps_df.join(points_df, "threshold"))
